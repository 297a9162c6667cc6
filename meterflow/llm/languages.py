"""Language identification that labels the spans of mixed-language text.

A naive Bayes model over hashed character n-grams scores each word. Languages that do not use the
word's script are excluded. The Viterbi algorithm then finds the best sequence of languages, with a
penalty for each switch so that a single foreign-looking word does not start a new span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import select_id_and_text
from meterflow.llm.words import (
    EncodedWords,
    sizes_to_offsets,
    find_run_starts,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)

UNDETERMINED = "und"

# The Unicode blocks that hold each script's letters. All other letters count as one more script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x2FFFF)),
}
_SCRIPTS = len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4

_NGRAM_HASH_BITS = 18
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 3
_SMOOTHING = 0.01
_MAX_LANGUAGES = 256
_CHUNK_BYTES_TIMES_LANGUAGES = 32 << 20

_SPANS_TYPE = "array<struct<start long, end long, lang string>>"
_LABELS_SCHEMA = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log likelihoods and script usage for each language (1 MB per language)."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of the full `text` of each row with a `lang`.

    Tasks emit only per-bucket sums, and at most 256 languages are accepted, so the model size is
    bounded regardless of corpus size.
    """
    labelled = labelled.select("lang", "text").dropna()
    lang_rows = labelled.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in lang_rows)
    task_sums = labelled.mapInArrow(
        partial(_count_features, languages), "cell long, count double"
    )
    flat_indices, values = task_sums.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + _SCRIPTS))
    counts.flat[flat_indices.to_numpy()] = values.to_numpy()

    lang_ids = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[lang_ids], [_NGRAM_BUCKETS])
    )
    # Smooth towards the mean of all languages so that n-grams unseen in training are neutral.
    background = ngram_freqs.sum(axis=0) / max(len(lang_ids), 1) + 1 / _NGRAM_BUCKETS
    return LanguageModel(
        tuple(languages[k] for k in lang_ids),
        np.log(ngram_freqs + _SMOOTHING * background).astype(np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return doc_id, lang_pred, score and the language spans for each document.

    lang_pred is the language whose spans contain the most letters. score, from 0 to 1, is their
    share of all letters times the posterior probability of that language for those spans. Spans use
    zero-based, end-exclusive word offsets. `switch_penalty` is the log likelihood cost of switching
    language.

    Text that is null or has no letters is labelled `und` with score 0 and no spans, as is all text
    if the model has no languages. Ties go to the first language in code point order. Long texts are
    not truncated. Null and duplicate ids pass through, other columns are ignored, and empty input
    gives empty output.
    """
    if not model.languages:
        no_spans = F.array().cast(_SPANS_TYPE)
        labels = select_id_and_text(docs).select(
            "doc_id", F.lit(UNDETERMINED), F.lit(0.0), no_spans
        )
        return labels.toDF("doc_id", "lang_pred", "score", "spans")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return select_id_and_text(docs).mapInArrow(
        partial(_label_texts, broadcast_model, switch_penalty), _LABELS_SCHEMA
    )


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best language for each word from `scores`, of shape (languages, words).

    `counts` holds the word count of each text. All texts are decoded in one batch, sorted longest
    first, so that the texts still active at each step form a prefix.
    """
    order = np.argsort(-counts, kind="stable")
    widths = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
    offsets = sizes_to_offsets(widths)
    text_idx = np.arange(offsets[-1]) - np.repeat(offsets[:-1], widths)
    word_idx = sizes_to_offsets(counts)[order][text_idx] + np.repeat(
        np.arange(len(widths)), widths
    )

    # Score of the best path ending in each language, relative to the best path overall.
    trellis = scores.take(word_idx, axis=1)
    previous = np.zeros((len(scores), len(counts)), scores.dtype)
    steps = list(zip(offsets.tolist(), widths.tolist()))
    for start, width in steps:
        current = trellis[:, start : start + width]
        current += np.maximum(previous[:, :width], -penalty)
        current -= current.max(axis=0)
        previous = current

    states = trellis.argmax(axis=0)
    no_switch = trellis >= -penalty
    indices = np.arange(len(word_idx))
    for (start, _), (next_start, width) in zip(steps[-2::-1], steps[::-1]):
        step = slice(start, start + width)
        next_states = states[next_start : next_start + width]
        np.copyto(
            states[step], next_states, where=no_switch[next_states, indices[step]]
        )
    path = np.empty_like(states)
    path[word_idx] = states
    return path


class _EncodedVocabulary:
    """A vocabulary as concatenated lowercase code points, with non-letters as 0 (a boundary)."""

    def __init__(self, vocabulary: pa.Array) -> None:
        text = (
            b" ".join([b"", *to_utf8_bytes(vocabulary), b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        is_letter = np.char.isalpha(code_points.view("<U1"))
        spaces = np.flatnonzero(code_points == ord(" "))
        self.points = code_points * is_letter
        self.starts = spaces[:-1]
        self.lengths = np.diff(spaces)
        self.letters = np.diff(sizes_to_offsets(is_letter)[spaces])

    def scripts(self) -> np.ndarray:
        """Return the script of each word.

        Uses the letter with the highest code point, as Latin letters also appear in other scripts.
        """
        max_code_points = np.maximum.reduceat(self.points, self.starts)
        scripts = np.full(len(max_code_points), _SCRIPTS - 1)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
            for first, last in ranges:
                scripts[(max_code_points >= first) & (max_code_points <= last)] = (
                    script_id
                )
        return scripts

    def grams(self) -> Iterator[np.ndarray]:
        """Yield each position's hash bucket per n-gram length; 0 if it crosses a boundary."""
        size = len(self.points) - 1
        padded = np.pad(self.points, (0, _MAX_NGRAM_LENGTH))
        hashes = np.zeros(size, np.uint32)
        is_valid = np.ones(size, bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            code_points = padded[offset : offset + size]
            hashes = (hashes + code_points * np.uint32(2 * offset + 1)) * np.uint32(
                0x9E3779B1
            )
            yield ((hashes >> (32 - _NGRAM_HASH_BITS)) * is_valid).astype(np.intp)
            if offset:
                is_valid &= code_points > 0


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                lang_id = languages.index(language.as_py())
                counts[lang_id] = counts.get(lang_id, 0) + _extract_features(
                    split_words(chunk["text"])
                )
    for lang_id, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": lang_id * len(row) + nonzero, "count": row[nonzero]}
        )


def _extract_features(words: EncodedWords) -> np.ndarray:
    vocab = _EncodedVocabulary(words.vocabulary)
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(
        float
    )
    weights = np.repeat(word_counts, vocab.lengths)
    ngram_counts = sum(
        np.bincount(buckets, weights, _NGRAM_BUCKETS) for buckets in vocab.grams()
    )
    ngram_counts[0] = 0
    script_counts = np.bincount(vocab.scripts(), word_counts * vocab.letters, _SCRIPTS)
    return np.concatenate([ngram_counts, script_counts], dtype=float)


def _score_words(model: LanguageModel, vocab: _EncodedVocabulary) -> np.ndarray:
    """Return the log likelihood per language and word, relative to the word's best candidate."""
    ngrams = list(vocab.grams())
    scores = np.array(
        [
            np.add.reduceat(sum(map(row.take, ngrams)), vocab.starts)
            for row in model.gram_scores
        ]
    )
    # Each letter is counted once per n-gram length.
    scores /= _MAX_NGRAM_LENGTH
    candidates = model.uses_script[:, vocab.scripts()]
    scores[~candidates & candidates.any(axis=0) & (vocab.letters > 0)] = -np.inf
    return np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE)


def _label_texts(
    shared: Broadcast, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    labels = pa.array([*model.languages, UNDETERMINED])
    n_langs = len(model.languages)
    for chunk in iter_text_chunks(
        batches, _CHUNK_BYTES_TIMES_LANGUAGES // max(n_langs, 4)
    ):
        words = split_words(chunk["text"])
        vocab = _EncodedVocabulary(words.vocabulary)
        scores = _score_words(model, vocab).take(words.codes, axis=1)
        path, rows = viterbi(scores, words.counts, penalty), words.rows()

        weights = vocab.letters[words.codes]
        letters = np.bincount(
            rows * n_langs + path, weights, len(chunk) * n_langs
        ).reshape(-1, n_langs)
        best_lang = letters.argmax(axis=1)
        has_letters = letters.any(axis=1)
        in_best_lang = path == best_lang[rows]
        logits = np.array(
            [np.bincount(rows, row * in_best_lang, len(chunk)) for row in scores]
        )
        likelihoods = np.exp(logits - logits.max(axis=0))
        posterior = likelihoods[best_lang, np.arange(len(chunk))] / likelihoods.sum(
            axis=0
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(np.where(has_letters, best_lang, n_langs)),
                "score": posterior
                * letters.max(axis=1)
                / np.maximum(letters.sum(axis=1), 1),
                "spans": _build_spans(words, path, has_letters, labels),
            }
        )


def _build_spans(
    words: EncodedWords, path: np.ndarray, text_mask: np.ndarray, labels: pa.Array
) -> pa.ListArray:
    rows = words.rows()
    run_starts = find_run_starts(rows * len(labels) + path)
    lengths = np.diff(run_starts, append=len(path))[text_mask[rows[run_starts]]]
    run_starts = run_starts[text_mask[rows[run_starts]]]
    starts = run_starts - sizes_to_offsets(words.counts)[rows[run_starts]]
    spans = {
        "start": starts,
        "end": starts + lengths,
        "lang": labels.take(path[run_starts]),
    }
    span_counts = np.bincount(rows[run_starts], minlength=len(text_mask))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(span_counts), pa.record_batch(spans).to_struct_array()
    )
