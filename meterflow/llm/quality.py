"""Document quality filters based on word counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive
text, and a much higher one indicates noise or encoded data. Fixed-size chunks are also checked,
because repetition and noise in one document can average out to a ratio that looks like prose.

Each document is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import (
    EncodedWords,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)

# (text size in bytes, min compression ratio, max compression ratio) for prose in an alphabetic
# script. Thresholds are interpolated between sizes and clamped at both ends. These defaults are
# loose and catch only obvious junk; use `fit_bands` to calibrate them to a corpus.
PROSE_BANDS = (
    (64, 0.35, 1.20),
    (256, 0.30, 0.88),
    (512, 0.28, 0.78),
    (1_024, 0.25, 0.71),
    (4_096, 0.21, 0.62),
    (16_384, 0.18, 0.58),
    (65_536, 0.15, 0.56),
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_MIN_CLASS_TEXTS = 10
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, "
    "odd_chunk_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def limits(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max compression ratios accepted for texts of `size` bytes."""
        sizes, lows, highs = np.transpose(self.bands)
        log_sizes = np.log(np.maximum(size, 1)), np.log(sizes)
        return np.interp(*log_sizes, lows), np.interp(*log_sizes, highs)


def fit_bands(
    clean_texts: Iterable[str], rules: QualityRules = QualityRules()
) -> tuple[tuple[int, float, float], ...]:
    """Fit compression ratio bands to a sample of known-clean texts from a corpus.

    Texts are bucketed by length, with two buckets per doubling. Each bucket with at least ten texts
    gets thresholds at its mean log length. The lower one is three standard deviations below the
    linear fit of its ratios. The upper one is four standard deviations or 10% above, whichever is
    larger, because names and numbers raise the ratio of clean text.

    Outside the sampled lengths, `rules.bands` applies, except that longer texts are capped at the
    last fitted upper threshold because longer prose compresses at least as well. Texts with fewer
    than `rules.min_words` words are excluded.
    """
    encoded = (text.encode() for text in clean_texts if text)
    texts = [text for text in encoded if len(text.split()) >= rules.min_words]
    if not texts:
        return rules.bands
    log_sizes = np.log2([len(text) for text in texts])
    ratios = _compute_compression_metrics(texts, rules)[0]
    buckets, fitted = np.floor(2 * log_sizes), []
    for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
        if in_bucket.sum() >= _MIN_CLASS_TEXTS:
            mean_log_size = log_sizes[in_bucket].mean()
            design_matrix = np.vander(
                log_sizes[in_bucket] - mean_log_size, 2, increasing=True
            )
            coeffs = np.linalg.lstsq(design_matrix, ratios[in_bucket])[0]
            residual_std = np.std(ratios[in_bucket] - design_matrix @ coeffs, ddof=2)
            limits = coeffs[0] + np.array(
                [-3 * residual_std, max(4 * residual_std, coeffs[0] / 10)]
            )
            fitted.append((round(2**mean_log_size), *limits.round(3).tolist()))
    if not fitted:
        return rules.bands
    (min_size, _, _), (max_size, _, max_ratio) = fitted[0], fitted[-1]
    shorter = [band for band in rules.bands if band[0] < min_size]
    longer = [
        (size, low, min(high, max_ratio))
        for size, low, high in rules.bands
        if size > max_size
    ]
    return (*shorter, *fitted, *longer)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's doc_id, quality metrics, `kept` flag and first failure reason.

    - word_chars: number of code points in words.
    - n_symbols: number of characters from `#*$%&|<>`.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words in trigrams that occur more than once in the text.
    - base_failed: whether the text has too few words or too many repeated words.
    - compression_ratio: zstandard size divided by UTF-8 size; null for null or empty text.
    - odd_chunk_share: fraction of chunks outside their band. The last chunk overlaps the previous
      one as needed to be full size, and a text shorter than one chunk has no chunks.

    Null or empty text has zero counts and fails as too short. Long texts are not truncated. Null
    and duplicate ids pass through. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    return docs.select("doc_id", _quality_result_column(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    return docs.filter(_quality_result_column(rules)["kept"])


def _quality_result_column(rules: QualityRules) -> Column:
    @F.arrow_udf(_QUALITY_RESULT_SCHEMA)
    def quality_verdict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_evaluate_texts(chunk["text"], rules) for chunk in chunks]
        )

    return quality_verdict(F.coalesce("text", F.lit("")))


def _evaluate_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = split_words(texts)
    utf8_texts = to_utf8_bytes(texts)
    repeat_counts = _count_repeated_words(words)
    sizes = pc.binary_length(texts).to_numpy()
    ratio, outlier_fraction = _compute_compression_metrics(utf8_texts, rules)
    low, high = rules.limits(sizes)
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * repeat_counts > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < low,
        "incompressible": ratio > high,
        "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    passed = ~np.any(list(failures.values()), axis=0)
    columns = {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in utf8_texts],
        "n_repeat_words": repeat_counts,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": passed,
        "reason": pa.array(
            np.select(list(failures.values()), list(failures), ""), mask=passed
        ),
        "compression_ratio": pa.array(ratio, mask=sizes == 0),
        "odd_chunk_share": outlier_fraction,
    }
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(_REPEAT_WINDOW))
    keys = (words.window_hashes(_REPEAT_WINDOW) + words.rows().astype(np.uint64))[
        starts
    ]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.total(is_repeated)


def _compute_compression_metrics(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    """Return a 2 x N array of each text's compression ratio and fraction of outlier chunks."""
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    chunk_size = rules.chunk_bytes
    low, high = map(float, rules.limits(chunk_size))

    def compute_metrics(text: bytes) -> tuple[float, float]:
        overall_ratio = len(compress(text)) / len(text) if text else np.nan
        if len(text) < chunk_size:
            return overall_ratio, 0.0
        starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        ratios = (
            len(compress(text[start : start + chunk_size])) / chunk_size
            for start in starts
        )
        return overall_ratio, sum(not low <= ratio <= high for ratio in ratios) / len(
            starts
        )

    return np.transpose([compute_metrics(text) for text in texts])
