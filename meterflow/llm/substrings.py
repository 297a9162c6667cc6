"""Remove passages duplicated from earlier documents using relative Lempel-Ziv (RLZ) parsing.

The corpus, split into blocks of words, serves as its own reference.

1. Index. A window's anchor (minimizer) is its n-gram of `anchor_words` words with the smallest
   hash, so identical windows have identical anchors. The index maps each anchor shared between
   documents to the block where it first occurs.
2. Parse. Each document is greedily factorized against the indexed blocks its anchors map to. No
   other block is needed, and a passage in a million documents is read from one block. Factors at
   least one window long are duplicate spans.
3. Check boundaries. A window at the edge of a factor may be missing from those blocks but still
   occur in another earlier document. In that case it is unmatched there too, so grouping the few
   unmatched (leftover) windows by text finds the remaining duplicates.

Hashes are only used to select candidates. Every removal is verified by an exact word comparison.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import select_id_and_text, stored, materialize_result
from meterflow.llm.words import (
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
    find_whitespace_spans,
    extract_words,
)

# The version is a hash of the text, used to distinguish different texts with the same doc_id.
_DOCUMENT_KEY = ["doc_id", "version"]
_BLOCK_KEY = ["source_id", "source_version", "block"]

_ANCHORS_SCHEMA = "anchor long, doc_id long, version int, place int"
_PARSED_SCHEMA = "doc_id long, version int, start int, end int, leftover binary"
_PARSED_COLUMN_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start int, end int>>, text binary"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, anchor_words: int = 8, block_words: int = 64
) -> DataFrame:
    """Return doc_id, n_words, n_removed, the removed spans and the deduplicated text for each row.

    A word is removed if it is part of a sequence of `window` words that also occurs in a document
    with a smaller doc_id. Matching uses the original input, not the deduplicated text. Spans are
    zero-based, end-exclusive word offsets. Remaining text keeps its line breaks and spacing, so a
    text without spans is unchanged. `anchor_words` and `block_words` only affect performance.

    Null text is returned as an empty string. Long texts are not truncated. Rows with the same
    doc_id are not deduplicated against each other, and duplicate rows produce duplicate results.
    Rows with a null doc_id are excluded from matching. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= anchor_words <= window or block_words < 1:
        raise ValueError(
            "sizes must be positive, and an anchor no longer than a window"
        )
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    find_spans = partial(
        _find_duplicate_spans, texts, window, anchor_words, block_words
    )
    spans = materialize_result(docs.sparkSession, find_spans)
    cleaned = texts.join(spans, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans_from_batches, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, block_words: int
) -> DataFrame:
    """Return the word spans to remove for each document with duplicates. Spans may overlap."""
    find_anchors = partial(_find_anchors, window, anchor_words)
    anchors = stored(
        texts.filter("doc_id IS NOT NULL").mapInArrow(find_anchors, _ANCHORS_SCHEMA)
    )
    anchors_by_block = _group_anchors_by_block(anchors, block_words)
    references = _join_reference_blocks(
        anchors_by_block, texts, block_words, window - anchor_words, window - 1
    )
    parse = partial(_factorize_texts, window, anchor_words)
    parsed = stored(
        texts.join(references, _DOCUMENT_KEY).mapInArrow(parse, _PARSED_SCHEMA)
    )

    spans = parsed.filter("leftover IS NULL").unionByName(
        _find_duplicate_leftovers(parsed)
    )
    return spans.groupBy(_DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )


def _group_anchors_by_block(anchors: DataFrame, block_words: int) -> DataFrame:
    """Group each document's shared anchor positions by the block where the anchor first occurs."""
    index = anchors.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "version", "place")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    index = stored(index.filter("first.doc_id < last_id").drop("last_id"))
    is_repeat = F.struct("doc_id", "version", "place") != F.col("first")
    repeated_anchors = anchors.join(index, "anchor").filter(is_repeat)
    return stored(
        repeated_anchors.groupBy(
            *_DOCUMENT_KEY,
            F.col("first.doc_id").alias("source_id"),
            F.col("first.version").alias("source_version"),
            F.floor(F.col("first.place") / block_words).cast("int").alias("block"),
        ).agg(F.collect_set("place").alias("places"))
    )


def _join_reference_blocks(
    anchors_by_block: DataFrame,
    texts: DataFrame,
    block_words: int,
    words_before: int,
    words_after: int,
) -> DataFrame:
    """Return each document's shared anchor positions and the earlier blocks they map to.

    Each block is extended by `words_before` and `words_after` to cover the windows around its
    anchors. The size of both lists is bounded by the document's length.
    """
    is_earlier_source = F.col("source_id") < F.col("doc_id")
    required_blocks = (
        anchors_by_block.filter(is_earlier_source)
        .groupBy(_BLOCK_KEY[:2])
        .agg(F.collect_set("block"))
    )
    sources = texts.join(required_blocks.toDF(*_DOCUMENT_KEY, "blocks"), _DOCUMENT_KEY)

    def extract_block(block: Column) -> Column:
        start = F.greatest(block * block_words - words_before, F.lit(0))
        words = F.slice("words", start + 1, words_before + block_words + words_after)
        return F.struct(block, F.array_join(words, " ").cast("binary"))

    blocks = sources.withColumn("words", extract_words("text"))
    blocks = blocks.select(
        *_DOCUMENT_KEY, F.inline(F.transform("blocks", extract_block))
    )
    blocks = stored(blocks.toDF(*_BLOCK_KEY, "passage").distinct())
    return (
        anchors_by_block.join(blocks, _BLOCK_KEY, "left")
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.collect_set(F.when(is_earlier_source, F.col("passage"))).alias(
                "passages"
            ),
        )
    )


def _find_duplicate_leftovers(parsed: DataFrame) -> DataFrame:
    leftovers = parsed.filter("leftover IS NOT NULL")
    first_occurrences = stored(
        leftovers.groupBy("leftover").agg(F.min("doc_id").alias("first_id"))
    )
    return (
        leftovers.join(first_occurrences, "leftover")
        .filter("first_id < doc_id")
        .drop("first_id")
    )


def _find_anchors(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        starts = np.flatnonzero(words.starts_window(window))
        if not len(starts):
            continue
        hashes = words.window_hashes(anchor_words).view(np.int64)
        candidate_hashes = np.lib.stride_tricks.sliding_window_view(
            hashes, window - anchor_words + 1
        )
        is_anchor = np.zeros(len(hashes), bool)
        is_anchor[starts + candidate_hashes.argmin(axis=1)[starts]] = True
        row_indices = words.rows()[is_anchor]
        yield pa.record_batch(
            {
                "anchor": hashes[is_anchor],
                "doc_id": chunk["doc_id"].take(row_indices),
                "version": chunk["version"].take(row_indices),
                "place": words.places()[is_anchor].astype(np.int32),
            }
        )


def factorize(
    words: Sequence[bytes],
    starts: Iterable[int],
    blocks: Iterable[Sequence[bytes]],
    window: int,
) -> Iterator[tuple[int, int, bytes | None]]:
    """Greedily factorize `words` against `blocks` at the sorted offsets in `starts`.

    Yields (start, end, None) for each factor of at least `window` words, and (start, end, text) for
    each window not found in any block. Parsing resumes at the first window that crosses a factor's
    end, rather than at the end itself, so duplicates spanning two factors are not missed.
    """
    index = {
        ngram: (block, offset)
        for block in blocks
        for offset, ngram in enumerate(zip(*(block[shift:] for shift in range(window))))
    }
    end = 0
    for start in starts:
        if start + window <= end:
            continue
        ngram = tuple(words[start : start + window])
        if ngram not in index:
            yield start, start + window, b" ".join(ngram)
            continue
        block, offset = index[ngram]
        end = start + window
        limit = min(len(words), start + len(block) - offset)
        while end < limit and words[end] == block[offset + end - start]:
            end += 1
        yield start, end, None


def _factorize_texts(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookback = window - anchor_words
    for chunk in iter_text_chunks(batches):
        records = []
        for text, row in zip(
            to_utf8_bytes(chunk["text"]), chunk.drop_columns("text").to_pylist()
        ):
            words = text.split()
            n_windows = len(words) - window + 1
            start_ranges = _merge_spans(
                (max(pos - lookback, 0), min(pos + 1, n_windows))
                for pos in row["places"]
            )
            starts = (start for bounds in start_ranges for start in range(*bounds))
            segments = factorize(
                words, starts, map(bytes.split, row["passages"]), window
            )
            records += [
                (row["doc_id"], row["version"], *segment) for segment in segments
            ]
        if records:
            columns = list(map(pa.array, zip(*records), _PARSED_COLUMN_TYPES))
            yield pa.record_batch(columns, [*_DOCUMENT_KEY, "start", "end", "leftover"])


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Return the total word count, the removed word count and the text with `spans` removed.

    Keeps the whitespace on whichever side of a span has more line breaks.
    """
    whitespace_spans = find_whitespace_spans(text)
    kept_parts = []
    cursor = 0
    for start, end in spans:
        before = whitespace_spans[start]
        after = whitespace_spans[end]
        boundary = 0 if text.count(b"\n", *before) < text.count(b"\n", *after) else 1
        kept_parts.append(text[cursor : before[boundary]])
        cursor = after[boundary]
    return (
        len(whitespace_spans) - 1,
        sum(end - start for start, end in spans),
        b"".join([*kept_parts, text[cursor:]]),
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in chunk["spans"].to_pylist()
        ]
        n_words, n_removed, texts = map(
            list, zip(*map(_remove_spans, to_utf8_bytes(chunk["text"]), spans))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
                "spans": pa.array(spans, _SPANS_TYPE),
                "text": texts,
            }
        )
