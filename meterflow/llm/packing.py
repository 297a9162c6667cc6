"""Tokenize documents and pack them into training sequences using minimum bin slack.

The algorithm is from Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing
problem" (1999). It fills one sequence at a time with the subset of remaining pieces that leaves the
least slack. Following Fleszar and Hindi (2002), each sequence is seeded with the longest remaining
piece so that short pieces are not exhausted first.
"""

import math
import os
import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.frames import select_id_and_text, stored, row_struct
from meterflow.llm.words import (
    sizes_to_offsets,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)

TOKEN_ID = np.dtype("<u4")

# A full cache takes about 60 MB, including token ids.
_MAX_CACHED_WORDS = 1_500_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  a\ttest,\n\nnaïve – 12 34 (Ünï) 漢字 . "
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents and return one row per piece: doc_id, piece, start, length and ids.

    `end_id` is appended to each document's token ids. Only documents longer than `capacity` are
    split, into pieces of that length plus a remainder. The ids column holds little-endian 32-bit
    integers that a data loader can memory-map. `tokenizer_path` points to a `tokenizers` JSON file
    on the driver.

    Null or empty text yields just `end_id`. Null and duplicate doc_ids pass through, each row with
    its own pieces. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse their copy of a broadcast across tasks, so the list acts as a per-worker
    # word cache.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, []))
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, shared, end_id, capacity), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pool_size: int = 20_000
) -> DataFrame:
    """Bin-pack `pieces` by `length`, adding a sequence_id and offset to each row.

    Pieces are distributed evenly across pools of about `pool_size`, regardless of their ids or
    lengths, and each pool is packed by one task. This wastes about half a sequence per pool.

    Duplicate rows are placed separately. Existing sequence_id and offset columns are overwritten.
    A length that is null or outside 1 to `capacity` fails the job. Empty input returns an empty
    DataFrame.
    """
    items = stored(
        pieces.select(F.monotonically_increasing_id().alias("item"), row_struct())
    )
    num_pools = max(1, math.ceil(items.count() / pool_size))
    lengths = items.select(
        "item", "row.length", F.pmod(F.xxhash64("item"), num_pools).alias("pool")
    )

    def sort_and_pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("item"), capacity)

    # Pools are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    placements = (
        lengths.repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(sort_and_pack, _PLACEMENT_SCHEMA)
    )
    packed = items.join(placements, "item")
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return packed.select(row.withField("offset", F.col("offset")).alias("row")).select(
        "row.*"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token ids and the doc_id and offset of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def minimum_slack_bins(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield each bin's lengths: the longest remaining one plus the subset that minimizes slack."""
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    for longest in np.flatnonzero(length_counts)[::-1].tolist():
        while length_counts[longest]:
            length_counts[longest] -= 1
            subset = _solve_subset_sum(length_counts, capacity - longest)
            for length in subset:
                length_counts[length] -= 1
            yield [longest, *subset]


def _solve_subset_sum(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Return the subset of available lengths with the largest sum that fits in `capacity`.

    Lengths are tried in descending order. Bit s of the `sums` bitset is set if s is reachable.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in map(int, np.flatnonzero(length_counts[: capacity + 1])[::-1]):
        for _ in range(min(length_counts[length], capacity // length)):
            next_sums = (sums | sums << length) & capacity_mask
            if next_sums == sums:
                break
            history.append((length, sums))
            sums = next_sums
        if sums >> capacity:
            break

    total, subset = sums.bit_length() - 1, []
    for length, prev_sums in reversed(history):
        if not prev_sums >> total & 1:
            subset.append(length)
            total -= length
    return subset


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, using each sequence's first item id as its globally unique sequence_id."""
    items = pool["item"].to_numpy()
    lengths = pool["length"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins = list(minimum_slack_bins(lengths, capacity))
    slot_lengths = np.concatenate(bins)
    bin_sizes = [len(bin_lengths) for bin_lengths in bins]
    slot_items = np.empty_like(items)
    slot_items[np.argsort(slot_lengths, kind="stable")] = items[
        np.argsort(lengths, kind="stable")
    ]
    first_slots = np.repeat(sizes_to_offsets(bin_sizes)[:-1], bin_sizes)
    starts = sizes_to_offsets(slot_lengths)[:-1]
    return pa.table(
        {
            "item": slot_items,
            "sequence_id": slot_items[first_slots],
            "offset": starts - starts[first_slots],
        }
    )


def _tokenize_and_split(
    shared: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, word_cache = shared.value
    encode = (
        partial(_encode_by_word, word_cache)
        if _supports_word_level_encoding(tokenizer)
        else _encode_whole
    )
    end_token = np.array(end_id, TOKEN_ID).tobytes()
    token_size = TOKEN_ID.itemsize
    for chunk in iter_text_chunks(batches):
        pieces = [
            (row, piece, ids[start : start + capacity * token_size])
            for row, ids in enumerate(
                ids + end_token for ids in encode(tokenizer, chunk["text"])
            )
            for piece, start in enumerate(range(0, len(ids), capacity * token_size))
        ]
        row_indices, piece_indices, ids = map(list, zip(*pieces))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": np.array(piece_indices, np.int32),
                "start": np.array(piece_indices, np.int64) * capacity,
                "length": [len(part) // token_size for part in ids],
                "ids": ids,
            }
        )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits on whitespace, discards it, and preserves lowercase letters."""
    probe = pa.array([_PROBE_TEXT])
    has_pre_tokenizer = tokenizer.pre_tokenizer is not None
    return has_pre_tokenizer and _encode_by_word([], tokenizer, probe) == [
        *_encode_whole(tokenizer, probe)
    ]


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in to_utf8_bytes(texts):
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        yield np.array(encoding.ids, TOKEN_ID).tobytes()


def _encode_by_word(
    known: list[pa.RecordBatch], tokenizer: Tokenizer, texts: pa.Array
) -> list[bytes]:
    """Encode texts word by word, tokenizing only words missing from the `known` cache.

    Produces the same ids as `_encode_whole`, several times faster.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.binary())
    cached = pa.Table.from_batches(known, _WORD_CACHE_SCHEMA)
    cached = cached.append_column(
        "code", pc.index_in(cached["word"], vocabulary)
    ).drop_null()
    cached_codes = cached["code"].to_numpy()
    new_codes = np.delete(np.arange(len(vocabulary)), cached_codes)

    new_words = vocabulary.take(new_codes)
    batches = (
        new_words.slice(k, _WORDS_PER_CALL)
        for k in range(0, len(new_words), _WORDS_PER_CALL)
    )
    encoded = (
        ids
        for batch in batches
        for ids in _encode_words(tokenizer, to_utf8_bytes(batch))
    )
    new_ids = pa.array(encoded, pa.binary())
    if len(new_words) and sum(map(len, known)) < _MAX_CACHED_WORDS:
        known.append(pa.record_batch([new_words, new_ids], schema=_WORD_CACHE_SCHEMA))

    code_to_index = np.argsort(np.concatenate([cached_codes, new_codes]))
    ordered_ids = pa.concat_arrays([*cached["ids"].chunks, new_ids]).take(
        code_to_index[words.codes]
    )
    return to_utf8_bytes(
        pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(words.counts), ordered_ids), b""
        )
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Yield each word's token ids. Words of only a-z skip normalization and go straight to the model."""
    decoded = [
        (word.decode(errors="replace"), word.isalpha() and word.islower())
        for word in words
    ]
    words_to_normalize = [
        word for word, is_ascii_lower in decoded if not is_ascii_lower
    ]
    encoding = tokenizer.encode(
        words_to_normalize, is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, TOKEN_ID).tobytes()
    bounds = (
        np.searchsorted(encoding.word_ids, np.arange(len(words_to_normalize) + 1))
        * TOKEN_ID.itemsize
    )
    byte_ranges = pairwise(bounds.tolist())
    tokenize = tokenizer.model.tokenize
    for word, is_ascii_lower in decoded:
        if is_ascii_lower:
            token_ids = [token.id for token in tokenize(word)]
            yield struct.pack(f"<{len(token_ids)}I", *token_ids)
        else:
            yield ids[slice(*next(byte_ranges))]
