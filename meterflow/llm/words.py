"""Words of texts, as column expressions and as arrays inside tasks.

A word is a run of characters other than the space and the controls from tab to carriage return.
A null text has none.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
CHUNK_BYTES = 4 << 20

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """The number of words in a text."""
    return F.size(extract_words(text)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """The words of a text with one space between them."""
    return F.trim(
        F.regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )


def first_words(text: Column | str, count: Column) -> Column:
    """A text up to the end of its `count`-th word, with its spacing unchanged."""
    spaced_words = F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return F.array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `chunk_bytes` of text plus one document.

    Python workers outlive their tasks, so the memory that a slice took is given back after it.
    """
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, whose `split()` gives exactly the words."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def find_whitespace_spans(text: bytes) -> np.ndarray:
    """Start and end of the white space, if any, before each word and after the last."""
    edges = np.flatnonzero(
        np.diff(_IS_SPACE.take(np.frombuffer(b" %b " % text, np.uint8)))
    )
    return np.concatenate([[0], edges, [len(text)]]).reshape(-1, 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first value of every run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(first)


class EncodedWords(NamedTuple):
    """The words of several texts, end to end, as `codes` into their common `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """For each word, how many words its text has before it."""
        return np.arange(len(self.codes)) - np.repeat(
            sizes_to_offsets(self.counts)[:-1], self.counts
        )

    def starts_window(self, size: int) -> np.ndarray:
        """For each word, whether its text has `size` words from it on."""
        return self.places() + size <= np.repeat(self.counts, self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one whole number or truth value per word."""
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.counts)])

    def window_hashes(self, size: int) -> np.ndarray:
        """For each word, a 64-bit hash of `size` words from it on, or of all that its text has."""
        known = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )
        slots = np.arange(len(self.codes)) + self.rows() * size
        spaced = np.zeros(len(self.codes) + (len(self.counts) + 1) * size, np.uint64)
        spaced[slots] = known[self.codes]
        hashes = np.zeros(len(spaced) - size, np.uint64)
        for ahead in range(size):
            hashes += spaced[ahead : ahead - size]
            hashes *= _ODD_MULTIPLIER
        hashes = hashes[slots]
        return (hashes ^ (hashes >> np.uint64(32))) * _ODD_MULTIPLIER


def split_words(texts: pa.Array) -> EncodedWords:
    """The words of texts that are not null."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.values.dictionary_encode()
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    counts = np.diff(sizes_to_offsets(is_word)[pieces.offsets.to_numpy()])
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)
