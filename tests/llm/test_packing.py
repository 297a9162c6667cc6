import math
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from meterflow.llm import packing, queries
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    texts = [row[1] or "" for row in rows]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], piece_index, piece_index * capacity, len(piece), piece.tobytes())
        for row, ids in zip(
            rows, (np.array([*encoding.ids, 1], "<u4") for encoding in encodings)
        )
        for piece_index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        )
    ]


def filled_lengths(packed_df) -> list[int]:
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_starts_with_longest_piece_and_minimizes_slack(seed):
    lengths = np.random.default_rng(seed).integers(1, 70, 12)
    remaining = Counter(lengths.tolist())
    for longest, *others in packing.minimum_slack_bins(lengths, 100):
        assert longest == max(remaining.elements())
        remaining[longest] -= 1
        sums = {
            sum(subset)
            for k in range(12)
            for subset in combinations(remaining.elements(), k)
        }
        assert sum(others) == max(total for total in sums if total <= 100 - longest)
        remaining.subtract(others)
    assert not any(remaining.values())


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert len(list(packing.minimum_slack_bins(np.array([4, 4, 3, 3, 3, 3]), 10))) == 2


def test_sample_corpus_packing_is_near_optimal(spark, delivery, delivered_texts):
    packed_df = queries.packed_pieces(spark, delivery)
    expected = expected_pieces(delivered_texts, tokenizer_path(), 4096)
    assert [row[:5] for row in collect_sorted_rows(packed_df)] == [
        (*r[:4], zlib.crc32(r[4])) for r in expected
    ]
    lengths = filled_lengths(packed_df)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding_regardless_of_whitespace_sensitivity(
    corpus, name
):
    texts = [
        "It's  'll é ́ ΟΔΟΣ\x1c<|endoftext|>x \xa0 12",
        "a b c",
        "a b c d",
        "\xa0",
    ]
    rows = list(enumerate(texts))
    path = tokenizer_path(name)
    assert collect_sorted_rows(
        packing.tokenize_into_pieces(corpus(rows), path, 1, 4)
    ) == expected_pieces(rows, path, 4)


def test_edge_case_rows_round_trip_through_multi_pool_packing(odd_corpus):
    pieces_df = with_conflicting_columns(
        packing.tokenize_into_pieces(odd_corpus, tokenizer_path(), 1, 512)
    )
    packed_df = packing.pack_pieces(pieces_df, 512, pool_size=100)
    assert max(filled_lengths(packed_df)) == 512
    unpacked = [
        (doc_id, piece.tobytes())
        for _, ids, doc_ids, offsets in packing.build_sequences(packed_df).collect()
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    expected = expected_pieces(EDGE_CASE_ROWS, tokenizer_path(), 512)
    assert_same_rows(unpacked, [(row[0], row[4]) for row in expected])


@pytest.mark.parametrize("length", ["NULL", "11"])
def test_invalid_piece_length_fails_job(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        packing.pack_pieces(
            spark.sql(f"SELECT bigint({length}) AS length"), 10
        ).collect()


def test_empty_corpus_returns_no_rows(corpus):
    assert (
        collect_sorted_rows(
            packing.pack_pieces(queries.build_default_pieces(corpus([])))
        )
        == []
    )
