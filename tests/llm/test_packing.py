import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    random_text,
    read_table_rows,
    sorted_rows,
)
from tillcast.llm import tokenizing
from tillcast.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
    tokenize_into_pieces,
)
from tillcast.llm.queries import VOCABULARY_FILE, packed_sequences
from tillcast.llm.tokenizing import Encoder, vocabulary_path

SPECIAL_CHARS = "\0\x85\xa0\xe9\N{COMBINING TILDE}\N{GREEK CAPITAL LETTER SIGMA}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{BULLET}"
FRAGMENTS = [*" \n\t\r~.'sA1", *SPECIAL_CHARS, "  ", " ~", "word", "<|endoftext|>"]


@cache
def loaded(name=VOCABULARY_FILE):
    return Tokenizer.from_file(str(vocabulary_path(name))), Encoder(
        vocabulary_path(name)
    )


def reference_token_ids(text, name=VOCABULARY_FILE):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, texts, name=VOCABULARY_FILE):
    ids, sizes = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(sizes)[:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def collect_sequences(rows, capacity):
    """Group pieces by sequence, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total_length <= capacity
    return sequences


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_tokenizer(loaded(name)[1], texts, name)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_trailing_whitespace_is_encoded_independently_of_next_text(name):
    assert_matches_tokenizer(
        loaded(name)[1], ["", "\n\n", "~", "a  ", "", "b", " ", "c\n\n"], name
    )


def test_cache_overflow_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 16)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 500)
    encoder = Encoder(vocabulary_path(VOCABULARY_FILE))
    for count in (40, 300, 40, 41):
        assert_matches_tokenizer(encoder, [random_text(0, count)])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(vocabulary_path("byte_bpe_50k.json").read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_tokenizer(Encoder(path), ["one two\nthree", ""], str(path))


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 12)
    ):
        candidate_gaps = [*gaps, 12]
        outcomes = {
            k: [*gaps[:k], gap - length, *gaps[k + 1 :]]
            for k, gap in enumerate(candidate_gaps)
            if gap >= length
        }
        costs = {
            k: sum(n * n for gap, n in Counter(new_gaps).items() if gap)
            for k, new_gaps in outcomes.items()
        }
        assert (costs[sequence], 12 - offset) == min(
            (cost, candidate_gaps[k]) for k, cost in costs.items()
        )
        gaps = outcomes[sequence]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        pack_sum_of_squares(np.array([13]), 12)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 63),
        (5, "a " * 64),
    ]
    rows += [
        (6, random_text(0, 20_000)),
        *((10 + i, random_text(i, i % 25)) for i in range(200)),
    ]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, rows), vocabulary_path(VOCABULARY_FILE), capacity=64
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'x' AS row", "'x' AS pool", "'x' AS offset"),
        64,
        pool_pieces=400,
    )
    assert sorted_rows(packed.select(pieces.columns)) == sorted_rows(
        expected_pieces(rows, 64)
    )
    sequences = collect_sequences(packed.collect(), 64)
    assembled = {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed).collect()
    }
    assert assembled == {
        k: (b"".join(p.ids for p in seq), [p.doc_id for p in seq])
        for k, seq in sequences.items()
    }


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(xxhash64(id), 100) + 1 AS length"
    )
    assert sorted_rows(pack_pieces(pieces, 100, 1000)) == sorted_rows(
        pack_pieces(pieces.repartition(3), 100, 1000)
    )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []), vocabulary_path(VOCABULARY_FILE)
            )
        ).count()
        == 0
    )


def test_report_contains_all_pieces_with_near_optimal_packing(spark, medium_dir):
    rows = packed_sequences(spark, medium_dir).collect()
    expected = expected_pieces(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert (
        len(collect_sequences(rows, 2048))
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
