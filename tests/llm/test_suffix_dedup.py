import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    random_text,
    read_table_rows,
    sorted_rows,
)
from tests.support import session_settings
from tillcast.llm.arrays import sliding_uint64
from tillcast.llm.queries import repeated_passages
from tillcast.llm.suffix_dedup import (
    _sample_splitters,
    remove_repeats,
    find_repeated_spans,
)
from tillcast.llm.suffix_sort import SuffixRecordLayout, multikey_quicksort
from tillcast.llm.texts import text_bytes


def brute_force_dedup(rows, length):
    """Yield each document's ID, size, removed spans and kept bytes by indexing every byte window in a dict."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), [
            (offsets[0], offsets[-1] + 1) for offsets in removed_runs
        ], kept_bytes


def assert_matches_brute_force(spark, rows, length, bucket_bytes):
    result_rows = find_repeated_spans(
        make_documents_df(spark, rows), length, bucket_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(rows, length))


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200),
    st.integers(1, 30),
)
def test_multikey_quicksort_matches_lexicographic_byte_order(values, length):
    data = bytes(values)
    starts = np.arange(len(values) - length + 1)
    order, differs_from_previous = multikey_quicksort(
        sliding_uint64(np.array(values, np.uint8)), starts, length
    )
    substrings = [data[start : start + length] for start in order]
    assert substrings == sorted(data[start : start + length] for start in starts)
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip(substrings, [None, *substrings])
    ]


@pytest.mark.parametrize("length", [1, 9, 24, 50])
def test_two_letter_alphabet_matches_brute_force_across_bucket_boundaries(
    spark, length
):
    rng = random.Random(length)
    rows = [
        (i - 20, "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 400))))
        for i in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_bytes=500)


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    common_passage = random_text(0, 60)
    repeated_passage = random_text(1, 30)
    rows = [
        (
            100 + i,
            f"{random_text(10 + i, i % 7)} {common_passage} {random_text(500 + i, 5)}",
        )
        for i in range(150)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, common_passage),
        (5, f"{repeated_passage} {repeated_passage}"),
        (6, repeated_passage),
    ]
    rows += [
        (7, "\0" * 120),
        (8, "\0" * 49),
        (9, "\0" * 50),
        (10, random_text(2, 40)),
        (10, random_text(2, 40)),
    ]
    rows += [
        (300, common_passage),
        (300, random_text(3, 80)),
        (11, random_text(4, 30_000)),
        (12, f"x{random_text(4, 30_000)}y"),
    ]
    assert_matches_brute_force(spark, rows, 50, bucket_bytes=20_000)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(5, 40).replace("é", "e")
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49]),
        (5, text[:50]),
    ]
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed))
        for row in find_repeated_spans(make_documents_df(spark, rows)).collect()
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(0, 50)]}


def test_remove_repeats_preserves_multibyte_characters_and_columns(spark):
    # The repeated span starts at the second byte of one UTF-8 character and ends at the first byte of another.
    middle = "x" * 60
    docs_df = make_documents_df(
        spark, [(1, f"\xe9{middle}\xe4"), (2, f"\xa9{middle}\xf6"), (3, None)]
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, f"\xe9{middle}\xe4"),
        (2, "\xa9\xf6"),
        (3, None),
    ]


def test_high_shuffle_partition_count_does_not_reduce_splitter_count(spark):
    texts_df = make_documents_df(
        spark, [(k, random_text(k, 500)) for k in range(50)]
    ).select("doc_id", text_bytes())
    settings = {
        "spark.sql.shuffle.partitions": "300",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert len(_sample_splitters(texts_df, SuffixRecordLayout(50), 10_000)) >= 18


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_repeated_passages_report_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted_rows(repeated_passages(spark, small_dir)) == sorted_rows(expected)
