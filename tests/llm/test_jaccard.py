import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    random_text,
    random_words,
    read_table_rows,
    sorted_rows,
)
from tillcast.llm.arrays import parent_indices
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillcast.llm.queries import near_duplicates
from tillcast.llm.signature_tree import build_shingle_bitmaps, find_similar_leaves


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(rows, width, threshold_pct):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield max(a, b), min(a, b), overlap / (len(left) + len(right) - overlap)


def brute_force_groups(rows, width, threshold_pct):
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for high, low, _ in brute_force_pairs(rows, width, threshold_pct):
        new_root, old_root = sorted((roots[high], roots[low]))
        if new_root != old_root:
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return sorted_rows(
        (doc_id, len(shingles(text, width)), roots[doc_id])
        for doc_id, text in rows
        if doc_id is not None
    )


def make_near_duplicates(seed, count):
    """Generate documents by applying a few edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(base_seed, rng.randint(30, 120)) + random_words(99, 25)
        for base_seed in range(5)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                ["one", "two"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.integers(1, 10),
)
def test_signature_tree_never_prunes_similar_pairs(sets, threshold_tenths):
    runs = np.array([run for run_set in sets for run in run_set])
    sizes = np.array([sum(9 * run + 1 for run in run_set) for run_set in sets])
    bitmaps = build_shingle_bitmaps(
        len(sets), parent_indices(list(map(len, sets))), runs, 9 * runs + 1
    )
    actual = zip(
        *find_similar_leaves(
            bitmaps, sizes, np.arange(len(sets)), Fraction(threshold_tenths, 10)
        )
    )
    overlaps = (
        (a, b, sum(9 * run + 1 for run in sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    assert set(actual) == {
        (a, b, n)
        for a, b, n in overlaps
        if 10 * n >= threshold_tenths * (sizes[a] + sizes[b] - n)
    }


@pytest.mark.parametrize(
    ("width", "percent", "slice_seats"), [(4, 85, 512), (5, 80, 8), (1, 97, 16)]
)
def test_groups_match_brute_force(spark, no_broadcast, width, percent, slice_seats):
    rows = make_near_duplicates(width, 250)
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, percent / 100, slice_seats
    )
    assert sorted_rows(actual) == brute_force_groups(rows, width, percent)


def test_pairs_and_membership_cover_all_edges(spark):
    rows = make_near_duplicates(7, 120)
    pairs, membership = find_similar_pairs(
        make_documents_df(spark, rows), slice_seats=8
    )
    canonical_ids = {doc_id: doc_id for doc_id, _ in rows} | dict(membership.collect())
    edges = [
        (*sorted((canonical_ids[a], canonical_ids[b]), reverse=True), similarity)
        for a, b, similarity in brute_force_pairs(rows, 5, 80)
    ]
    assert all((high == low) == (similarity == 1) for high, low, similarity in edges)
    assert sorted_rows(pairs) == sorted_rows({edge for edge in edges if edge[2] < 1})


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, random_text(1, 23)),
        (2, random_text(1, 20)),
        (3, random_text(2, 23)),
        (4, random_text(2, 19)),
    ]
    actual = find_near_duplicate_groups(make_documents_df(spark, rows), 4, 0.85)
    assert sorted_rows(actual) == [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)]


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\x0bWORDS "),
        (6, "two words more"),
    ],
    *[
        (7, "\xc9t\xe9"),
        (8, "\xe9t\xe9"),
        (None, "two words"),
        (9, random_text(1, 50)),
        (9, random_text(1, 50)),
    ],
    *[
        (10, random_text(2, 60_000)),
        (11, random_text(2, 59_000)),
        (12, "a " * 5000),
        (13, "a a a a a"),
    ],
]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (14, "two words"), (14, random_text(1, 50))]
    assert sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_groups(rows, 5, 80)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        zip([1, 2, 3, 4, 6, 7, 8, None, 9, 10, 12])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:])],
        "high long, low long",
    )
    assert sorted_rows(connected_components(edges)) == sorted_rows(
        (node, 0) for node in range(1, 40)
    )


def test_report_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert sorted_rows(near_duplicates(spark, medium_dir)) == brute_force_groups(
        rows, 4, 85
    )
