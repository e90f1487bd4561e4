import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    random_text,
    random_words,
    read_table_rows,
    table,
    sorted_rows,
)
from tillcast.llm.cgk import find_best_alignments, walks_for_recall
from tillcast.llm.decontamination import drop_contaminated, find_leaks
from tillcast.llm.queries import benchmark_leaks


def make_benchmark_df(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def min_edit_distance(item, words):
    """Return the minimum edit distance between ``item`` and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(words, count, rng):
    words = list(words)
    for _ in range(count):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + n_deleted] = [
            f"new{rng.randrange(1000)}"
        ] * n_inserted
    return words


@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=12)] * 2)
def test_alignment_returns_exact_edit_distance(item, words):
    edits, _, _ = find_best_alignments(
        np.array([item]), np.array([len(item)]), np.array([words])
    )
    assert edits[0] == min_edit_distance(item, words)


def test_higher_target_recall_requires_more_walks():
    lengths = np.arange(10, 65)
    assert walks_for_recall(lengths, lengths // 5, 0.5) < walks_for_recall(
        lengths, lengths // 5, 0.99
    )


def test_finds_edited_copies_at_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [random_words(item_id, 8 + item_id) for item_id in range(57)]
    rows, expected = [], {}
    for doc_id in range(1200):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id]) // 5
        edited_item = apply_random_edits(
            items[item_id], max_edits + rng.choice([0, 0, 0, 2]), rng
        )
        words = (
            random_words(1000 + doc_id, doc_id % 9)
            + edited_item
            + random_words(5000 + doc_id, doc_id % 4)
        )
        rows.append((doc_id, " ".join(words)))
        if (edits := min_edit_distance(items[item_id], words)) <= max_edits:
            expected[doc_id, item_id] = edits
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    actual = {(row.doc_id, row.item_id): row.edits for row in leaks.collect()}
    assert actual.keys() <= expected.keys() and len(expected) < len(rows)
    assert len(actual.items() & expected.items()) >= 0.99 * len(expected)


def test_handles_edge_case_rows_with_sharded_benchmark_index(spark):
    item = random_text(1, 20)
    long_item = random_words(2, 600)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, " ?! "),
        (4, " ".join(long_item)),
        (None, random_text(3, 12)),
        (5, "zzz"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, item.upper().replace(" ", ",\n")),
        (4, item),
        (4, item),
    ]
    rows += [
        (5, f"{random_text(9, 400_000)} {item}"),
        (6, " ".join(long_item[120:180])),
        (7, random_text(3, 12)),
    ]
    rows += [
        (8, "say zzz"),
        (9, random_text(1, 10)),
        (10, " ".join(random_words(1, 20)[10:])),
    ]
    expected = [
        (3, 1, 0, 0, 20),
        (4, 1, 0, 0, 20),
        (5, 1, 0, 400_000, 20),
        (6, 4, 0, 0, 60),
        (7, None, 0, 0, 12),
    ]
    actual = find_leaks(
        make_documents_df(spark, rows).coalesce(1),
        make_benchmark_df(spark, items),
        index_bytes=2000,
    )
    assert sorted_rows(actual) == sorted_rows([*expected, (8, 5, 0, 1, 1)])


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark, no_broadcast):
    docs = make_documents_df(
        spark, [(1, random_text(1, 30)), (2, random_text(2, 30)), (3, None)]
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, random_text(1, 15))])
    )
    assert clean_df.columns == docs.columns and sorted_rows(
        clean_df.select("doc_id")
    ) == [(2,), (3,)]


def test_handles_empty_input(spark):
    assert (
        find_leaks(
            make_documents_df(spark, [(1, "some text"), (2, "")]),
            make_benchmark_df(spark, []),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "some text")])
        ).count()
        == 0
    )


def test_report_flags_every_verbatim_copy(spark, medium_dir):
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    report = {row.doc_id: row for row in benchmark_leaks(spark, medium_dir).collect()}
    texts = read_table_rows(medium_dir, "documents", "doc_id", "text")
    exact_matches = {
        doc_id: {item_id for item_id, item in items if item in text}
        for doc_id, text in texts
    }
    assert all(
        item_ids <= set(report[doc_id].item_ids)
        for doc_id, item_ids in exact_matches.items()
    )
    assert (
        0
        < sum(row.contaminated for row in report.values())
        <= 1.2 * sum(map(bool, exact_matches.values()))
    )
