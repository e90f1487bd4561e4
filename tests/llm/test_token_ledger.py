from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, read_table_rows, sorted_rows
from tillcast.llm.queries import VOCABULARY_FILE, token_totals
from tillcast.llm.token_ledger import TokenLedger, count_tokens
from tillcast.llm.tokenizing import vocabulary_path
from tillcast.sources.storage import Location

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_bytes long, n_tokens long"


def make_counts_df(spark, *rows):
    return (
        spark.createDataFrame(list(rows), COUNTS_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "'x' AS n_docs")
    )


def ids(spark, *doc_ids):
    return make_documents_df(spark, ((doc_id, None) for doc_id in doc_ids))


def test_upserts_and_deletes_update_totals(spark, no_broadcast, out):
    ledger = TokenLedger(spark, out)
    ledger.commit(
        "a",
        make_counts_df(
            spark, (1, "web", "en", "v1", 40, 10), (2, "web", "en", "v1", 8, 2)
        ),
    )
    ledger.commit(
        "b",
        make_counts_df(
            spark, (1, "web", "en", "v2", 40, 9), (2, "web", "de", "v1", 12, 3)
        ),
    )
    german_totals = ("web", "de", "v1", 1, 12, 3)
    assert sorted_rows(ledger.totals()) == [
        german_totals,
        ("web", "en", "v1", 1, 40, 10),
        ("web", "en", "v2", 1, 40, 9),
    ]

    ledger.commit(
        "c",
        make_counts_df(spark, (1, "wiki", "en", "v1", 4, 1)),
        deleted=ids(spark, 1, 1, 77, None),
    )
    assert sorted_rows(ledger.totals()) == [
        german_totals,
        ("wiki", "en", "v1", 1, 4, 1),
    ]
    assert ledger.entries().groupBy().sum("n_docs", "n_bytes", "n_tokens").first() == (
        2,
        16,
        4,
    )


def test_batch_is_applied_exactly_once_after_failed_commit(spark, out, monkeypatch):
    batch_df = make_counts_df(
        spark, (1, "web", "en", "v1", 4, 1), (None, "web", "en", "v1", 8, 2)
    )

    def fail_write(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write", fail_write)
        TokenLedger(spark, out).commit("first", batch_df)
    ledger = TokenLedger(spark, out)
    assert ledger.totals().count() == 0
    assert ledger.commit("first", batch_df) and ledger.commit(
        "second", deleted=ids(spark, 1)
    )
    assert not TokenLedger(spark, out).commit("first", batch_df)
    assert sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 8, 2)]


def test_commits_after_snapshot_do_not_read_earlier_entries(spark, out):
    ledger = TokenLedger(spark, out, snapshot_every=2)
    ledger.commit(
        "a",
        make_counts_df(
            spark, (1, "web", "en", "v1", 40, 10), (2, "web", "en", "v1", 8, 2)
        ),
    )
    ledger.commit("b", make_counts_df(spark, (1, "web", "en", "v1", 20, 5)))
    ledger.commit(
        "c", make_counts_df(spark, (3, "web", "en", "v1", 4, 1)), deleted=ids(spark, 2)
    )
    assert ledger.entries().groupBy().sum("n_docs", "n_bytes", "n_tokens").first() == (
        2,
        24,
        6,
    )

    (first_entries_path,) = Path(out).glob("batches/*.a.*/entries/*.parquet")
    first_entries_path.write_text("damage made up for the test")
    ledger.commit(
        "d",
        make_counts_df(spark, (3, "web", "en", "v1", 12, 3)),
        deleted=ids(spark, 1, 2),
    )
    assert not ledger.commit("a", deleted=ids(spark, 3))
    assert sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 12, 3)]


def test_handles_edge_case_rows_and_empty_batches(spark, out):
    rows = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "one"),
        (4, "one " * 1_000_000),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "CAST(NULL AS STRING) AS source", "CAST(NULL AS STRING) AS lang"
    )
    ledger = TokenLedger(spark, out)
    ledger.commit(
        "empty", count_tokens(docs_df.limit(0), vocabulary_path(VOCABULARY_FILE))
    )
    ledger.commit("all", count_tokens(docs_df, vocabulary_path(VOCABULARY_FILE)))
    assert sorted_rows(ledger.totals().drop("tokenizer")) == [
        (None, None, 6, 4_000_017, 1_000_005)
    ]
    ledger.commit("fewer", deleted=ids(spark, 3, 4))
    assert sorted_rows(ledger.totals().drop("tokenizer")) == [(None, None, 3, 3, 1)]


def test_rejects_path_traversal_in_batch_id(spark, out):
    with pytest.raises(ValueError):
        TokenLedger(spark, out).commit("../other")


def test_token_totals_matches_direct_count_and_is_idempotent(spark, small_dir, out):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(VOCABULARY_FILE)))
    expected = defaultdict(int)
    for source, lang, text in read_table_rows(
        small_dir, "documents", "source", "lang", "text"
    ):
        expected[source, lang] += np.array(
            [1, len(text.encode()), len(tokenizer.encode(text).ids)]
        )
    for _ in range(2):
        totals_df = token_totals(spark, small_dir, out).drop("tokenizer")
        assert sorted_rows(totals_df) == sorted_rows(
            (*key, *sums.tolist()) for key, sums in expected.items()
        )
