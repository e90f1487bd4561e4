"""Tests for license detection. The notices here are synthetic test data and do not grant any license."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    has_python_udf,
    read_table_rows,
    sorted_rows,
)
from tillcast.llm.license_rules import RULES, LicenseRule
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.queries import license_labels

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License,\nVersion 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0, formerly CC BY. All rights reserved.": [
        "cc-by-nc-sa",
        "cc-by",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "TOUS DROITS R\xc9SERV\xc9S": ["all-rights-reserved"],
    "Permit licenses are issued by the general public office, mit Stempel.": [],
}


def standing(row):
    return [detection.label for detection in row.detections if not detection.suppressed]


def expected_base_report(doc_id, text):
    words = [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (k, label)
        for name, label in BASE_LICENSES.items()
        for k in find_phrase_positions(name.split(), words)
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_phrase_positions(phrase, words):
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


@settings(deadline=None, max_examples=1500)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    assert set(rule.keywords) <= set(
        data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    )


@pytest.mark.parametrize("pattern", ["(a|b)", "a b|c d", "gplv?2"])
def test_rejects_rule_without_keyword(pattern):
    with pytest.raises(ValueError):
        assert LicenseRule("label", pattern, 1.0).keywords


def test_most_specific_rule_takes_precedence(spark):
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(standing, rows)) == list(NOTICES.values())


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {"inner": "b", "right": "c d", "left": "a b c", "twin": "a b c"}
    rules = [LicenseRule(label, pattern, 1.0) for label, pattern in patterns.items()]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(["a b c", "a b c d", "b a b c c d"])), rules
    ).orderBy("doc_id")
    assert list(map(standing, result_df.collect())) == [
        ["left"],
        ["right"],
        ["inner", "left", "right"],
    ]


def test_detection_is_suppressed_by_non_adjacent_higher_priority_match(spark):
    rules = [
        LicenseRule("strong", "c d e", 1.0),
        LicenseRule("fair", "a b c", 1.0),
        LicenseRule("fair", "e f g", 1.0),
    ]
    rules += [LicenseRule("weak", "b c d", 1.0), LicenseRule("weak", "d e f", 1.0)]
    texts = ["c d e f g", "a b c d e", "d e f g", "c d e e f g"]
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(standing, rows)) == [
        ["strong"],
        ["strong"],
        ["fair"],
        ["strong", "fair"],
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = scan_licenses(
        make_documents_df(
            spark, [(1, "cc by"), (1, "cc by"), (1, "none"), (None, "MIT License")]
        )
    ).collect()
    assert sorted_rows((row.doc_id, standing(row)) for row in rows) == [
        (1, ["cc-by"]),
        (1, []),
        (None, ["mit"]),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_without_python_udfs(spark, medium_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "--",
        "cc by cc by",
        "CC_BY<$1>",
        "acc by",
        "cc by\xe9",
        "MİT License",
        "cc\xa0by",
    ]
    edge_cases.append("cc by " * 30_000)
    rows = [
        *read_table_rows(medium_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, -len(edge_cases)),
    ]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    report = license_labels(spark, str(tmp_path))
    actual = report.collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        expected_base_report(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) for row in actual)
    assert "cc-by,cc-by-nc" in {row.labels for row in actual} and not has_python_udf(
        report
    )
