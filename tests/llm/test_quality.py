"""Tests for the quality classifier. The low-quality texts here are synthetic and deliberately corrupted."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    make_documents_df,
    random_text,
    read_table_rows,
    table,
    sorted_rows,
)
from tillcast.llm.quality import (
    VOTE_WEIGHT_EXPONENT,
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
    compute_term_weights,
)
from tillcast.llm.queries import quality_scores


def make_low_quality_text(seed):
    text = random_text(seed, 60)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 60,
    ][seed % 3]


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows).selectExpr(
        "*", "'x' AS text"
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (k, make_low_quality_text(k) if k < 40 else random_text(k, 60))
        for k in range(100)
    ]
    edge_case_labels = [(None, 0), (500, 0), (7, None), (99, 1)]
    labels_df = labels(
        spark, [*((k, int(k >= 40)) for k in range(100)), *edge_case_labels]
    )
    return fit_quality_model(
        make_documents_df(spark, [*rows, rows[0], (None, "no id")]), labels_df
    )


def test_scores_match_brute_force_weighted_knn(model):
    texts = pa.array(
        [
            f"{random_text(200 + k, k % 50)} {make_low_quality_text(300 + k)[: 2 * k]} end"
            for k in range(300)
        ]
    )
    expected = []
    for vector in compute_term_weights(texts) @ model.projection:
        cosines = model.vectors @ vector / np.linalg.norm(vector)
        top_k_mask = cosines >= np.sort(cosines)[-model.neighbours] - 1e-9
        expected.append(
            np.average(
                model.labels[top_k_mask],
                weights=cosines[top_k_mask] ** VOTE_WEIGHT_EXPONENT,
            )
        )
    assert model.scores(texts) == pytest.approx(expected) and any(
        0 < score < 1 for score in expected
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, make_low_quality_text(150)),
        (4, make_low_quality_text(151)),
        (4, make_low_quality_text(151)),
        (5, make_low_quality_text(153) * 5000),
    ]
    scores = make_documents_df(spark, rows).select(
        "doc_id", quality_score(spark, model)
    )
    assert sorted_rows(scores) == sorted_rows(
        [(1, 0.6), (2, 0.6), (3, 0.6), (None, 0.0), (4, 0.0), (4, 0.0), (5, 0.0)]
    )


def test_filter_keeps_high_quality_rows_and_all_columns(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, random_text(150, 80)),
            (2, make_low_quality_text(152)),
            (3, f"{random_text(150, 80)} {make_low_quality_text(151) * 30}"),
        ],
    )
    assert sorted_rows(filter_by_quality_score(docs, model)) == sorted_rows(
        docs.filter("doc_id = 1")
    )


def test_model_size_is_capped_by_max_labelled(spark):
    docs = make_documents_df(spark, [(k, random_text(k, 9)) for k in range(50)])
    labels_df = labels(spark, [(k, 1) for k in range(90)])
    assert len(fit_quality_model(docs, labels_df, max_labelled=10).vectors) == 10


def test_handles_empty_input(spark, model):
    untrained_model = fit_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        make_documents_df(spark, [(1, "text")])
        .select(quality_score(spark, untrained_model))
        .first()[0]
        == 0.5
    )
    assert filter_by_quality_score(make_documents_df(spark, []), model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9

    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert sorted_rows(quality_scores(spark, str(tmp_path))) == sorted_rows(rows)
