"""Tests for streaming jobs with incremental, out-of-order input and query restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    days,
    on,
    make_report,
    write_tables,
)
from tillcast.plans.exploration import overview_report
from tillcast.streaming.exports import stream_csv_ingest
from tillcast.streaming.reports import (
    stream_enrich_reports,
    stream_forecast_scores,
    stream_latest_reports,
)
from tillcast.streaming.totals import (
    stream_network_daily,
    stream_next_step_features,
    stream_store_weekly,
)

SOURCES = {
    stream_csv_ingest: "day_files",
    stream_network_daily: "store_days",
    stream_store_weekly: "store_days",
    stream_next_step_features: "store_days",
    stream_latest_reports: "day_reports",
    stream_enrich_reports: "day_reports",
    stream_forecast_scores: "day_reports",
}


class StreamSourceDir:
    """A data directory in which one table is a streaming source, appended to one Parquet file at a time."""

    def __init__(self, base_dir: Path, table: str, **static_tables):
        self.data_dir = write_tables(base_dir, **static_tables)
        self.table = table
        self.files = base_dir / f"{table}.parquet"
        self.files.unlink()
        self.files.mkdir()

    def deliver(self, rows: list[dict]) -> Path:
        path = self.files / f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), path)
        return path


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash between writing a micro-batch and committing it, so Spark replays the batch on restart."""
    last_commit = max(
        Path(output_dir).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_running_totals_survive_shared_output_dir_and_table_deletion(
    spark, tmp_path, out
):
    source = StreamSourceDir(tmp_path / "data", "store_days")
    source.deliver(days(1, [10] * 40))
    expected = stream_network_daily(spark, source.data_dir, out).toArrow()
    overview_report(spark, source.data_dir, out)
    assert_same_rows(stream_network_daily(spark, source.data_dir, out), expected)
    shutil.rmtree(Path(out, "running_totals"))
    assert_same_rows(stream_network_daily(spark, source.data_dir, out), expected)


def test_score_is_retracted_when_only_scored_day_is_marked_closed(spark, tmp_path, out):
    planner_forecasts = [
        {"store": 1, "model": "hunch", "date": on(0), "forecast": 90.0}
    ]
    source = StreamSourceDir(
        tmp_path / "data", "day_reports", planner_forecasts=planner_forecasts
    )
    assert stream_forecast_scores(spark, source.data_dir, out).collect() == []
    source.deliver([make_report(1, 0, day(1, 0, 100))])
    assert stream_forecast_scores(spark, source.data_dir, out).first()[:3] == (
        "hunch",
        1,
        10,
    )
    source.deliver([make_report(2, 1, day(1, 0, 0, open=0))])
    assert stream_forecast_scores(spark, source.data_dir, out).collect() == []
    assert spark.read.parquet(f"{out}/forecast_scores").count() == 0
