"""Tests for incremental updates of persisted tables, including crash recovery."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.awkward_chain import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    days,
    make_report,
    run_sql,
    write_tables,
)
from tillcast.plans import updates, updates_sql
from tillcast.sources import saved_tables
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import MergeOnReadTable
from tillcast.sources.storage import Location, get_shared_dir

UPDATE_JOBS = {
    updates.merge_day_reports: updates_sql.MERGED_HISTORY,
    updates.compact_sales_history: updates_sql.MONTHLY_RECONCILIATION,
    updates.refresh_feature_table: updates_sql.MERGED_FEATURES,
    updates.refresh_store_forecasts: updates_sql.REFRESHED_FORECASTS,
}


class SimulatedCrash(Exception):
    pass


def stop_while_swapping(patch: pytest.MonkeyPatch) -> None:
    """Simulate a crash during a partition overwrite, after deleting the old files but before committing the new ones."""
    original_write = MergeOnReadTable._write

    def delete_partitions_and_crash(
        table: MergeOnReadTable, df, overwrite_mode: str
    ) -> None:
        if overwrite_mode == "static":
            return original_write(table, df, overwrite_mode)
        for partition in df.select(*table.partition_by).distinct().collect():
            partition_dirs = (
                f"{name}={value}".lower() for name, value in partition.asDict().items()
            )
            shutil.rmtree(
                Path(str(table.location), *partition_dirs), ignore_errors=True
            )
        raise SimulatedCrash

    patch.setattr(MergeOnReadTable, "_write", delete_partitions_and_crash)
    patch.setattr(saved_tables, "COMPACT_AFTER", 1)


def stop_before_marking(folder: str, patch: pytest.MonkeyPatch) -> None:
    """Simulate a crash after writing a batch or staged copy but before writing its commit marker."""
    original_write = Location.write

    def write_or_crash(marker: Location, text: str = "") -> None:
        if f"_changes/{folder}" in str(marker):
            raise SimulatedCrash
        original_write(marker, text)

    patch.setattr(Location, "write", write_or_crash)
    patch.setattr(saved_tables, "COMPACT_AFTER", 1)


def get_file_row_counts(output_dir: str, table: str) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(output_dir, table).rglob("*.parquet")
    }


@pytest.mark.parametrize("job", UPDATE_JOBS)
def test_interrupted_update_recovers_on_next_run(
    spark, awkward_dir, out, monkeypatch, job
):
    for inject_crash in (
        partial(stop_before_marking, "batch"),
        partial(stop_before_marking, "staged"),
        stop_while_swapping,
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch)
            job(spark, awkward_dir, out)
    assert_same_rows(
        job(spark, awkward_dir, out), run_sql(awkward_dir, UPDATE_JOBS[job])
    )
    assert not list(Path(out).glob("*/staged"))


@pytest.mark.parametrize(
    "job", [updates.merge_day_reports, updates.refresh_feature_table]
)
def test_merge_handles_out_of_order_and_duplicate_reports(
    spark, awkward_dir, tmp_path, out, job
):
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables["day_reports"], key=lambda row: row["sent_at"], reverse=True
    )
    for batch_id, batch in enumerate((newest_first[:700], newest_first[500:])):
        merged_df = job(
            spark,
            write_tables(tmp_path / str(batch_id), **tables | {"day_reports": batch}),
            out,
        )
    assert_same_rows(merged_df, run_sql(awkward_dir, UPDATE_JOBS[job]))


def test_correction_does_not_rewrite_base_files_until_compaction(spark, tmp_path, out):
    history = days(1, [10] * 80)
    null_key_reports = [
        make_report(1, 0, day(None, 3)),
        make_report(2, 0, day(1, None)),
    ] * 2
    updates.merge_day_reports(
        spark,
        write_tables(tmp_path / "a", store_days=history, day_reports=null_key_reports),
        out,
    )
    before = get_file_row_counts(out, "sales_history")
    reports = [make_report(4, 5, day(1, 40, 99)), null_key_reports[0]]
    updates.merge_day_reports(
        spark, write_tables(tmp_path / "b", day_reports=reports), out
    )
    assert (
        get_file_row_counts(out, "sales_history") == before
        and sum(get_file_row_counts(out, "sales_history_changes").values()) == 1
    )
    assert sorted(
        row.report_id
        for row in spark.read.parquet(f"{out}/report_quarantine").collect()
    ) == [1, 2]

    updates.sales_history(OutputFolder(spark, out)).compact()
    after = get_file_row_counts(out, "sales_history")
    assert len(before) == 3 and [
        path.parent.name for path in after.keys() - before
    ] == ["year_month=202102"]
    assert sum(after.values()) == 80 and not any(
        get_file_row_counts(out, "sales_history_changes").values()
    )
    stale_report_dir = write_tables(
        tmp_path / "c", day_reports=[make_report(3, 0, day(1, 40, 7))]
    )
    assert (
        updates.merge_day_reports(spark, stale_report_dir, out)
        .groupBy()
        .sum("sales")
        .first()[0]
        == 790 + 99
    )


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock cluster session with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
