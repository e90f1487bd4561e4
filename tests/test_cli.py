import pytest

from tests.support import days, write_tables
from tillcast.cli import find_jobs, main


def test_runs_job_with_options_and_prints_rounded_scores(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, store_days=days(1, [10] * 7 + [30]) + days(2, [5])
    )
    main(["naive_backtest", data_dir, "scope=[1]", "horizon=1"])
    stdout = capsys.readouterr().out
    assert "store_1" in stdout and "|66.67|" in stdout and "store_2" not in stdout


def test_save_option_writes_result_as_parquet(spark, tmp_path, out):
    main(
        [
            "list_stores",
            write_tables(tmp_path, store_days=days(4, [1, 2])),
            "--save",
            out,
        ]
    )
    assert spark.read.parquet(out).collect() == [(4,)]


@pytest.mark.parametrize(
    "arguments",
    [["guess", "."], ["list_stores", ".", "colour=red"], ["adf_test", ".", "7"]],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_find_jobs_excludes_helper_functions():
    jobs = find_jobs()
    assert {"naive_backtest", "stream_csv_ingest", "import_csv"} <= jobs.keys()
    assert not {"read_table", "read_histories", "read_stream"} & jobs.keys()
