import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.plans import exploration, exploration_sql
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputFolder


def test_export_preserves_special_characters_and_float_precision(spark, out):
    # Synthetic strings that cover CSV quoting and escaping edge cases.
    texts = [
        None,
        "",
        " ",
        "\ta\t",
        "a\rb",
        "a,\r\n\n,b",
        '"',
        '""',
        'a\\"',
        "#",
        "NaN",
        "\0",
        "😀",
        "x" * 100_000,
    ]
    numbers = [None, 0.1 + 0.2, 1e308, 5e-324, -math.inf, 1e17, 1 / 3] * 2
    df = spark.createDataFrame(
        pa.table({"id": range(len(texts)), "text": texts, "number": numbers})
    )
    assert sorted(OutputFolder(spark, out).export("odd", df).collect()) == df.collect()


def test_save_overwrites_only_the_target_table(spark, out):
    folder = OutputFolder(spark, out)
    folder.save_all(first=spark.range(50), second=spark.range(5))
    folder.save("first", spark.range(2))
    assert (folder.read("first").count(), folder.read("second").count()) == (2, 5)


def test_default_output_folder_is_unique_and_under_checkpoint_dir(spark):
    first_root = OutputFolder(spark).root
    second_root = OutputFolder(spark).root
    assert (
        first_root != second_root
        and spark.conf.get("spark.checkpoint.dir") in first_root
    )


def test_reports_write_auxiliary_tables(spark, small_dir, out):
    folder = OutputFolder(spark, out)
    exploration.overview_report(spark, small_dir, out)
    assert_same_rows(
        folder.read("network_daily"), run_sql(small_dir, exploration_sql.NETWORK_DAILY)
    )
    exploration.exploration_report(spark, small_dir, out)
    assert_same_rows(
        folder.read("network_rolling_stats"),
        run_sql(small_dir, exploration_sql.NETWORK_ROLLING_STATS),
    )
    assert_same_rows(
        folder.read("sales_by_store_segment"),
        run_sql(small_dir, exploration_sql.SEGMENT_MEANS),
    )
    assert folder.read("sales_customers_sample").count() == 5000


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
