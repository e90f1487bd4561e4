import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import day, days, write_tables
from tillcast.plans.exploration import store_daily


def test_store_daily_filters_stores_and_keeps_closed_days(spark, tmp_path):
    rows = [day(1, 0), day(1, 1, open=0), day(1, 200), day(1, 200), day(2, 0)]
    daily_df = store_daily(
        spark, write_tables(tmp_path, store_days=rows), stores=[1], keep_closed=True
    )
    assert [row.day_no for row in daily_df.orderBy("date").collect()] == [1, 2, 3, 3]
