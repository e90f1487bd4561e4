"""Jobs that score and publish forecasts submitted by planners and external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, sqrt, try_divide, when

from tillcast.functions.forecasts import floor_at_zero, release_columns
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.reports import STORE_DAY_KEY
from tillcast.operators.scoring import explode_forecasts, score_days, with_rank
from tillcast.options import HOLDOUT_DAYS
from tillcast.plans.inputs import (
    read_baseline_holdouts,
    read_planner_forecasts,
    read_series,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_table

# Scores equal to this many decimal places count as a tie, e.g. when one planner copies another.
RANK_DECIMALS = 6
# A baseline RMSPE below this threshold is effectively zero, so ratios against it are undefined.
FLAWLESS_RMSPE = 1e-9


def align_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join planner forecasts to actual sales on store and date, dropping dates outside the store's series."""
    raw_forecasts = read_table(spark, data_dir, "planner_forecasts")
    in_forecast_period = col("date").between(
        raw_forecasts.agg(F.min("date")).scalar(),
        raw_forecasts.agg(F.max("date")).scalar(),
    )
    actuals = read_series(spark, data_dir, "stores").filter(in_forecast_period)
    joined = read_planner_forecasts(spark, data_dir).join(
        actuals.hint("merge"), list(STORE_DAY_KEY)
    )
    return joined.select(
        "store", "model", "date", col("sales").alias("actual"), "forecast", "is_imputed"
    )


def forecast_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank the forecast sources within each store.

    Exports ``planner_leaderboard`` as CSV.
    """
    scores = score_days(align_actual_forecast(spark, data_dir), ["store", "model"])
    ranked = with_rank(
        scores.withColumn("n_days", col("n_days").cast("int")), ["store"], RANK_DECIMALS
    )
    return OutputFolder(spark, output_dir).export("planner_leaderboard", ranked)


def skill_against_naive(
    spark: SparkSession, data_dir: str, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Count the stores where each source beats the baseline, and compute its median RMSPE ratio to the baseline."""
    holdout = explode_forecasts(
        read_baseline_holdouts(spark, data_dir, "stores", horizon).filter(
            col("n_train") > 0
        )
    )
    baseline = holdout.filter(col("actual") != 0).select(
        *STORE_DAY_KEY, "actual", col("forecast").alias("baseline")
    )
    planner_forecasts = read_planner_forecasts(spark, data_dir).filter(
        isnotnull("forecast")
    )
    joined = planner_forecasts.join(baseline.hint("merge"), list(STORE_DAY_KEY))
    planner_rmspe, naive_rmspe = (
        sqrt(avg(F.pow(try_divide(col("actual") - col(name), "actual"), 2))) * 100
        for name in ("forecast", "baseline")
    )
    per_store = joined.groupBy("store", "model").agg(
        when(naive_rmspe >= FLAWLESS_RMSPE, planner_rmspe / naive_rmspe).alias("ratio")
    )
    ratios = materialize(per_store.filter(isnotnull("ratio")))
    win_counts = ratios.groupBy("model").agg(
        count_if(col("ratio") < 1).alias("n_better")
    )
    medians = exact_quantiles(ratios, ["model"], "ratio", {"median_ratio": 0.5})
    return medians.join(win_counts, "model").select(
        "model", col("n_rows").alias("n_stores"), "n_better", "median_ratio"
    )


def publish_forecast_band(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Floor planner forecasts at zero and add lower and upper bounds and a value rounded to whole units.

    Exports ``forecast_band`` as CSV.
    """
    floored = read_planner_forecasts(spark, data_dir).withColumn(
        "forecast", floor_at_zero(col("forecast"))
    )
    with_bounds = floored.withColumns(release_columns(col("forecast")))
    return OutputFolder(spark, output_dir).export("forecast_band", with_bounds)
