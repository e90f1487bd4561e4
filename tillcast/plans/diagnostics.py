"""Time series diagnostics: seasonal decomposition and stationarity tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import decomposition
from tillcast.operators.histories import unpack
from tillcast.operators.series import SERIES_KEYS, ScopeChoice, with_series_id
from tillcast.operators.sizing import repartition_by_key
from tillcast.operators.stationarity import stationarity_summary, unit_root_tests
from tillcast.options import SEASONAL_PERIODS, DAYS_PER_WEEK
from tillcast.plans.inputs import read_histories, read_series
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import materialize


def diagnostics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: ScopeChoice = "all",
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Test each series for stationarity in its raw, differenced and log-differenced forms.

    Writes ``stationarity`` and ``decomposition``.
    """
    histories = materialize(read_histories(spark, data_dir, scope))
    return OutputFolder(spark, output_dir).save_all(
        stationarity=with_series_id(stationarity_summary(histories)),
        decomposition=with_series_id(
            decomposition.decompose(
                unpack(repartition_by_key(histories, *SERIES_KEYS)), period
            )
        ),
    )["stationarity"]


def seasonal_decomposition(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Decompose each series of at least two periods into additive trend, seasonal and residual components."""
    return with_series_id(
        decomposition.decompose(read_series(spark, data_dir, scope), period)
    )


def seasonal_profiles(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    periods: Sequence[int] = SEASONAL_PERIODS[1:],
) -> DataFrame:
    """Compute the fortnightly, monthly, quarterly and yearly seasonal profiles per series, each summing to 0."""
    return with_series_id(
        decomposition.profiles(read_series(spark, data_dir, scope), periods),
        "period",
        "phase",
        "seasonal",
    )


def seasonal_strength(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    periods: Sequence[int] = SEASONAL_PERIODS,
) -> DataFrame:
    """Score seasonal strength from 0 to 1 per series and period, so series can be compared without plotting."""
    return with_series_id(
        decomposition.strengths(read_series(spark, data_dir, scope), periods)
    )


def residual_outliers(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    deviations: float = decomposition.OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find trading days that trend and weekly seasonality do not explain, such as data entry errors."""
    return with_series_id(
        decomposition.outliers(
            read_series(spark, data_dir, scope), deviations=deviations
        )
    )


def adf_test(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Compute the augmented Dickey-Fuller statistic and p-value for each series, selecting the lag by AIC."""
    return with_series_id(unit_root_tests(read_histories(spark, data_dir, scope)))
