"""Run a job from the command line: ``python -m tillcast JOB DATA_DIR [OPTION=VALUE ...]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround

from tillcast.functions.metrics import METRICS
from tillcast.plans import (
    analysis,
    backtests,
    comparison,
    diagnostics,
    exploration,
    forecasts,
    ingest,
    planners,
    saved_fits,
    series,
    updates,
)
from tillcast.session import build_session
from tillcast.streaming import exports, reports, totals

DATA_JOBS = (ingest, updates, exploration, series, diagnostics)
MODEL_JOBS = (forecasts, saved_fits, backtests, planners, comparison, analysis)
STREAMING_JOBS = (exports, reports, totals)

# Decimal places for console output. Saved tables are never rounded.
DISPLAY_DECIMALS = {**dict.fromkeys(METRICS, 2), "forecast": 0}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in DATA_JOBS + MODEL_JOBS + STREAMING_JOBS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def round_for_display(df: DataFrame) -> DataFrame:
    """Round metrics to two decimals and forecasts to whole units, using half-even rounding."""
    return df.withColumns(
        {
            name: bround(name, n)
            for name, n in DISPLAY_DECIMALS.items()
            if name in df.columns
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_intermixed_args(argv)
    job, options = jobs[args.job], dict(args.options)
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        round_for_display(result_df).show(args.rows, truncate=False)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillcast",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="OPTION=VALUE",
        help="JSON or plain text",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OPTION=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
