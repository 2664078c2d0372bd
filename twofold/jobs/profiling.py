"""Profile raw weather files before training."""

import functools

from pyspark.sql import DataFrame, SparkSession

from twofold.cluster import run_concurrently
from twofold.jobs.rain import ingest_observations
from twofold.jobs.run import JobRun, landed_files
from twofold.operators.binning import compute_histograms, compute_pair_grid
from twofold.operators.cleaning import drop_columns, drop_sparse_columns
from twofold.operators.encoding import describe_encoded_schema
from twofold.operators.profiling import (
    describe,
    get_distinct_values,
    build_missing_report,
    rank_missing,
)
from twofold.operators.sampling import head
from twofold.sources.catalog import (
    DATE_LOCATION_COLUMNS,
    WIND_DIRECTION_COLUMNS,
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
)

PREVIEW_ROWS = 1000


def run_profile_job(
    spark: SparkSession, data_path: str, output: str, by_header: bool = False
) -> dict[str, DataFrame]:
    """Ingest the files once, write all reports concurrently, and return the saved reports keyed by name.

    Args:
        data_path: CSV files with headers, or a ``.parquet`` table of their lines.
        output: destination for ``observations``, including quarantined rows, and one folder per report.
        by_header: match columns by each file's header rather than by position.
    """
    run = JobRun(
        spark, output, {"data": landed_files(spark, data_path), "by_header": by_header}
    )
    observations = ingest_observations(run, data_path, by_header)
    report_builders = {
        "summary": lambda: describe(observations, MEASUREMENT_COLUMNS),
        "missing_values": lambda: rank_missing(
            build_missing_report(observations, OBSERVATION_COLUMNS)
        ),
        "locations": lambda: get_distinct_values(observations, "location", "line_id"),
        "histograms": lambda: compute_histograms(observations, MEASUREMENT_COLUMNS),
        "pair_grid": lambda: compute_pair_grid(observations, MEASUREMENT_COLUMNS),
        "first_rows": lambda: head(observations, "line_id", PREVIEW_ROWS),
        "encoded_columns": lambda: build_encoded_features(observations, "line_id"),
    }
    reports = run_concurrently(
        spark, [functools.partial(run.table, *item) for item in report_builders.items()]
    )
    run.complete()
    return dict(zip(report_builders, reports))


def build_encoded_features(observations: DataFrame, id_col: str) -> DataFrame:
    """Describe the training schema after dropping sparse columns and encoding the wind directions."""
    pruned = drop_sparse_columns(
        drop_columns(observations, [id_col, *DATE_LOCATION_COLUMNS]),
        keep=["rain_tomorrow"],
    )
    return describe_encoded_schema(
        pruned, [name for name in WIND_DIRECTION_COLUMNS if name in pruned.columns]
    )
