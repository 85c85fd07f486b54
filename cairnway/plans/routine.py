"""Routine analyses that run as independent jobs after every load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cairnway.plans import assignments, coverage, trends
from cairnway.session import new_scratch_path, create_local_df
from cairnway.sources.parquet import write_atomically

AnalysisFn = Callable[[SparkSession, str], DataFrame]

ROUTINE_ANALYSES: tuple[AnalysisFn, ...] = (
    trends.busiest_months,
    trends.incidents_by_day_part,
    trends.postal_code_rates,
    assignments.distance_by_year_category,
    coverage.distance_bands,
)


def run_analyses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    analyses: Sequence[AnalysisFn] = ROUTINE_ANALYSES,
) -> DataFrame:
    """Run each analysis, write it to ``<target>/<name>``, and return a summary of the outputs.

    The analyses share only their input tables, so each can also be submitted separately.
    """
    target = target or new_scratch_path(spark, "analyses")
    summary_rows = []
    for analysis in analyses:
        report = write_atomically(
            analysis(spark, data_dir), f"{target}/{analysis.__name__}"
        )
        summary_rows.append(
            (analysis.__name__, ", ".join(report.columns), report.count())
        )
    return create_local_df(
        spark, summary_rows, "analysis string, column_names string, n_rows bigint"
    )
