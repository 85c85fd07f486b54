"""Convert CSV datasets to Parquet tables, with row count reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cairnway import filesystem
from cairnway.filesystem import Paths, literal_pattern
from cairnway.functions.values import column_named
from cairnway.session import as_schema, create_local_df
from cairnway.sources import parsing
from cairnway.sources.csv_files import csv_scan
from cairnway.sources.errors import MalformedCsvError, malformed_as_error
from cairnway.sources.parquet import parquet_scan, parquet_sink, read_back
from cairnway.sources.records import RECORD_POSITION, read_records

_LOG = logging.getLogger(__name__)
_COUNTS_SCHEMA = "rows_read bigint, rows_written bigint, rows_rejected bigint"


@dataclass(frozen=True)
class Conversion:
    """Configuration for converting one CSV dataset to Parquet.

    Attributes:
        source: Input files, directories or glob patterns. Each file starts with a header.
        target: Output directory for the Parquet table. It must not exist yet.
        schema: The columns, in header order. If omitted, all columns are read as strings.
        rejects: A new directory for malformed records. If omitted, any such record is an error.
        root: The directory that the rejects' ``file_path`` is relative to.
        delimiter: The field delimiter, either a punctuation character or a tab.
        read_options: If set, Spark's built-in CSV reader parses the files with these options. This
            supports other encodings and date formats, but validates values less strictly.
        write_options: ``partition_by`` and ``compression``, passed to ``parquet_sink``.
    """

    source: Paths
    target: str
    schema: StructType | str | None = None
    rejects: str | None = None
    root: str | None = None
    delimiter: str = ","
    read_options: Mapping[str, object] | None = None
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read_table(self, spark: SparkSession) -> DataFrame:
        """Read the table written by this conversion."""
        return parquet_scan(spark, literal_pattern(self.target), schema=self.schema)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        """Read the raw rejected records, each with its source file and rejection reason."""
        return parquet_scan(
            spark, literal_pattern(self.rejects), schema=parsing.REJECTS_SCHEMA
        )


class ConversionCounts(NamedTuple):
    """The number of records read, written and rejected by a conversion."""

    rows_read: int
    rows_written: int
    rows_rejected: int


def convert(spark: SparkSession, job: Conversion) -> ConversionCounts:
    """Run one conversion, publishing its output directories only on success."""
    with malformed_as_error(), filesystem.staged(spark, job.target) as staging_dir:
        parsed_df, columns, counter = _parse(spark, job)
        if job.rejects is None:
            df = parsing.require_well_formed(parsed_df, columns)
            parquet_sink(df, staging_dir, **job.write_options)
            return counter.audit(read_back(df, staging_dir).count(), 0)

        with (
            filesystem.staged(spark, job.rejects) as rejects_staging_dir,
            parsing.sorted_out(parsed_df) as (valid_df, rejects_df),
        ):
            df = valid_df.select(*map(column_named, columns))
            parquet_sink(df, staging_dir, **job.write_options)
            parquet_sink(rejects_df, rejects_staging_dir)
            return counter.audit(
                *_count_both(
                    read_back(df, staging_dir),
                    read_back(rejects_df, rejects_staging_dir),
                )
            )


def csv_to_parquet(
    spark: SparkSession,
    src: Paths,
    dst: str,
    schema: StructType | str | None = None,
    rejects: str | None = None,
    **options: object,
) -> DataFrame:
    """Convert one dataset, and return one row: ``rows_read, rows_written, rows_rejected``.

    The arguments, including ``options``, are passed to :class:`Conversion`.
    """
    counts = convert(spark, Conversion(src, dst, schema, rejects, **options))
    return create_local_df(spark, [counts], _COUNTS_SCHEMA)


def convert_datasets(spark: SparkSession, jobs: Mapping[str, Conversion]) -> DataFrame:
    """Convert named datasets in order, and return each ``dataset`` with its counts.

    A failure aborts the run, and the exception lists the datasets already written.
    """
    completed = {}
    for name, job in jobs.items():
        try:
            completed[name] = convert(spark, job)
        except Exception as error:
            error.add_note(
                f"while converting {name}; already written: {list(completed)}"
            )
            raise
        _LOG.info("converted %s: %s", name, completed[name])
    report = [(name, *counts) for name, counts in completed.items()]
    return create_local_df(spark, report, f"dataset string, {_COUNTS_SCHEMA}")


def convert_datasets_strict(
    spark: SparkSession, jobs: Mapping[str, Conversion]
) -> DataFrame:
    """Convert named datasets in order, stopping at the first one with malformed input.

    Returns each ``dataset`` with its ``status`` (``written``, ``failed`` or ``skipped``) and
    ``rows_written``. The failed dataset publishes no output; earlier datasets are not rolled back.
    """
    outcomes = dict.fromkeys(jobs, ("skipped", 0))
    for name, job in jobs.items():
        try:
            outcomes[name] = (
                "written",
                convert(spark, replace(job, rejects=None)).rows_written,
            )
        except MalformedCsvError as error:
            _LOG.error("stopped at %s: %s", name, error)
            outcomes[name] = ("failed", 0)
            break
    report = [(name, *outcome) for name, outcome in outcomes.items()]
    return create_local_df(
        spark, report, "dataset string, status string, rows_written bigint"
    )


class _RecordCounter:
    """Counts input records as they are read, before parsing can drop any."""

    def __init__(self, records: DataFrame, is_data: Column):
        self._records = records
        self._total = F.count_if(is_data).alias("n")
        self._observation = Observation()
        self.records = records.observe(self._observation, self._total)

    def audit(self, n_written: int, n_rejected: int) -> ConversionCounts:
        """Verify that the written and rejected counts add up to the number of records read."""
        n_read = self._observation.get.get("n")
        if n_read != n_written + n_rejected:
            # Recount, because a task rerun after losing its output is observed twice.
            n_read = self._records.agg(self._total).first()[0]
        counts = ConversionCounts(n_read, n_written, n_rejected)
        if n_read != n_written + n_rejected:
            raise RuntimeError(
                f"the written folders do not add up to the records read: {counts}"
            )
        return counts


def _parse(
    spark: SparkSession, job: Conversion
) -> tuple[DataFrame, list[str], _RecordCounter]:
    """Parse the source and return its records, the table's column names and a record counter."""
    schema = job.schema and as_schema(job.schema)
    if job.read_options is not None:
        options = {"sep": job.delimiter, **job.read_options}
        schema = schema or csv_scan(spark, job.source, **options).schema
        parsed_df = parsing.parse_with_options(
            spark, job.source, schema, options, job.root
        )
        counter = _RecordCounter(parsed_df, F.lit(True))
        return counter.records, schema.names, counter

    records = read_records(spark, job.source, job.root, job.delimiter)
    if not schema:
        columns = parsing.read_header_names(records, job.delimiter)
        if not columns:
            raise MalformedCsvError(
                f"no schema was given, and {job.source} has no header"
            )
        schema = StructType([StructField(name, StringType()) for name in columns])
    counter = _RecordCounter(records, F.col(RECORD_POSITION) > 0)
    return (
        parsing.parse_records(counter.records, schema, job.delimiter),
        schema.names,
        counter,
    )


def _count_both(first_df: DataFrame, second_df: DataFrame) -> tuple[int, int]:
    """Count the rows of two DataFrames in a single job."""
    is_first = F.col("is_first")
    tagged_df = first_df.select(F.lit(True).alias("is_first")).union(
        second_df.select(F.lit(False))
    )
    return tuple(tagged_df.agg(F.count_if(is_first), F.count_if(~is_first)).first())
