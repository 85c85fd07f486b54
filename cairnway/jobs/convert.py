"""Convert CSV files to Parquet, profile their contents, or compact a converted table."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cairnway.jobs.launch import CommandLineApp
from cairnway.plans import datasets as known
from cairnway.session import create_local_df
from cairnway.sources.compaction import ROWS_PER_FILE, compact_table
from cairnway.sources.convert import (
    convert_datasets,
    convert_datasets_strict,
    csv_to_parquet,
)
from cairnway.sources.deliveries import MergedDeliveries
from cairnway.sources.incremental import FILES_PER_BATCH, IncrementalConversion
from cairnway.sources.parquet import parquet_scan
from cairnway.sources.profiling import infer_schema, infer_types, profile_columns

_SCHEMA_HELP = 'the columns, such as "id bigint, name string"'


def datasets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the buildings, reports and sites datasets using their declared schemas."""
    conversions = known.build_conversions(options.raw_dir, options.target)
    if not options.strict:
        return convert_datasets(spark, conversions)
    report_df = convert_datasets_strict(spark, conversions)
    if failed_row := report_df.filter("status = 'failed'").head():
        report_df.show()
        raise SystemExit(f"stopped at {failed_row.dataset}, which is malformed")
    return report_df


def site_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the reports and sites datasets and summarise the distances between them."""
    return known.site_report(spark, options.raw_dir, options.target)


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the building survey and match its buildings to registered addresses."""
    addresses_df = parquet_scan(spark, options.addresses)
    return known.reconcile_buildings(addresses_df, options.raw_dir, options.target)


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the small files of a Parquet table into fewer, larger files."""
    compacted_dirs = compact_table(spark, options.table, options.rows_per_file)
    return create_local_df(
        spark, [[path] for path in compacted_dirs], "rewritten string"
    )


def files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert a single CSV dataset to a new Parquet table."""
    source = options.source
    delimiter = options.delimiter
    return csv_to_parquet(
        spark,
        source,
        options.target,
        infer_schema(spark, source, delimiter) if options.infer else options.schema,
        options.rejects,
        root=source,
        delimiter=delimiter,
        read_options=dict(option.split("=", 1) for option in options.read_option)
        or None,
        write_options={
            "partition_by": options.partition_by,
            "compression": options.compression,
        },
    )


def resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally convert a directory, skipping files completed by previous runs."""
    conversion = IncrementalConversion(
        spark, options.source, options.target, options.schema, options.delimiter
    )
    conversion.run(options.files_per_batch)
    return conversion.finished_files().groupBy().count().toDF("files_finished")


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a delivery into a table, keeping the latest record for each key."""
    table_args = (options.schema, options.key, options.version, options.delimiter)
    table = MergedDeliveries(spark, options.root, options.target, *table_args)
    table.merge(options.delivery)
    return table.current()


def infer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Infer column types from a full scan of a dataset."""
    return infer_types(spark, options.source, options.delimiter).orderBy("column_no")


def profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the empty values, type mismatches and distinct values in each column."""
    return profile_columns(spark, options.source, options.schema, options.delimiter)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand selected on the command line."""
    app = CommandLineApp(__doc__)
    app.add(datasets, "raw_dir", "target").add_argument(
        "--strict",
        action="store_true",
        help="stop at the first dataset with a malformed record",
    )
    app.add(site_report, "raw_dir", "target")
    app.add(reconcile, "raw_dir", "addresses", "target")
    app.add(compact, "table").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    files_parser = app.add(files, "source", "target")
    schema_group = files_parser.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--schema", help=f"{_SCHEMA_HELP}; by default all are text"
    )
    schema_group.add_argument(
        "--infer", action="store_true", help="work out the types from the values"
    )
    files_parser.add_argument(
        "--rejects", help="a folder for malformed records; else they fail the job"
    )
    files_parser.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
    files_parser.add_argument("--compression", default="snappy")
    files_parser.add_argument(
        "--read-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="parse with Spark's own CSV reader, and give it this option",
    )

    resume_parser = app.add(resume, "source", "target")
    resume_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    merge_parser = app.add(merge, "root", "delivery", "target")
    merge_parser.add_argument(
        "--key", required=True, help="the column that identifies a record"
    )
    merge_parser.add_argument(
        "--version", required=True, help="the column that is greatest when latest"
    )
    infer_parser = app.add(infer, "source")
    profile_parser = app.add(profile, "source")

    for parser in (resume_parser, merge_parser, profile_parser):
        parser.add_argument("--schema", required=True, help=_SCHEMA_HELP)
    for parser in (
        files_parser,
        resume_parser,
        merge_parser,
        infer_parser,
        profile_parser,
    ):
        parser.add_argument("--delimiter", default=",")
    app.run(argv)


if __name__ == "__main__":
    main()
