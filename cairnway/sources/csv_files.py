"""Wrappers for Spark's built-in CSV reader and writer, with defaults that prevent data loss."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.filesystem import Paths, to_path_list
from cairnway.functions.values import column_named
from cairnway.sources.hidden import require_no_hidden_data

# By default, Spark silently matches columns by position, uses backslash escaping and converts
# malformed values to null.
SAFE_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}

# By default, Spark trims whitespace and truncates timestamps to milliseconds.
LOSSLESS_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_scan(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    infer: bool = False,
    **options: object,
) -> DataFrame:
    """Read CSV files, directories or glob patterns into one DataFrame.

    Uses ``schema`` if given. Otherwise, columns are named from the header and read as strings,
    unless ``infer`` enables schema inference. A malformed record or header mismatch fails the
    read. ``options`` are passed to Spark's CSV reader and override these defaults.
    """
    if schema is not None and infer:
        raise ValueError("give a schema or ask for inference, not both")
    require_no_hidden_data(spark, paths)
    reader = spark.read.options(
        **{**SAFE_READ_OPTIONS, "inferSchema": infer, **options}
    )
    return (reader if schema is None else reader.schema(schema)).csv(
        to_path_list(paths)
    )


def csv_sink(df: DataFrame, path: str, **options: object) -> dict[str, object]:
    """Write ``df`` as CSV to a new directory; return reader options for a lossless round trip."""
    if len(df.columns) == 1 and not df.filter(df[0].isNull()).isEmpty():
        raise ValueError(
            "a row that is a single null would become an empty line, and be lost"
        )
    string_cols = [column_named(name) for name, dtype in df.dtypes if dtype == "string"]
    has_newline = reduce(
        or_, (c.contains(eol) for c in string_cols for eol in "\r\n"), F.lit(False)
    )
    observation = Observation()
    writer = df.observe(observation, F.count_if(has_newline)).write
    writer.options(**{**LOSSLESS_WRITE_OPTIONS, **options}).csv(path)
    # Without multiLine, a single whitespace-only field would be treated as an empty line.
    return (
        export_read_options(len(df.columns) == 1 or any(observation.get.values()))
        | options
    )


def export_read_options(multiline: bool = True) -> dict[str, object]:
    """Return the reader options for files written by :func:`csv_sink`.

    Nulls are written as empty fields and empty strings as ``""``. The reader needs a null sentinel
    to distinguish them, so a random one is used to avoid colliding with real values.
    Disable ``multiline`` if no field contains line breaks; only then are large files splittable.
    """
    return {"multiLine": multiline, "lineSep": "\n", "nullValue": uuid.uuid4().hex}


def relative_file_path(
    spark: SparkSession, file_uri: Column, root: str | None
) -> Column:
    """Convert a file URI to a plain path, made relative if the file is under ``root``."""
    encoded = F.regexp_replace(file_uri, r"^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    if root is None:
        return path
    prefix = filesystem.absolute_path(spark, root).rstrip("/") + "/"
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
