"""Detect data files that Spark would silently skip because their names start with ``_`` or ``.``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession

from cairnway import filesystem
from cairnway.filesystem import Paths, to_path_list
from cairnway.sources.errors import MalformedCsvError

# Hidden names that are safe to skip: markers, checksums, metadata and in-progress writes.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|_(common_|spark_)?metadata|_temporary|_staging-.*"
    r"|\.DS_Store|\.(git)?keep|.*\.(crc|tmp|part|_COPYING_)"
)
_MAX_NAMES_SHOWN = 10


def require_no_hidden_data(spark: SparkSession, paths: Paths) -> None:
    """Raise :class:`MalformedCsvError` if ``paths`` include a hidden data file or directory."""
    hidden_paths = (
        path
        for pattern in to_path_list(paths)
        for path in _find_hidden_paths(spark, pattern)
    )
    if sample_paths := list(islice(hidden_paths, _MAX_NAMES_SHOWN)):
        raise MalformedCsvError(
            f"Spark would skip these as hidden; rename or move them: {sample_paths}"
        )


def _find_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield hidden data paths, globbing level by level so non-hidden names stay in the JVM."""
    pattern = pattern.rstrip("/")
    if not pattern.rpartition("/")[2][:1].isalnum():
        yield from filter(_is_hidden_data, filesystem.matches(spark, pattern))
    while filesystem.last_glob_match(spark, pattern):
        yield from filter(
            _is_hidden_data, filesystem.matches(spark, f"{pattern}/[_.]*")
        )
        pattern += "/[!_.]*"


def _is_hidden_data(path: str) -> bool:
    name = path.rpartition("/")[2]
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return is_hidden and not _METADATA_FILE_PATTERN.fullmatch(name)
