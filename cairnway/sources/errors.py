"""Fail fast on malformed input, and distinguish those errors from other Spark job failures."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

_ERROR_PREFIX = "Malformed CSV in "

# Match this module's errors and the header mismatch errors from Spark's CSV reader.
_ERROR_PREFIX_PATTERNS = (
    rf"(?<=\[USER_RAISED_EXCEPTION\] ){_ERROR_PREFIX}",
    rf"(?<=MalformedCsvError: ){_ERROR_PREFIX}",
    "CSV header does not conform",
    "Number of column in CSV header",
)
_MALFORMED_ERROR_PATTERN = re.compile(
    f"({'|'.join(_ERROR_PREFIX_PATTERNS)}).*?(?= SQLSTATE|$)", re.MULTILINE
)


class MalformedCsvError(ValueError):
    """Raised for an invalid CSV header, or for a malformed record when rejects are not allowed."""


def malformed(file_path: str, reason: str) -> MalformedCsvError:
    """Build the exception that Python task code raises to fail the job on malformed input."""
    return MalformedCsvError(f"{_ERROR_PREFIX}{file_path}: {reason}")


def fail_as_malformed(file_path: Column, reason: Column) -> Column:
    """Return an expression that fails the job with a malformed CSV error when evaluated."""
    return F.raise_error(F.concat(F.lit(_ERROR_PREFIX), file_path, F.lit(": "), reason))


@contextmanager
def malformed_as_error() -> Iterator[None]:
    """Re-raise malformed input failures as :class:`MalformedCsvError`; propagate other errors."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _MALFORMED_ERROR_PATTERN.search(str(error)):
            raise MalformedCsvError(match.group()) from error
        raise
