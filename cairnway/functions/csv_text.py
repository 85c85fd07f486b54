"""Column expressions that parse CSV text into records, fields and strictly typed values.

Spark's built-in CSV reader coerces its input: it trims numbers, drops excess decimal places and
accepts multiple date formats. It also exposes a record's raw text only when parsing fails.
These expressions accept a single format per type and keep the raw text available, so a
conversion can guarantee that no value is altered and that rejected records are preserved.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of field length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD = r"(?!\A\uFEFF)(?=[^\r\n]|\r(?!\n))(?:{0},)*+{0}".format(
    r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
)
_LINE = r"(?!\A\uFEFF)(?:[^\r\n]++|\r(?!\n))++"

# The only accepted format for each data type.
_INTEGER = r"[+-]?\d+"
_FLOAT = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"
_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TYPE_PATTERNS = {
    ByteType: _INTEGER,
    ShortType: _INTEGER,
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    FloatType: _FLOAT,
    DoubleType: _FLOAT,
    BooleanType: "true|false",
    DateType: _DATE,
    TimestampNTZType: _TIMESTAMP,
    TimestampType: _TIMESTAMP,
}


def split_records(file_text: Column, delimiter: Column) -> Column:
    """Split file text into records, dropping the byte order mark, line endings and empty lines.

    A quote opens a quoted field only at the start of the field; elsewhere it is a literal.
    """
    return F.regexp_extract_all(file_text, _with_delimiter(delimiter, _RECORD), 0)


def first_record(file_text: Column, delimiter: Column) -> Column:
    """Return the first record (see :func:`split_records`) or null, without scanning the rest."""
    return F.regexp_substr(file_text, _with_delimiter(delimiter, _RECORD))


def first_line(file_text: Column) -> Column:
    """Return the first non-empty line, ignoring CSV quoting rules, or null if there is none."""
    return F.regexp_substr(file_text, F.lit(_LINE))


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields. ``delimiter`` must be a punctuation mark or tab.

    Most records have no quotes, or only redundant ones, and take a fast path using ``split``.
    """
    build_regex = partial(_with_delimiter, delimiter)
    terminated = F.concat(record, delimiter)
    quotes_are_redundant = F.rlike(
        terminated, build_regex(r'\A(?:(?:"[^",]*+"|[^",]*+),)*+\z')
    )
    raw_fields = F.regexp_extract_all(
        terminated, build_regex(rf"\G({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, build_regex(","), -1))
        .when(
            quotes_are_redundant,
            F.split(F.replace(record, F.lit('"')), build_regex(","), -1),
        )
        .otherwise(F.transform(raw_fields, _unquote))
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for an invalid format or an overflow."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    is_valid = _matches(text, _get_type_pattern(data_type))
    if isinstance(data_type, (FloatType, DoubleType)):
        # Only long numbers or those with an exponent can overflow, so few values are cast twice.
        cannot_overflow = (
            (F.octet_length(text) < 30) & ~text.contains("e") & ~text.contains("E")
        )
        is_valid &= cannot_overflow | (F.abs(value) != float("inf"))
    return F.when(is_valid, value)


def _with_delimiter(delimiter: Column, with_commas: str) -> Column:
    return F.replace(F.lit(with_commas), F.lit(","), F.concat(F.lit("\\"), delimiter))


def _unquote(field: Column) -> Column:
    content = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & _matches(field, _QUOTED_FIELD), content
    ).otherwise(field)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_pattern = rf"\d{{0,{integer_digits}}}" if integer_digits else "0?"
        return rf"[+-]?(?=\.?\d){integer_pattern}(?:\.\d{{0,{data_type.scale}}})?"
    if type(data_type) not in _TYPE_PATTERNS:
        raise TypeError(f"a CSV column cannot have type {data_type.simpleString()}")
    return _TYPE_PATTERNS[type(data_type)]
