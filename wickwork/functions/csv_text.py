"""Strict parsing of CSV files and lines.

Spark's CSV parser repairs malformed quoting and pads short lines. Loaders need to detect these
errors to report a rejection reason, so lines are split using the RFC 4180 grammar instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FILE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|[^",\n]*+)(?:,|\r?\n))*+\z'
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def has_valid_quoting(content: Column) -> Column:
    """Check that every quote in a file encloses a whole field or is escaped in a quoted field."""
    return F.concat(content, F.lit(",")).rlike(_FILE_PATTERN)


def split_csv_records(content: Column) -> Column:
    """Split a validly quoted file into non-empty records, preserving quoted line breaks."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def parse_csv_fields(record: Column) -> Column:
    """Split a validly quoted record into unquoted, trimmed fields."""
    return F.transform(
        _extract_raw_fields(record), lambda field: F.trim(_unquote(field))
    )


def split_csv_line(line: Column, n_fields: int) -> Column:
    """Split a line into exactly ``n_fields`` unquoted, untrimmed fields, or return null."""
    simple_split = F.split(line, ",", n_fields + 1)
    is_well_formed = line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    return F.when(
        ~line.contains('"'), F.when(F.size(simple_split) == n_fields, simple_split)
    ).when(is_well_formed, F.transform(_extract_raw_fields(line), _unquote))


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
