"""Parse and validate whole CSV downloads, resolving columns by header name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    has_valid_quoting,
)
from wickwork.operators.landing import conform_bars
from wickwork.operators.rows import filter_valid, evaluate_once, filter_rejected
from wickwork.schemas import HISTORY_FIELDS, MAX_SYMBOL_LENGTH

_SOURCE_COLUMNS = ("file_id", "row_no", "symbol")


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Return each record of each file with its six typed values or a rejection ``reason``.

    ``row_no`` is the 1-based record number, excluding the header. A file rejected as a whole yields
    one row with ``row_no`` 0 and the reason ``no_content``, ``bad_encoding``, ``bad_quoting``,
    ``long_symbol`` or ``bad_header``. If column names are duplicated, the last column is used.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", ""
    )
    files = evaluate_once(
        downloads.withColumn("text", text), "records", split_csv_records(F.col("text"))
    )
    files = evaluate_once(files, "header", parse_csv_fields(F.get("records", 0)))
    file_error = (
        F.when(F.isnull("content"), "no_content")
        .when(F.isnull("text"), "bad_encoding")
        .when(~has_valid_quoting(F.col("text")), "bad_quoting")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "long_symbol")
        .when(F.size(F.array_except(F.lit(list(HISTORY_FIELDS)), "header")) == 0, None)
        .otherwise("bad_header")
    )
    records = evaluate_once(files, "reason", file_error).select(
        *("file_id", "symbol", "header", "reason"),
        F.posexplode_outer(F.when(F.isnull("reason"), F.col("records"))).alias(
            "place", "record"
        ),
    )
    parsed_records = evaluate_once(
        records.filter("NOT place <=> 0"), "fields", parse_csv_fields(F.col("record"))
    )
    field_count_error = F.when(F.size("fields") != F.size("header"), "field_count")
    return conform_bars(
        parsed_records.withColumn(
            "row_no", F.zeroifnull("place").cast("bigint")
        ).select(
            *_SOURCE_COLUMNS,
            "record",
            *(_get_field_by_header(name).alias(name) for name in HISTORY_FIELDS),
            F.coalesce("reason", field_count_error).alias("reason"),
        )
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the bars from valid records, with their source columns and symbol."""
    return filter_valid(validated).select(*_SOURCE_COLUMNS, *HISTORY_FIELDS)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected files and raw rejected records, with their rejection reasons."""
    return filter_rejected(validated).select(*_SOURCE_COLUMNS, "record", "reason")


def _get_field_by_header(name: str) -> Column:
    position_from_end = F.array_position(F.reverse("header"), name).cast("int")
    return F.try_element_at("fields", -F.nullifzero(position_from_end))
