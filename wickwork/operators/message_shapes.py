"""Schema inference and schema drift detection for JSON messages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from wickwork.functions.json_text import (
    json_elements,
    json_kind,
    json_members,
    message_text,
    parse_message,
    parse_variant,
)
from wickwork.operators.messages import FLAT_PATH
from wickwork.operators.rows import evaluate_once
from wickwork.schemas import (
    BAR_COLUMNS,
    LINEAGE_COLUMNS,
    TOPIC_COLUMNS,
    nest_schema,
    build_payload_schema,
)
from wickwork.session import truncate_lineage, fallback_settings

# Matches a decimal's precision and scale, which vary between messages without a schema change.
_DECIMAL_PRECISION_PATTERN = r"(?<=: DECIMAL)\(\d+,\d+\)"
# Captures a string literal, or the first ten digits of an integer that may overflow 64 bits.
_STRING_OR_LONG_INTEGER_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+")|(?<![\d.])([1-9]\d{9})\d{9,}+(?![.eE])'
)
# Columns added alongside the payload fields during decoding and storage.
_RESERVED_COLUMNS = {*LINEAGE_COLUMNS, *TOPIC_COLUMNS, *BAR_COLUMNS} | {
    *(
        "value",
        "message",
        "reason",
        "outcome",
        "superseded",
        "commit_id",
        "exact_symbol",
    )
}


def infer_message_schema(
    spark: SparkSession, sample: str, path: str = FLAT_PATH
) -> StructType:
    """Infer the schema for parsing a stream from one sample message.

    Only the fields at ``path`` are kept, so the parser skips the rest of each message. The bar
    columns get their standard types, regardless of how the sample formats its numbers.

    Raises:
        ValueError: If the sample lacks ``path`` or one of the bar columns, or has an extra field
            whose name is invalid or reserved in the served table.
    """
    inferred_ddl = spark.sql(
        "SELECT schema_of_json(:sample)", {"sample": sample}
    ).first()[0]
    extra_fields = get_extra_fields(StructType.fromDDL(inferred_ddl), path)
    for field in extra_fields:
        if not field.name.isidentifier() or field.name.lower() in _RESERVED_COLUMNS:
            raise ValueError(f"The sample's field {field.name!r} can't name a column.")
    return nest_schema(path, StructType([*build_payload_schema(), *extra_fields]))


def get_extra_fields(schema: StructType, path: str = FLAT_PATH) -> list[StructField]:
    """Return the fields at ``path`` in a message schema, excluding the bar columns."""
    for segment in path.split("."):
        _require_fields(schema, [segment])
        schema = schema[segment].dataType
    _require_fields(schema, BAR_COLUMNS)
    return [field for field in schema if field.name not in BAR_COLUMNS]


def _require_fields(schema: StructType, required_names: Sequence[str]) -> None:
    actual_names = schema.names if isinstance(schema, StructType) else []
    if missing := [name for name in required_names if name not in actual_names]:
        raise ValueError(f"The sample message lacks {', '.join(missing)}.")


def infer_leaf_types(
    documents: DataFrame, group_col: str, json_text: Column
) -> DataFrame:
    """Infer the ``path`` and ``data_type`` of each JSON leaf field, grouped by ``group_col``.

    A path joins field names with dots and marks arrays with ``[]``. Its type is ``bigint``,
    ``double`` or ``boolean`` if that covers all its non-null values, and otherwise ``string``.
    """
    # Types follow the literal's format, so truncate long integers that would parse as decimals.
    truncated_text = F.regexp_replace(
        json_text, _STRING_OR_LONG_INTEGER_PATTERN, "$1$2"
    )
    json_text = F.when(json_text.rlike(r"\d{19}"), truncated_text).otherwise(json_text)
    text_df = evaluate_once(documents, "text", json_text)
    node = F.col("node")
    json_type = json_kind(node)
    children = _get_child_nodes(F.col("path"), node)
    with fallback_settings(
        text_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        members = F.explode(json_members(F.col("document"))).alias("path", "node")
        levels = [
            truncate_lineage(
                _deduplicate_by_schema(text_df, group_col, F.col("text")).select(
                    group_col, members
                )
            )
        ]
    while not levels[-1].isEmpty():
        levels.append(
            truncate_lineage(levels[-1].select(group_col, F.inline(children)))
        )

    node_type = F.when(F.schema_of_variant(node) == "BIGINT", "bigint").when(
        json_type != "null", json_type
    )
    data_type_sql = """CASE array_join(array_sort(collect_set(node_type)), ' ')
        WHEN 'object' THEN NULL
        WHEN 'array' THEN NULL
        WHEN 'bigint' THEN 'bigint'
        WHEN 'number' THEN 'double'
        WHEN 'bigint number' THEN 'double'
        WHEN 'boolean' THEN 'boolean'
        ELSE 'string'
    END AS data_type"""
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("node_type", node_type)
        .groupBy(group_col, "path")
        .agg(F.expr(data_type_sql))
        .filter(F.isnotnull("data_type"))
    )


def _deduplicate_by_schema(
    documents: DataFrame, group_col: str, json_text: Column
) -> DataFrame:
    """Keep one parsed ``document`` per distinct schema in each group.

    Spark reports the elements of a mixed-type array only as ``VARIANT``, so such documents are
    deduplicated by their full text instead.
    """
    schema_ddl = F.regexp_replace(
        F.schema_of_variant("document"), _DECIMAL_PRECISION_PATTERN, ""
    )
    dedup_key = F.when(F.col("described").contains("VARIANT"), json_text).otherwise(
        F.col("described")
    )
    return (
        evaluate_once(documents, "document", parse_variant(json_text))
        .withColumn("described", schema_ddl)
        .groupBy(group_col, F.sha2(dedup_key, 256))
        .agg(F.first("document").alias("document"))
    )


def _get_child_nodes(path: Column, node: Column) -> Column:
    """Return a node's direct children with their paths. An empty array yields one null child."""

    def make_child(child_path: Column, value: Column) -> Column:
        return F.struct(child_path.alias("path"), value.alias("node"))

    elements = json_elements(node)
    padded_elements = F.when(
        F.size(elements) == 0, F.array(F.lit(None).cast("variant"))
    ).otherwise(elements)
    return F.coalesce(
        F.transform(
            F.map_entries(json_members(node)),
            lambda member: make_child(
                F.concat(path, F.lit("."), member["key"]), member["value"]
            ),
        ),
        F.transform(
            padded_elements,
            lambda element: make_child(F.concat(path, F.lit("[]")), element),
        ),
    )


def detect_schema_drift(
    messages: DataFrame, sample: str, path: str = FLAT_PATH
) -> DataFrame:
    """Count the messages in which each field at ``path`` has each JSON type, or is ``absent``.

    ``status`` compares each field with the sample: a stream drops ``new`` fields, reads ``missing``
    and ``retyped`` ones as null, and preserves ``ok`` ones. Redelivered messages are counted once.
    """
    expected_types = _get_field_json_types(F.lit(sample), path)
    # Most messages share one of a few schemas, so aggregate by schema before exploding the fields.
    schema_counts_df = (
        evaluate_once(
            messages, "kinds", _get_field_json_types(message_text(F.col("value")), path)
        )
        .filter(F.isnotnull("kinds"))
        .select(
            "topic_partition",
            "topic_offset",
            "broker_time",
            F.to_json("kinds").alias("kinds"),
        )
        .distinct()
        .groupBy("kinds")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("kinds", F.from_json("kinds", "map<string, string>"))
    )
    field_name = F.col("field_name")
    actual_type = F.col("kind")
    expected_type = F.try_element_at(expected_types, field_name)
    status = (
        F.when(expected_type.isNull(), "new")
        .when(actual_type == "absent", "missing")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("retyped")
    )
    field_names = F.array_union(F.map_keys("kinds"), F.map_keys(expected_types))
    return (
        schema_counts_df.withColumn("field_name", F.explode(field_names))
        .withColumn(
            "kind", F.coalesce(F.try_element_at("kinds", field_name), F.lit("absent"))
        )
        .groupBy("field_name", "kind", status.alias("status"))
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _get_field_json_types(json_text: Column, path: str) -> Column:
    """Map each field at ``path`` to its JSON type, only for messages that the decoder accepts."""

    def build_type_map(entries: Column) -> Column:
        def get_last_type_entry(name: Column) -> Column:
            position_from_end = F.array_position(F.reverse(entries["key"]), name).cast(
                "int"
            )
            json_type = json_kind(F.element_at(entries, -position_from_end)["value"])
            return F.struct(name, F.coalesce(json_type, F.lit("null")))

        return F.map_from_entries(
            F.transform(F.array_distinct(entries["key"]), get_last_type_entry)
        )

    fields = parse_message(
        json_text, nest_schema(path, MapType(StringType(), VariantType()))
    )
    for segment in path.split("."):
        fields = fields[segment]
    return F.transform(F.array(F.map_entries(fields)), build_type_map)[0]
