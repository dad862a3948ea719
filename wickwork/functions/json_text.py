"""Strict parsing and serialization of JSON messages.

By default, ``from_json`` ignores trailing text, partially parses truncated documents and coerces
any value in a string field to a string. Here a message that is not exactly one complete object
parses to null, as does a field that does not match its declared type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL = "frame mark"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def message_text(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_message(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, returning null unless it is exactly one complete JSON object.

    A missing or mistyped field is null and does not affect others. Duplicate keys keep the last
    value. Fields declared as strings are returned as variants; read them with ``json_string``.
    """
    item_schema = StructType(
        [*_strings_as_variants(schema), StructField(_SENTINEL, LongType())]
    )
    frame_schema = (
        StructType().add("values", ArrayType(item_schema)).add("faulty", StringType())
    )
    # Wrap the text in two sentinels that contain its hash, so it cannot forge them. The text is
    # a single complete value only if all three are parsed into the same array.
    digest = F.xxhash64(text)
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL}":'), digest.cast("string"), F.lit("}"))
    framed = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def extract_payload(frame: Column) -> Column:
        # The typed parser flags both type mismatches and syntax errors as corrupt. Reparse only
        # the corrupt records, without the payload fields, to distinguish the two cases.
        reparsed = F.from_json(
            frame["faulty"], "faulty STRING, unused INT", _STRICT_OPTIONS
        )
        hashes = frame["values"][_SENTINEL]
        is_single_value = (
            (F.size(hashes) == 3)
            & (F.get(hashes, 0) == digest)
            & (F.get(hashes, 2) == digest)
        )
        value = frame["values"][1].dropFields(f"`{_SENTINEL}`")
        return F.when(is_single_value & reparsed["faulty"].isNull(), value)

    frames = F.array(F.from_json(framed, frame_schema, _STRICT_OPTIONS))
    return F.transform(frames, extract_payload)[0]


def parse_variant(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one complete JSON value.

    Duplicate keys are rejected unless ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    digest = F.xxhash64(text)
    framed = F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]"))

    def extract_payload(frame: Column) -> Column:
        is_single_value = F.try_variant_get(frame, "$[1]", "bigint") == digest
        return F.when(is_single_value, F.try_variant_get(frame, "$[0]", "variant"))

    return F.transform(F.array(F.try_parse_json(framed)), extract_payload)[0]


def unwrap_variant_strings(value: Column, data_type: DataType) -> Column:
    """Recursively apply ``json_string`` to the variant fields of a parsed value."""
    if isinstance(data_type, StructType):
        fields = (
            unwrap_variant_strings(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return json_string(value) if isinstance(data_type, VariantType) else value


def json_string(value: Column) -> Column:
    """Cast a variant to a string, returning null unless it is a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_members(value: Column) -> Column:
    """Cast a variant to a map, returning null unless it is a JSON object."""
    return value.try_cast("map<string, variant>")


def json_elements(value: Column) -> Column:
    """Cast a variant to an array, returning null unless it is a JSON array."""
    return value.try_cast("array<variant>")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type name: null, string, boolean, object, array or number."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "VOID", "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.isNotNull(), "number")
    )


def encode_message(*fields: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type
