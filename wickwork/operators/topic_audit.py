"""CDC topic audits: missing and duplicate messages, version history and hot symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wickwork.operators.messages import (
    ENVELOPE_PATH,
    flatten_payload,
    normalize_bars,
    parse_messages,
)
from wickwork.operators.ordering import (
    SliceSpec,
    range_partition_short_sequences,
    lead_value,
    lag_value,
    running_total,
    with_window_measures,
)
from wickwork.schemas import (
    BAR_COLUMNS,
    TOPIC_COLUMNS,
    TOPIC_TIEBREAK,
    nest_schema,
    build_payload_schema,
)
from wickwork.session import truncate_lineage

_OFFSET_BLOCK_BITS = 16
_OFFSET_BLOCK_SLICING = SliceSpec(
    by=("topic_partition",), slice="offset_block", order="topic_offset"
)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count rows, messages, offset gaps and resent messages per topic partition.

    A message counts as resent if a lower offset in its partition has an identical value. Values
    are compared by SHA-256 digest to avoid shuffling the payloads.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    offsets = truncate_lineage(
        messages.groupBy("topic_partition", "topic_offset", digest).agg(
            F.count("*").alias("n_rows")
        )
    )
    resend_counts = offsets.groupBy("topic_partition").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.count("digest") - F.count_distinct("digest")).alias("n_resent"),
    )
    offset = F.col("topic_offset")
    blocks = offsets.select(
        "topic_partition",
        offset,
        F.shiftright(offset, _OFFSET_BLOCK_BITS).alias("offset_block"),
    )
    gap_size = F.zeroifnull(offset - F.col("previous_offset") - 1)
    gap_stats = (
        with_window_measures(
            blocks, _OFFSET_BLOCK_SLICING, previous_offset=lag_value(offset)
        )
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count_if(gap_size > 0).alias("n_gaps"),
            F.sum(gap_size).alias("n_missing"),
            F.max(gap_size).alias("longest_gap"),
        )
    )
    return gap_stats.join(resend_counts, "topic_partition").select(
        "topic_partition", "n_rows", *gap_stats.columns[1:], "n_resent"
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ``record_id``, with a validity interval per version.

    Messages are ordered by broker time. Consecutive messages with identical values share a
    version; reverting to older values creates a new one.
    """
    # Deduplicate first: redeliveries share a sort key, so range partitioning can't split them.
    partitioned, spec = range_partition_short_sequences(
        changes.distinct(), by="record_id", order=["broker_time", *TOPIC_TIEBREAK]
    )
    values = F.struct(*BAR_COLUMNS)
    versions = with_window_measures(
        partitioned, spec, earlier=lag_value(values)
    ).filter(~F.equal_null(values, "earlier"))
    return with_window_measures(
        versions,
        spec,
        version_no=running_total(F.lit(1)),
        valid_to=lead_value(F.col("broker_time")),
    ).select(
        *BAR_COLUMNS, "version_no", F.col("broker_time").alias("valid_from"), "valid_to"
    )


def find_lost_changes(envelopes: DataFrame) -> DataFrame:
    """Return the CDC messages whose ``before`` image shows that an earlier change is missing.

    ``finding`` is ``no_prior_row`` if the record has no previous message or its ``after`` image is
    null, and ``row_differs`` if that image doesn't match. Only the first copy of a payload is used.
    """
    image_fields = ("before", "after")
    images_schema = StructType(
        [StructField(field, build_payload_schema()) for field in image_fields]
    )
    schema = nest_schema("payload", images_schema)
    parsed = parse_messages(envelopes, schema, ENVELOPE_PATH).withColumnRenamed(
        "message", "envelope"
    )
    for field in image_fields:
        bars = flatten_payload(
            parsed.withColumn("message", F.col("envelope")), f"payload.{field}"
        )
        row_image = F.when(F.isnotnull("record_id"), F.struct(*BAR_COLUMNS))
        parsed = normalize_bars(bars).withColumn(field, row_image).drop(*BAR_COLUMNS)

    arrival_order = ["broker_time", *TOPIC_TIEBREAK]
    deduplicated = (
        parsed.withColumn(
            "record_id", F.coalesce("after.record_id", "before.record_id")
        )
        .filter(F.isnotnull("record_id"))
        .groupBy("record_id", F.unhex(F.sha2("value", 256)))
        .agg(F.min(F.struct(*arrival_order, *image_fields)).alias("first"))
        .select("record_id", "first.*")
    )
    partitioned, spec = range_partition_short_sequences(
        deduplicated, by="record_id", order=arrival_order
    )
    finding = F.when(F.isnull("prior.after"), "no_prior_row").when(
        ~F.equal_null("prior.after", "before"), "row_differs"
    )
    return (
        with_window_measures(partitioned, spec, prior=lag_value(F.struct("after")))
        .filter(F.isnotnull("before") & finding.isNotNull())
        .select(*TOPIC_COLUMNS, "record_id", finding.alias("finding"))
    )


def find_hot_symbols(changes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return symbols that account for more than ``min_share`` of messages with a non-null symbol.

    Counts are exact: map-side aggregation shuffles only one row per task and symbol, so an
    approximate sketch would save little.
    """
    counts = truncate_lineage(
        changes.filter(F.isnotnull("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("n_messages"))
    )
    total = counts.agg(F.sum("n_messages")).scalar()
    return counts.withColumn("n_total", total).filter(
        F.col("n_messages") > F.col("n_total") * min_share
    )
