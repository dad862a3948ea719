"""Operators on keyed rows: null-safe joins, deduplication, upserts and snapshot diffs."""

import operator
from collections.abc import Sequence
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Policy(StrEnum):
    """Controls whether an incoming row replaces the stored row with the same key."""

    INCOMING = "incoming"
    """Always replace the stored row."""
    NEWEST = "newest"
    """Replace the stored row unless it has a higher version."""


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    conditions = (
        F.expr(f"{left_alias}.`{name}` <=> {right_alias}.`{name}`") for name in key_cols
    )
    return reduce(operator.and_, conditions)


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
    join_condition = null_safe_join_condition("candidates", "keys", keys_df.columns)
    return df.alias("candidates").join(
        keys_df.alias("keys"), join_condition, "left_semi"
    )


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``: the complement of ``null_safe_semi_join``."""
    join_condition = null_safe_join_condition("candidates", "keys", keys_df.columns)
    return df.alias("candidates").join(
        keys_df.alias("keys"), join_condition, "left_anti"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of a key set too big to broadcast.

    Each key's hash sets three bits in one of ``n_words`` 64-bit words. Only those words are
    broadcast, so ``df`` isn't shuffled. At ten keys per word, the false positive rate is about
    1 in 17.
    """
    cast_keys_df = keys_df.select(
        *(keys_df[name].try_cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.shiftrightunsigned(key_hash, 18) % n_words
    one = F.lit(1).cast("bigint")
    bit_masks = (
        F.call_function("shiftleft", one, _extract_bit_index(key_hash, offset))
        for offset in (0, 6, 12)
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return tuple(
        df.join(F.broadcast(bloom_df), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def _extract_bit_index(key_hash: Column, offset: int) -> Column:
    return F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    tiebreak_cols: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``version_col``, then ``tiebreak_cols``; nulls rank lowest.

    Uses an aggregate so that rows with a hot key are combined before the shuffle. If given,
    ``count_as`` names an extra column holding the row count for each key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct(version_col, *tiebreak_cols)
    ).alias("_winner")
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *(F.count("*").alias(name) for name in count_cols))
        .select(
            *(name if name in key_cols else f"_winner.{name}" for name in df.columns),
            *count_cols,
        )
    )


def full_outer_join_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames by key, returning their rows as structs ``old`` and ``new``.

    Both sides must have the same columns and at most one row per key. An unmatched side is null.
    """
    row = F.struct(*old_df.columns)
    left_df = old_df.select(*key_cols, row.alias("old")).alias("left_side")
    right_df = new_df.select(*key_cols, row.alias("new")).alias("right_side")
    return left_df.join(
        right_df, null_safe_join_condition("left_side", "right_side", key_cols), "full"
    ).select("old", "new")


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    tiebreak_cols: Sequence[str] = (),
    policy: Policy = Policy.INCOMING,
) -> DataFrame:
    """Merge a batch into a keyed table without deleting any rows.

    The batch is first deduplicated to its latest row per key. Two columns are added to the result:
    ``outcome`` is ``inserted``, ``replaced``, ``stale`` (the stored row is newer) or ``kept`` (the
    key is not in the batch), and ``superseded`` holds the old row where one was replaced.
    """

    def build_sort_key(side: str) -> Column:
        return F.struct(*(f"{side}.{name}" for name in (version_col, *tiebreak_cols)))

    old = F.col("old")
    new = F.col("new")
    row = F.struct(*target_df.columns)
    should_replace = (
        build_sort_key("new") >= build_sort_key("old")
        if Policy(policy) is Policy.NEWEST
        else F.lit(True)
    )
    outcome = (
        F.when(F.isnull(old), "inserted")
        .when(F.isnull(new), "kept")
        .when(should_replace, "replaced")
        .otherwise("stale")
    )
    latest_change = F.max_by(new, F.when(new.isNotNull(), build_sort_key("new")))
    # One aggregate both deduplicates the batch and matches it to the target, in a single shuffle.
    return (
        target_df.select(*key_cols, row.alias("old"))
        .unionByName(
            changes_df.select(*key_cols, row.alias("new")), allowMissingColumns=True
        )
        .groupBy(*key_cols)
        .agg(F.first(old, ignorenulls=True).alias("old"), latest_change.alias("new"))
        .withColumn("outcome", outcome)
        .withColumn("row", F.when(is_from_batch(), new).otherwise(old))
        .select(
            "row.*",
            "outcome",
            F.when(F.col("outcome") == "replaced", old).alias("superseded"),
        )
    )


def is_from_batch() -> Column:
    """Return a predicate for the rows of an ``upsert`` result that came from the batch."""
    return F.col("outcome").isin("inserted", "replaced")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots, with ``op``: insert, update or delete.

    Deletes contain the old row; inserts and updates contain the new row.
    """
    op = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        full_outer_join_by_key(old_df, new_df, key_cols)
        .filter(~F.equal_null("old", "new"))
        .select(op.alias("op"), F.coalesce("new", "old").alias("row"))
        .select("op", "row.*")
    )
