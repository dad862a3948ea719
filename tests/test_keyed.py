"""Tests for deduplication by key, upsert conflict resolution and snapshot diffs."""

from random import Random

import pytest

from tests.comparing import assert_rows_equal
from wickwork.operators.keyed import Policy, diff_snapshots, get_latest_per_key, upsert

SCHEMA = "symbol STRING, record_id BIGINT, version BIGINT, place BIGINT, close DOUBLE"
KEY = ["symbol", "record_id"]
FIRST_BATCH = [
    ("A", 1, 20, 0, 10.0),
    ("A", 1, 10, 1, 11.0),
    ("A", 2, 10, 2, 20.0),
    ("A", 2, 10, 3, 21.0),
    (None, 3, 10, 4, 30.0),
]
SECOND_BATCH = [("A", 1, 15, 5, 12.0), ("B", 2, 30, 6, 22.0), (None, 3, 30, 7, 31.0)]


def merge_batches(spark, batches, policy):
    merged = []
    for batch in batches:
        current_df = spark.createDataFrame([row[:5] for row in merged], SCHEMA)
        changes_df = spark.createDataFrame(batch, SCHEMA)
        merged = upsert(
            current_df, changes_df, KEY, "version", ["place"], policy
        ).collect()
    return merged


def test_latest_per_key_preserves_null_values_and_ranks_null_versions_last(spark):
    rows = [("A", 1, None, 9, 1.0), ("A", 1, 5, 1, None), ("A", 2, None, 1, 2.0)]
    latest_df = get_latest_per_key(
        spark.createDataFrame(rows, SCHEMA), KEY, "version", ["place"], "n"
    )
    assert_rows_equal(latest_df, [("A", 1, 5, 1, None, 2), ("A", 2, None, 1, 2.0, 1)])


@pytest.mark.parametrize(
    ("policy", "older_in_later_batch"),
    [
        (Policy.INCOMING, (12.0, "replaced", 10.0)),
        (Policy.NEWEST, (10.0, "stale", None)),
    ],
)
def test_conflict_policy_resolves_out_of_order_updates(
    spark, policy, older_in_later_batch
):
    merged = merge_batches(spark, [FIRST_BATCH, SECOND_BATCH], policy)
    assert_rows_equal(
        [
            (*key, close, outcome, old and old.close)
            for *key, _, _, close, outcome, old in merged
        ],
        [
            ("A", 1, *older_in_later_batch),
            ("A", 2, 21.0, "kept", None),
            ("B", 2, 22.0, "inserted", None),
            (None, 3, 31.0, "replaced", 30.0),
        ],
    )


@pytest.mark.parametrize("policy", Policy)
def test_upsert_is_idempotent(spark, policy):
    applied_once = merge_batches(spark, [FIRST_BATCH, SECOND_BATCH], policy)
    applied_twice = merge_batches(
        spark, [FIRST_BATCH, SECOND_BATCH, SECOND_BATCH], policy
    )
    assert_rows_equal(
        [row[:5] for row in applied_twice], [row[:5] for row in applied_once]
    )


def test_newest_policy_is_independent_of_batching(spark):
    rng = Random(2)
    symbols, versions = ["A", "a", None], [None, 1, 2]
    changes = [
        (rng.choice(symbols), rng.randrange(9), rng.choice(versions), n, n / 2)
        for n in range(200)
    ]
    latest_by_key = {
        row[:2]: row for row in sorted(changes, key=lambda row: (row[2] or 0, row[3]))
    }
    rng.shuffle(changes)
    merged = merge_batches(
        spark, [changes[:3], changes[3:120], changes[100:]], Policy.NEWEST
    )
    assert_rows_equal([row[:5] for row in merged], latest_by_key.values())


def test_diff_snapshots_uses_exact_null_safe_comparison(spark):
    schema = "record_id BIGINT, symbol STRING"
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (4, "gone")], schema
    )
    new_df = spark.createDataFrame([(1, None), (2, ""), (3, "a "), (5, None)], schema)
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["record_id"]),
        [
            ("update", 2, ""),
            ("update", 3, "a "),
            ("delete", 4, "gone"),
            ("insert", 5, None),
        ],
    )
    assert diff_snapshots(new_df, new_df, ["record_id"]).isEmpty()
