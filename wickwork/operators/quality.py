"""Declarative data quality suites.

Validation has two steps. A single aggregation computes the counts required by all suites; then
each rule is evaluated against those counts and the schema. Failing or malformed rules are
reported in the results and never raise an exception.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.ordering import cumulative_window
from wickwork.session import truncate_lineage

RESULT_COLUMNS = (
    "rule_no",
    "rule_type",
    "column_name",
    "observed",
    "success",
    "suite_success",
)

_RULE_FIELDS = "rule_type STRING, column_name STRING, type_name STRING, min_value BIGINT, max_value BIGINT"
_SUITES_TYPE = f"ARRAY<STRUCT<suite_name STRING, rules ARRAY<STRUCT<{_RULE_FIELDS}>>>>"


@dataclass(frozen=True)
class Rule:
    """A single data quality check. Fields not used by its rule type are None.

    A ``unique`` rule on a composite key lists its columns in ``column_names`` and is reported with
    a comma-separated ``column_name``.
    """

    rule_type: str | None = None
    column_name: str | None = None
    type_name: str | None = None
    min_value: int | None = None
    max_value: int | None = None
    column_names: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.column_names:
            object.__setattr__(self, "column_names", tuple(self.column_names))
            object.__setattr__(self, "column_name", ",".join(self.column_names))


@dataclass(frozen=True)
class Suite:
    """A named list of rules that passes if every rule passes. An empty suite always passes."""

    suite_name: str
    rules: tuple[Rule, ...]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> "Suite":
        """Build a suite from a parsed JSON document or a table row."""
        rules = tuple(Rule(**(rule or {})) for rule in definition["rules"])
        return cls(definition["suite_name"], rules)


def check_column_count(min_value: int | None, max_value: int | None) -> Rule:
    """Require a column count within the inclusive bounds; None means unbounded."""
    return Rule("column_count", min_value=min_value, max_value=max_value)


def check_column_exists(column_name: str) -> Rule:
    """Require a column with this exact name."""
    return Rule("column_exists", column_name)


def check_column_type(column_name: str, type_name: str) -> Rule:
    """Require the column to have this SQL type; ``TIMESTAMP`` also matches ``TIMESTAMP_NTZ``."""
    return Rule("column_type", column_name, type_name)


def check_not_null(column_name: str) -> Rule:
    """Require the column to contain no nulls."""
    return Rule("not_null", column_name)


def check_not_empty() -> Rule:
    """Require the table to have at least one row."""
    return Rule("not_empty")


def check_unique(*column_names: str) -> Rule:
    """Require these columns to form a unique key, ignoring rows where all of them are null."""
    return Rule("unique", column_names=column_names)


# The five checks that the serving table must always pass.
DEFAULT_SUITE = Suite(
    "bars",
    (
        check_column_count(1, 10_000_000),
        check_not_null("record_id"),
        check_column_exists("volume"),
        check_not_null("time"),
        check_column_type("time", "TIMESTAMP"),
    ),
)


def run_name(run_time: datetime, suite: Suite) -> str:
    """Return the name under which a run is stored. Names sort chronologically."""
    return f"{run_time:%Y%m%d-%H%M%S}-{suite.suite_name}"


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Map each column to the type name used by ``column_type`` rules."""
    return {name: dtype.upper().removesuffix("_NTZ") for name, dtype in df.dtypes}


def column_named(name: str) -> Column:
    """Return a quoted column reference, safe for names containing dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def run_suite(df: DataFrame, *suites: Suite) -> DataFrame:
    """Validate the entire table in one scan, returning one row per suite and rule in list order.

    ``observed`` is the count used to evaluate the rule, if any. An empty suite produces a single
    passing row with ``rule_no`` 0.
    """
    counts = _build_count_aggregates(
        df, (rule for suite in suites for rule in suite.rules)
    )
    metrics = df.agg(_to_map_column(counts).alias("tallies"))
    return _evaluate_rules(
        metrics.select("*", _inline_suites(suites)), get_column_types(df), by=[]
    )


def run_suites_from_rows(df: DataFrame, suites: DataFrame) -> DataFrame:
    """Like ``run_suite`` for any number of suites, given as rows of ``suite_name`` and ``rules``.

    Only the deduplicated counts the rules need are collected to the driver: at most two per column.
    """
    required_metrics = (
        suites.select(F.inline("rules"))
        .filter(F.col("rule_type").isin("not_null", "unique"))
        .filter(F.col("column_name").isin(df.columns))
        .select("rule_type", "column_name")
        .distinct()
    )
    counts = _build_count_aggregates(
        df, (Rule(*row) for row in required_metrics.collect())
    )
    count_literals = dict(
        zip(counts, map(F.lit, df.agg(*counts.values()).first()), strict=True)
    )
    metrics = _to_map_column(count_literals).cast("MAP<STRING, BIGINT>")
    return _evaluate_rules(
        suites.withColumn("tallies", metrics), get_column_types(df), by=[]
    )


def check_keys(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Check in one scan that each candidate key is unique, as defined by ``check_unique``.

    Returns a summary row per key, identified by ``key_columns``, and the duplicate key values with
    their ``n_rows``. In the duplicates, columns that are not part of the row's key are null.
    """
    names = list(dict.fromkeys(name for key in keys for name in key))
    keys_by_label = {",".join(key): key for key in keys}

    def build_key_struct(label: str, key: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in key), column_named(name)).alias(name) for name in names
        )
        has_value = F.array_max(
            F.array(*(column_named(name).isNotNull() for name in key))
        )
        return F.when(has_value, F.struct(F.lit(label).alias("key_columns"), *values))

    n_rows = F.col("n_rows")
    # Unique key values are reduced to a count, keeping the checkpoint for both outputs small.
    key_counts = truncate_lineage(
        df.select(
            F.inline(
                F.array(*(build_key_struct(*item) for item in keys_by_label.items()))
            )
        )
        .filter(F.isnotnull("key_columns"))
        .groupBy("key_columns", *map(column_named, names))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("repeated", F.when(n_rows > 1, F.struct(*map(column_named, names))))
        .groupBy("key_columns", "n_rows", "repeated")
        .agg(F.count("*").alias("n_combinations"))
    )
    key_labels = df.sparkSession.range(1).select(
        F.explode(F.lit(list(keys_by_label))).alias("key_columns")
    )
    metrics = {
        "n_checked": F.sum(n_rows * F.col("n_combinations")),
        "observed": F.sum((n_rows - 1) * F.col("n_combinations")),
        "n_repeated": F.count("repeated"),
        "max_copies": F.max(n_rows),
    }
    summary = (
        key_counts.unionByName(key_labels, allowMissingColumns=True)
        .groupBy("key_columns")
        .agg(*(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()))
        .withColumn("success", F.col("observed") == 0)
    )
    return summary, key_counts.filter(n_rows > 1).select(
        "key_columns", "repeated.*", "n_rows"
    )


def run_suite_cumulatively(df: DataFrame, suite: Suite, period: Column) -> DataFrame:
    """Run the suite once per ``period`` value, over that period's rows and all earlier ones.

    The table is scanned once and counts are accumulated in an unpartitioned window, so ``period``
    must be coarse, such as a day. Results include ``period`` and ``n_rows``, the rows checked.

    Raises:
        ValueError: If the suite has a ``unique`` rule, whose counts aren't additive across periods.
    """
    if any(rule.rule_type == "unique" for rule in suite.rules):
        raise ValueError("Uniqueness can't be checked period by period.")
    running_window = cumulative_window(Window.orderBy("period"))
    period_counts = _build_count_aggregates(df, suite.rules)
    counts = {
        label: F.sum(count).over(running_window)
        for label, count in period_counts.items()
    }
    metrics = (
        df.withColumn("period", period)
        .groupBy("period")
        .agg(_to_map_column(counts).alias("tallies"))
    )
    return _evaluate_rules(
        metrics.select("*", _inline_suites([suite])),
        get_column_types(df),
        by=["period"],
    )


def draft_suite(batch: DataFrame, suite_name: str) -> Suite:
    """Infer a suite from the type, not-null and uniqueness rules that a sample batch satisfies.

    The sample may not be representative, so run the draft on the full table before adopting it.
    """
    candidates = tuple(
        rule
        for name, type_name in get_column_types(batch).items()
        for rule in (
            check_column_type(name, type_name),
            check_not_null(name),
            check_unique(name),
        )
    )
    passed = (
        run_suite(batch, Suite(suite_name, candidates))
        .filter("success")
        .select("rule_no")
    )
    rule_numbers = sorted(row["rule_no"] for row in passed.collect())
    return Suite(suite_name, tuple(candidates[rule_no - 1] for rule_no in rule_numbers))


def summarize_runs(results: DataFrame) -> DataFrame:
    """Return one row per stored run with its status and failed check and unexpected row counts."""
    unexpected = F.when(
        F.col("rule_type").isin("not_null", "unique"), F.col("observed")
    )
    return results.groupBy("run_name", "suite_name").agg(
        F.max("n_rows").alias("n_rows"),
        F.count_if(~F.col("success")).alias("n_failed"),
        F.zeroifnull(F.sum(unexpected)).alias("n_unexpected"),
        F.bool_and("success").alias("success"),
    )


def mark_new_failures(summaries: DataFrame) -> DataFrame:
    """Add ``newly_failing``, true if a run failed and its suite's previous run, if any, passed."""
    suite_window = Window.partitionBy("suite_name").orderBy("run_name")
    previous_success = F.lag("success", default=True).over(suite_window)
    return summaries.withColumn("newly_failing", previous_success & ~F.col("success"))


def _build_count_aggregates(df: DataFrame, rules: Iterable[Rule]) -> dict[str, Column]:
    """Build the deduplicated aggregates the rules need, keyed by ``<rule type>:<column>``."""
    counts = {"rows": F.count("*")}
    for rule in dict.fromkeys(rules):
        names = rule.column_names or [rule.column_name]
        if not set(names) <= set(df.columns):
            continue
        label, columns = f"{rule.rule_type}:{rule.column_name}", list(
            map(column_named, names)
        )
        not_null_flags = F.array(*(column.isNotNull() for column in columns))
        if rule.rule_type == "not_null":
            counts[label] = F.count_if(~F.array_min(not_null_flags))
        elif rule.rule_type == "unique":
            key = (
                F.when(F.array_max(not_null_flags), F.struct(*columns))
                if names[1:]
                else columns[0]
            )
            counts[label] = F.count(key) - F.count_distinct(key)
    return counts


def _to_map_column(counts: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))


def _inline_suites(suites: Sequence[Suite]) -> Column:
    suites_json = json.dumps([asdict(suite) for suite in suites])
    return F.inline(F.from_json(F.lit(suites_json), _SUITES_TYPE))


def _evaluate_rules(
    suites: DataFrame, types: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Evaluate each row's ``rules`` against the column types and the counts in ``tallies``."""
    type_map = F.from_json(F.lit(json.dumps(types)), "MAP<STRING, STRING>")
    observed_sql = f"""CASE rule_type
        WHEN 'column_count' THEN {len(types)}L
        WHEN 'not_empty' THEN tallies['rows']
        ELSE try_element_at(tallies, rule_type || ':' || column_name)
    END"""
    success_sql = """CASE rule_type
        WHEN 'column_count'
            THEN observed BETWEEN coalesce(min_value, observed) AND coalesce(max_value, observed)
        WHEN 'column_exists' THEN actual_type IS NOT NULL
        WHEN 'column_type' THEN actual_type = upper(type_name)
        WHEN 'not_empty' THEN observed > 0
        WHEN 'not_null' THEN observed = 0
        WHEN 'unique' THEN observed = 0
        ELSE rule_no = 0
    END IS TRUE"""
    return (
        suites.select("*", F.posexplode_outer("rules").alias("place", "rule"))
        .select("*", "rule.*", F.expr("coalesce(place + 1, 0) AS rule_no"))
        .withColumn("actual_type", F.try_element_at(type_map, "column_name"))
        .withColumn("observed", F.expr(observed_sql))
        .withColumn("success", F.expr(success_sql))
        .withColumn(
            "suite_success",
            F.bool_and("success").over(Window.partitionBy(*by, "suite_name")),
        )
        .select(*by, "suite_name", *RESULT_COLUMNS, F.expr("tallies['rows'] AS n_rows"))
    )
