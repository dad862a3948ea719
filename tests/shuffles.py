"""Helpers for measuring a query's shuffle volume."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tests.sessions import session_settings


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query with automatic broadcast joins disabled and count the rows shuffled."""
    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df.collect()
    return _sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _sum_shuffle_records(node: JavaObject) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_shuffle_records(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_shuffle_records(node.plan())
    children = node.children()
    child_records = sum(
        _sum_shuffle_records(children.apply(n)) for n in range(children.size())
    )
    if node_type != "ShuffleExchangeExec":
        return child_records
    return child_records + node.metrics().apply("shuffleRecordsWritten").value()
