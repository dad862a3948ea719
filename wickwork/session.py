"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression adds tenths of a second per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wickwork",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results don't depend on the settings."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory, table or stream name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint the narrow, smaller side of a potentially skewed join and add a join hint.

    Up to ``MAX_BROADCAST_ROWS``, a broadcast join avoids shuffling the other side. Above that, a
    sort-merge join shuffles both sides and AQE splits the skewed partitions. The checkpoint is
    needed because AQE can't split them while one side still ends in an aggregate on the join key.
    """
    checkpointed = truncate_lineage(rows)
    return checkpointed.hint(
        "broadcast" if checkpointed.count() <= MAX_BROADCAST_ROWS else "merge"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions in a thread pool so a batch's small jobs don't block each other."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(with_thread_context(action)) for action in actions]:
            future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's pandas functions by value so they ship with the tasks that call them.

    Executors then need numpy and pandas, but don't need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
