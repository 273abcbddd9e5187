"""Session helpers: shared scratch space, checkpointing, scoped settings and concurrent actions.

Intermediate results are written to the folder configured in `spark.checkpoint.dir`, never to
executor memory or local disks, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartilha.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITION_SETTINGS = (
    SHUFFLE_SETTING,
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for these jobs. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("cartilha")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def utc_now() -> datetime:
    return datetime.now(UTC)


def new_sortable_id() -> str:
    """Return a unique folder name that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: one per core, or more if configured.

    On a cluster, executors may not have registered yet, so Spark's default shuffle partition
    count is also considered.
    """
    partition_counts = [
        int(spark.conf.get(key, None) or 0) for key in _PARTITION_SETTINGS
    ]
    if not _is_local(spark):
        partition_counts.append(int(spark.conf.get(SHUFFLE_SETTING)))
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cartilha-")
        file_system, path = Location.of(spark, folder).hadoop()
        file_system.deleteOnExit(path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = (
        Location.of(spark, get_shared_folder(spark)) / f"cartilha-{uuid.uuid4().hex}"
    )
    file_system, path = folder.hadoop()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint. Best for narrow results read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in the scratch folder.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. Spark
    then broadcasts it in a join only if it is actually small, avoiding a shuffle on both sides.
    """
    scratch = _scratch_scope.get() or create_scratch_folder(rows.sparkSession)
    folder = scratch / uuid.uuid4().hex
    rows.write.options(**(options or {})).parquet(folder.uri)
    return scratch.spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write all data staged within the block to a new folder, and delete that folder on exit.

    Staged DataFrames are bound to `spark`, even if a streaming query's own session computed them.
    """
    folder = create_scratch_folder(spark)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard()
        file_system, path = folder.hadoop()
        file_system.cancelDeleteOnExit(path)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, and clean up its intermediate tables and shuffle files."""
    outer_context = copy_context()
    with scratch_scope(spark), tuned(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return outer_context.run(stage, compute())


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
