"""Spark session setup, and the shared checkpoint directory for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import filesystem

T = TypeVar("T")

# Scratch folders created by `stored` within the current thread's innermost `storage_scope`.
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three reduce per-plan overhead, which a stream incurs for every table in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap parallel file listing at two tasks per core instead of one per path."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)}


def build_session(
    app_name: str = "forecourt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Results are the same in any other session, regardless of time zone."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in file_listing_settings(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Apply SQL settings within a `with` block. Values already set take precedence unless `override` is true."""
    previous_values = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) is None or override
    }
    for key in previous_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class RequiredSettings:
    """SQL setting overrides required by a step, reference-counted per session so concurrent threads can share them."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = settings
        self._lock = threading.Lock()
        self._n_open: Counter[SparkSession] = Counter()
        self._undo: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the settings within a `with` block. Restore the original values when the last active block exits."""
        with self._lock:
            if not self._n_open[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(
                    session_settings(spark, self._settings, override=True)
                )
            self._n_open[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._n_open[spark] -= 1
                if not self._n_open[spark]:
                    del self._n_open[spark]
                    self._undo.pop(spark).close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forecourt-")
    if not f"{sc.getCheckpointDir()}/".startswith(
        f"{filesystem.qualify_path(spark, checkpoint_dir)}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/forecourt/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` like `checkpointed`, but as Parquet, for column pruning and accurate size estimates."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    _scoped_folders.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def storage_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders created by `stored` in the `with` block. Its results must not be used afterwards."""
    scratch_folders = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            filesystem.remove_scratch_folder(spark, folder)


@contextmanager
def cached(df: DataFrame, wanted: bool = True) -> Iterator[None]:
    """Cache `df` within a `with` block if `wanted` is true. Partitions lost with an executor are recomputed."""
    if wanted:
        df.persist()
    try:
        yield
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
