"""Storage for intermediate results that tolerates executor loss.

Lineage is truncated only by writing to the shared directory configured in ``spark.checkpoint.dir``.
A lazily evaluated DataFrame may still read from there after the function that built it returns, so
anything a job does not delete itself is left to the directory's retention policy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmix.storage.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[list["Saved"]] = ContextVar(
    "scratch tables of the innermost scope"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundmix-"))
    return sc.getCheckpointDir()


def _unique_name(purpose: str) -> str:
    return f"fundmix-{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{_unique_name(purpose)}"


class Saved:
    """A DataFrame materialized to a scratch table.

    ``rows`` reads that table, so Spark plans joins with accurate size statistics. ``count`` and any aggregates
    passed as keyword arguments (``saved.metrics[keyword]``) are observed during the write, with no extra scan.
    """

    def __init__(
        self, frame: DataFrame, reader: SparkSession | None = None, **metrics: Column
    ):
        self._spark = reader or frame.sparkSession
        self._parent = shared_folder(self._spark)
        self._name = _unique_name("step")
        path = f"{self._parent}/{self._name}"
        self._observation = Observation()
        metric_exprs = [
            expr.alias(name)
            for name, expr in {"count": F.count("*"), **metrics}.items()
        ]
        _current_scope.get([]).append(self)
        frame.observe(self._observation, *metric_exprs).write.parquet(path)
        self.rows: DataFrame = self._spark.read.schema(frame.schema).parquet(path)

    @cached_property
    def metrics(self) -> dict:
        return self._observation.get

    @property
    def count(self) -> int:
        return self.metrics["count"]

    def discard(self) -> None:
        """Delete the scratch table. Call this only when ``rows`` will not be read again."""
        Folder(self._spark, self._parent).remove(self._name)

    def replaced_by(self, frame: DataFrame, **metrics: Column) -> "Saved":
        """Materialize the next iteration's state, derived from this table, then delete this table."""
        next_state = Saved(frame, **metrics)
        self.discard()
        return next_state


@contextmanager
def scratch_scope() -> Iterator[list[Saved]]:
    """Yield a list that tracks the scratch tables saved in this context, and delete them on exit, even on error."""
    tables: list[Saved] = []
    token = _current_scope.set(tables)
    try:
        yield tables
    finally:
        _current_scope.reset(token)
        for table in tables:
            table.discard()


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as scratch_tables:
            result = Saved(job(*args, **kwargs))
            scratch_tables.remove(result)
        _current_scope.get([]).append(result)
        return result.rows

    return wrapper


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. Unlike :class:`Saved`, this preserves partitions and their row order."""
    spark = frame.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
