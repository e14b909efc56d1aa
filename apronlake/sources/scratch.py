"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from apronlake.session import session_settings
from apronlake.sources.files import Location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written, so free the executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="apronlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits.

    It must outlive the call that writes to it, because DataFrames read their files lazily.
    """
    folder = (
        Location(spark, get_shared_folder(spark))
        / f"apronlake-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_on_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


class IterationStore:
    """Persists each state of an iterative computation as a table in the shared folder.

    Checkpointing is unsuitable because it keeps Spark's size estimate instead of the actual size.
    Each self-join squares the estimate, and after a dozen steps the planner hangs multiplying it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Location(spark, create_scratch_folder(spark, label))
        self._saved = 0

    def save(self, state_df: DataFrame) -> DataFrame:
        """Write the next state and read it back. The previous state is deleted."""
        step_dir = self._folder / f"step-{self._saved + 1}"
        with session_settings(state_df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            state_df.write.parquet(step_dir.path)
        if self._saved:
            (self._folder / f"step-{self._saved}").remove()
        self._saved += 1
        return state_df.sparkSession.read.schema(state_df.schema).parquet(step_dir.path)

    def discard(self) -> None:
        """Delete the scratch folder, including the latest state."""
        self._folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, for reuse without recomputation."""
    return IterationStore(df.sparkSession, label).save(df)


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block. Use for data too large to cache."""
    store = IterationStore(df.sparkSession, label)
    try:
        yield store.save(df)
    finally:
        store.discard()
