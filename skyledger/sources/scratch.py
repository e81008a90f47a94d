"""Intermediate results, written to the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import Folder


class ScratchFolder(Folder):
    """A newly made folder under ``spark.checkpoint.dir``, which is removed when the application ends."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(
            spark,
            f"{_get_checkpoint_dir(spark)}/skyledger-{purpose}-{uuid.uuid4().hex}",
        )
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to a scratch folder and reading them back."""
    return (ScratchFolder(rows.sparkSession, purpose) / "rows").store(rows)


@contextmanager
def spooled(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits so long-running jobs don't accumulate them."""
    folder = ScratchFolder(rows.sparkSession, purpose)
    try:
        yield (folder / "rows").store(rows)
    finally:
        folder.discard()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()
