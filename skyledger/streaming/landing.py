"""Read a landing folder as a stream, and replay archived responses through it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.sql import aliased_columns
from skyledger.operators.feeds import Feed
from skyledger.schema import to_ddl
from skyledger.sources.folders import Folder

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class LandingStream:
    """The landing folder, checkpoint location and trigger settings for a stream of response files.

    An ``hourly`` stream runs until it is stopped. Otherwise it processes the available files and
    terminates; restarting it with the same checkpoint picks up the files that have arrived since.
    """

    landing: Folder
    checkpoint: Folder
    hourly: bool = False
    files_per_batch: int | None = None

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed's response files as a streaming DataFrame with an explicit schema."""
        reader = self.landing.spark.readStream.schema(to_ddl(feed.columns)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.landing.create().path)

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which must be idempotent as a failure can replay a batch."""
        trigger = (
            {"processingTime": "1 hour"} if self.hourly else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(lambda batch_df, _: write_batch(batch_df))
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def replay(
    feed: Feed,
    archive_df: DataFrame,
    folder: Folder,
    start_query: Callable[[LandingStream], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay an archive through a streaming job to backfill its tables before it goes live.

    The responses land in ``folder`` in batches of roughly equal size and in no particular order. The query
    stops after each batch and resumes from its checkpoint for the next.
    """
    staging = folder / "waiting"
    staging.write(
        archive_df.select(
            "*", *aliased_columns(wave=f"pmod(xxhash64({feed.seq}), {num_batches})")
        ),
        "wave",
    )
    stream = LandingStream((folder / "landing").create(), folder / "checkpoint")
    for batch_index in range(num_batches):
        batch_folder = staging / f"wave={batch_index}"
        if batch_folder.exists():
            batch_folder.rename_to(stream.landing / f"wave-{batch_index}")
            start_query(stream).awaitTermination()
