"""A log of the responses that a stream has processed, stored in Parquet instead of the state store.

Deduplicating without a watermark requires retaining every response indefinitely, so streaming state
would grow without bound. Duplicates always share the same fetch time, so with a ledger partitioned
by that time, each micro-batch only has to read the partitions that it affects.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.sql import aliased_columns
from skyledger.schema import Columns, to_ddl
from skyledger.sources.folders import Folder


class Ledger:
    """An append-only table of selected ``columns`` per response, partitioned by the SQL expression ``period``."""

    def __init__(self, folder: Folder, columns: Columns, period: str) -> None:
        self.folder = folder
        self.columns = columns
        self.period = period

    def add(self, df: DataFrame) -> None:
        """Append rows, rebalancing to avoid small files. Duplicate appends and partial failures are safe."""
        rebalanced_df = df.select(
            *self.columns, *aliased_columns(period=self.period)
        ).hint("rebalance", col("period"))
        rebalanced_df.write.parquet(
            self.folder.path, mode="append", partitionBy="period"
        )

    def read(self, periods: Collection[str]) -> DataFrame:
        """Read the given partitions, including duplicates. At least one of the partitions must contain data."""
        partitions = (self.folder / f"period={period}" for period in periods)
        return self.folder.spark.read.schema(to_ddl(self.columns)).parquet(
            *(p.path for p in partitions if p.exists())
        )
