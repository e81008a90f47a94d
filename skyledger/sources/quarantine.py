"""Quarantine for invalid input, stored unchanged with a rejection reason for manual review."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyledger.runtime import cached, in_background
from skyledger.schema import Columns
from skyledger.sources.folders import Folder


class RejectedInputError(RuntimeError):
    """Raised on invalid input in strict mode. The rejected rows are quarantined and nothing is loaded."""


class Quarantine:
    """A folder with one Parquet table per feed. If ``strict``, any rejected row also fails the run."""

    def __init__(self, folder: Folder, strict: bool = False) -> None:
        self.folder = folder
        self.strict = strict

    def add(self, feed: str, rejected_df: DataFrame, seq_col: str) -> int:
        """Append the rejected rows whose ``seq_col`` isn't already quarantined, and return the total rejected count."""
        target = self.folder / feed
        with cached(rejected_df):
            count, min_seq, max_seq = rejected_df.selectExpr(
                "count(*)", f"min({seq_col})", f"max({seq_col})"
            ).collect()[0]
            if count and target.exists():
                existing_df = target.read({seq_col: "bigint"}).filter(
                    f"{seq_col} BETWEEN {min_seq} AND {max_seq}"
                )
                target.append(
                    rejected_df.join(existing_df, seq_col, "left_anti").hint(
                        "rebalance"
                    )
                )
            elif count:
                target.append(rejected_df)
        if count and self.strict:
            raise RejectedInputError(
                f"{count} rows of feed {feed!r} were rejected, see {target.path}"
            )
        return count

    @contextmanager
    def adding(self, feed: str, rejected_df: DataFrame, seq_col: str) -> Iterator[None]:
        """Run ``add`` in the background while the block loads the valid rows. In strict mode, wait for it first."""
        with in_background(lambda: self.add(feed, rejected_df, seq_col)) as future:
            if self.strict:
                future.result()
            yield

    def read(self, feed: str, columns: Columns) -> DataFrame:
        """Read a feed's rejected rows, with the given input columns and ``reason``."""
        return (self.folder / feed).read_if_present({**columns, "reason": "string"})
