"""Collapse consecutive rows with equal values into runs (gaps and islands), for series of any length."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over, struct
from skyledger.operators.skew import apply_by_group_size
from skyledger.sources.scratch import materialize

# Log2 block sizes for positions in microseconds (about 72 minutes) and sequence numbers (about a million).
TIME_BLOCK_BITS = 32
SEQ_BLOCK_BITS = 20


@dataclass(frozen=True)
class Runs:
    """Finds maximal runs of equal ``values``, partitioned by ``keys`` and ordered by the integer ``position``.

    Comparison is null-safe. A run also ends at a position gap larger than ``max_step``. Runs shorter than
    ``min_rows`` count towards the numbering but are excluded from the output.

    Long series are split across tasks. Runs are first found within blocks of ``2 ** block_bits``
    positions, then merged across block boundaries using a window over one summary row per block.
    """

    keys: Sequence[str]
    position: str
    values: Sequence[str]
    block_bits: int
    tie_break: str = "0"
    max_step: int | None = None
    min_rows: int = 1

    def collapse(self, rows: DataFrame) -> DataFrame:
        """Return one row per run with its keys and values.

        ``run`` is the 1-based run number per key, ``run_first`` and ``run_last`` are its first and last positions,
        ``run_rows`` is its row count, and ``next_first`` is the start position of the next run.
        """
        series = rows.select(
            *self.keys,
            *aliased_columns(
                at=self.position, tie=self.tie_break, state=struct(self.values)
            ),
        )
        runs = apply_by_group_size(
            series,
            self.keys,
            lambda df: self._runs_within(df, self.keys),
            self._in_blocks,
        )
        return runs.filter(f"run_rows >= {self.min_rows}").selectExpr(
            "* EXCEPT (state)", "state.*"
        )

    def _runs_within(
        self, series: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        """Find each partition's runs of at least ``min_rows``, plus its first and last, which may grow when merged."""
        window = over(partition_keys, "at, tie")
        continues_run = self._carries_on(
            f"lag(state) {window}", f"lag(at) {window}", "state", "at"
        )
        flagged = series.select(
            "*",
            *aliased_columns(
                is_start=f"NOT {continues_run}", next_at=f"lead(at) {window}"
            ),
        )
        run_number = f"count_if(is_start) {over(partition_keys, 'at, tie', 'ROWS UNBOUNDED PRECEDING')}"
        runs = (
            flagged.select("*", *aliased_columns(run=f"int({run_number})"))
            .groupBy(*partition_keys, "run", "state")
            .agg(
                *aliased_columns(
                    run_first="min(at)",
                    run_last="max(at)",
                    run_rows="count(*)",
                    next_first="if(count(next_at) = count(*), max(next_at), NULL)",
                )
            )
        )
        return runs.filter(
            f"run_rows >= {self.min_rows} OR run = 1 OR next_first IS NULL"
        )

    def _in_blocks(self, series: DataFrame) -> DataFrame:
        block_keys = [*self.keys, "block"]
        with_block = series.select(
            "*", *aliased_columns(block=f"shiftright(at, {self.block_bits})")
        )
        partial_runs = materialize(self._runs_within(with_block, block_keys), "runs")
        block_summaries = partial_runs.groupBy(*block_keys).agg(
            *aliased_columns(
                head="min(struct(run, run_first, state))",
                tail="max(struct(run, run_last, state))",
            )
        )
        window = over(self.keys, "block")
        continues_run = self._carries_on(
            f"lag(tail.state) {window}",
            f"lag(tail.run_last) {window}",
            "head.state",
            "head.run_first",
        )
        block_offsets = block_summaries.select(
            "*",
            *aliased_columns(
                new_runs=f"tail.run - int({continues_run})",
                next_block=f"lead(head.run_first) {window}",
            ),
        ).select(
            *block_keys,
            "next_block",
            *aliased_columns(runs_before=f"sum(new_runs) {window} - tail.run"),
        )
        return (
            partial_runs.join(block_offsets, block_keys)
            .groupBy(
                *self.keys, *aliased_columns(run="int(runs_before + run)"), "state"
            )
            .agg(
                *aliased_columns(
                    run_first="min(run_first)",
                    run_last="max(run_last)",
                    run_rows="sum(run_rows)",
                    next_first="max_by(coalesce(next_first, next_block), run_last)",
                )
            )
        )

    def _carries_on(
        self, previous_state: str, previous_position: str, state: str, position: str
    ) -> str:
        if self.max_step is None:
            return f"({previous_state} <=> {state})"
        return f"({previous_state} <=> {state} AND {position} - {previous_position} <= {self.max_step})"
