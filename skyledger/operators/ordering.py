"""Top-N per group and global row numbering, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.sources.scratch import materialize, spooled

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33

# Maximum candidate rows per group, across all partitions, sent to the task that computes the final top N.
_MAX_TOP_N_CANDIDATES = 10_000_000
_NEGLIGIBLE_COUNT = 10


def coalesce_for_top_n(rows: DataFrame, limit: int) -> DataFrame:
    """Coalesce, without a shuffle, so that ``limit`` rows per partition stay within the candidate cap."""
    return (
        rows
        if limit <= _NEGLIGIBLE_COUNT
        else rows.coalesce(max(_MAX_TOP_N_CANDIDATES // limit, 1))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, position: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group under a total order, numbered from 1 in the column ``position``.

    Each input partition keeps only its local top rows before the shuffle by group, so a group of any size
    is safe. Spark does this automatically for small limits; larger ones use an explicit salted pass.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        ranked = candidates.select(
            "*",
            *aliased_columns(
                **{position: f"row_number() {over(partition_keys, order)}"}
            ),
        )
        return ranked.filter(f"{position} <= {limit}")

    if limit >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_salt_buckets = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        salted = rows.select(
            "*", *aliased_columns(_salt=f"pmod(xxhash64(*), {num_salt_buckets})")
        )
        rows = rank_and_limit(salted, [*keys, "_salt"]).drop("_salt", position)
    return rank_and_limit(coalesce_for_top_n(rows, limit), keys)


def number_rows(rows: DataFrame, order: Sequence[str], position: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1. The ``order`` columns must define a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Range boundaries come from
    a sample, so the sorted rows are materialized before the partition offsets are computed.
    """
    return _with_positions(
        materialize(_with_monotonic_id(rows, order), "sorted"), position
    )


@contextmanager
def spooled_in_order(
    rows: DataFrame, order: Sequence[str], position: str
) -> Iterator[DataFrame]:
    """Number rows like ``number_rows``, but delete the scratch files when the context exits."""
    with spooled(_with_monotonic_id(rows, order), "sorted") as rows_with_id:
        yield _with_positions(rows_with_id, position)


def _with_monotonic_id(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.select(
        "*", *aliased_columns(_slot="monotonically_increasing_id()")
    )


def _with_positions(rows_with_id: DataFrame, position: str) -> DataFrame:
    """Convert monotonic ids to consecutive row numbers. Collects one count per partition to the driver."""
    partition_id_expr = f"int(shiftright(_slot, {_ROW_BITS}))"
    partition_sizes = dict(
        rows_with_id.groupBy(*aliased_columns(range=partition_id_expr))
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return rows_with_id.selectExpr(
        "* EXCEPT (_slot)", f"{offset_expr} + _slot % {1 << _ROW_BITS}L AS {position}"
    )
