"""A skew-resistant as-of join that stays balanced when one key holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import time_bucket
from skyledger.operators.skew import skew_safe_join

BLOCK_SECONDS = 30


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    join_key: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Join each probe row to the latest ``fact`` for its key whose timestamp ``at`` is at or before the probe's.

    ``fact`` is a struct whose first field is that timestamp; ties go to the greatest struct. Lookback is unbounded.

    Timestamps are bucketed into blocks. One window runs over the distinct timestamps within a probed block, and
    another forward-fills each key's latest fact across blocks. Neither window grows with the row count of a key.
    """
    block = aliased_columns(block=time_bucket("at", block_seconds))
    probe_events = probes.select(join_key, *block, "at", *aliased_columns(asked="true"))
    fact_events = facts.select(
        join_key, *block, "at", "fact", *aliased_columns(asked="false")
    )
    aggregations = aliased_columns(fact="max(fact)", asked="bool_or(asked)")

    blocks = (
        fact_events.unionByName(probe_events, allowMissingColumns=True)
        .groupBy(join_key, "block")
        .agg(*aggregations)
    )
    prior_blocks_window = over(
        [join_key], "block", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    forward_filled = blocks.selectExpr(
        join_key, "block", f"max(fact) {prior_blocks_window} AS fact", "asked"
    ).filter("asked")

    in_block_facts = skew_safe_join(
        fact_events,
        probe_events.select(join_key, "block").distinct(),
        [join_key, "block"],
        "left_semi",
    )
    # A forward-filled fact has a null timestamp, so it sorts first in its block.
    events = in_block_facts.unionByName(
        probe_events, allowMissingColumns=True
    ).unionByName(forward_filled.drop("asked"), allowMissingColumns=True)
    per_timestamp = events.groupBy(join_key, "block", "at").agg(*aggregations)
    matches = per_timestamp.selectExpr(
        join_key, "at", f"max(fact) {over([join_key, 'block'], 'at')} AS fact", "asked"
    )
    return skew_safe_join(
        probes, matches.filter("asked").drop("asked"), [join_key, "at"], "left"
    )
