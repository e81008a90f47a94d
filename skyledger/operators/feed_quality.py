"""Feed quality metrics, including the key collisions and overwritten versions that the upsert hides."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, struct
from skyledger.functions.times import epoch_hour
from skyledger.operators.feeds import CURRENT
from skyledger.operators.hourly import HOURLY_VALUES
from skyledger.operators.runs import SEQ_BLOCK_BITS, Runs
from skyledger.schema import KEY_COLUMNS, MEASURE_COLUMNS
from skyledger.sources.scratch import materialize


def compute_poll_reliability(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count the archive's hours with a valid response, only failures, or no poll, per tracked location."""
    polls = (
        CURRENT.triage(payloads)
        .select("ingest_seq", "location_id", "fetched_at", "verdict")
        .distinct()
    )
    hourly_polls = polls.groupBy(
        "location_id", *aliased_columns(hour=epoch_hour("fetched_at"))
    ).agg(
        *aliased_columns(
            attempts="count(*)",
            last_ok_at="max(fetched_at) FILTER (WHERE verdict = 'ok')",
        )
    )
    poll_stats = hourly_polls.groupBy("location_id").agg(
        *aliased_columns(
            hours="count(*)",
            ok_hours="count(last_ok_at)",
            attempts="sum(attempts)",
            last_ok_at="max(last_ok_at)",
        )
    )
    scheduled_hours_expr = f"coalesce({epoch_hour('max(fetched_at)')} - {epoch_hour('min(fetched_at)')} + 1, 0)"
    scheduled = locations.withColumn(
        "scheduled_hours", payloads.selectExpr(scheduled_hours_expr).scalar()
    )
    return (
        scheduled.join(poll_stats, "location_id", "left")
        .fillna(0, ["hours", "ok_hours", "attempts"])
        .selectExpr(
            "location_id",
            "scheduled_hours",
            "ok_hours",
            "hours - ok_hours AS failed_hours",
            "scheduled_hours - hours AS missed_hours",
            "attempts",
            "last_ok_at",
        )
    )


def compare_feeds(current: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each key's latest current and history records, aggregating differences per location and measure."""

    def get_latest_measures(records: DataFrame, alias: str) -> DataFrame:
        timestamped = records.filter("observed_at IS NOT NULL")
        return timestamped.groupBy(*KEY_COLUMNS).agg(
            *aliased_columns(
                **{alias: f"max_by({struct(MEASURE_COLUMNS)}, struct(seq, pos))"}
            )
        )

    stack_args = ", ".join(
        f"'{measure}', double(live.{measure}), double(past.{measure})"
        for measure in MEASURE_COLUMNS
    )
    pairs = (
        get_latest_measures(current, "live")
        .join(get_latest_measures(history, "past"), list(KEY_COLUMNS))
        .selectExpr(
            "location_name",
            f"stack({len(MEASURE_COLUMNS)}, {stack_args}) AS (measure, live, past)",
        )
    )
    return (
        pairs.dropna()
        .groupBy("location_name", "measure")
        .agg(
            *aliased_columns(
                pairs="count(*)",
                differing="count_if(live != past)",
                current_mean="avg(live)",
                history_mean="avg(past)",
                mean_abs_diff="avg(abs(live - past))",
                max_abs_diff="max(abs(live - past))",
            )
        )
    )


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Find names shared by several tracked locations and count the records overwritten by another location."""
    key_location_counts = (
        records.filter("observed_at IS NOT NULL")
        .groupBy(*KEY_COLUMNS, "location_id")
        .agg(*aliased_columns(records="count(*)", last_seq="max(seq)"))
    )
    # Grouping sets aggregate per observation time (location_id is null) and per location in a single pass.
    subtotals = key_location_counts.groupingSets(
        [KEY_COLUMNS, ("location_name", "location_id")], *KEY_COLUMNS, "location_id"
    ).agg(
        *aliased_columns(
            claimants="count(*)",
            records="sum(records)",
            winning="max_by(records, last_seq)",
        )
    )
    per_time_filter = "FILTER (WHERE location_id IS NULL)"
    name_stats = subtotals.groupBy("location_name").agg(
        *aliased_columns(
            places="count(location_id)",
            records=f"sum(records) {per_time_filter}",
            observed_times=f"count(*) {per_time_filter}",
            contested_times=f"count_if(claimants > 1) {per_time_filter}",
            records_lost=f"sum(records - winning) {per_time_filter}",
        )
    )
    return name_stats.filter("places >= 2")


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return every version of each observation with the range of sequence numbers for which it was valid."""
    # Materialize the records because they are read more than once and would otherwise be reparsed.
    timestamped = materialize(
        records.select(*KEY_COLUMNS, "seq", *HOURLY_VALUES), "records"
    ).filter("observed_at IS NOT NULL")
    return (
        Runs(KEY_COLUMNS, "seq", HOURLY_VALUES, SEQ_BLOCK_BITS)
        .collapse(timestamped)
        .selectExpr(
            *KEY_COLUMNS,
            "run AS version",
            "run_first AS from_seq",
            "next_first AS to_seq",
            "next_first IS NULL AS is_current",
            "run_rows AS records",
            *HOURLY_VALUES,
        )
    )
