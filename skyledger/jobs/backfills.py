"""End-to-end backfill jobs that fetch and load history, and return a result that a scheduler can act on."""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.jobs.fetch import Fetcher, FetchReport, RefetchPolicy
from skyledger.jobs.loads import load_responses
from skyledger.operators.backfill import REQUEST_KEY
from skyledger.operators.feeds import HISTORY
from skyledger.sources.observation_table import LoadReport, ObservationTable
from skyledger.sources.provider import MAX_ATTEMPTS_BY_FEED
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.scratch import materialize

# If the transport assigns an ``answer_id`` to its responses, that ID determines the write order.
_RESPONSE_ORDER = ("answer_id", "seq", "pos")


@dataclass(frozen=True)
class BackfillReport:
    """Fetch and load metrics for a backfill run."""

    fetched: FetchReport
    loaded: LoadReport


def backfill_again(
    requests: DataFrame,
    fetcher: Fetcher,
    table: ObservationTable,
    quarantine: Quarantine,
) -> BackfillReport:
    """Fetch every planned request, including those already fetched, and upsert the responses over existing rows."""
    last_seq = fetcher.last_seq()
    fetch_report = fetcher.fetch(
        _with_prior_attempts(requests, fetcher.landed()), repeat=RefetchPolicy.ALL
    )
    responses = fetcher.landed().filter(f"request_seq > {last_seq} AND succeeded")
    return BackfillReport(
        fetch_report,
        load_responses(HISTORY, responses, table, quarantine, order=_RESPONSE_ORDER),
    )


def backfill_locations_atomically(
    requests: DataFrame,
    fetcher: Fetcher,
    table: ObservationTable,
    quarantine: Quarantine,
) -> DataFrame:
    """Load each location only if all its days succeed in a single pass, and return a per-location summary.

    A pass fetches days oldest first and stops at the first invalid response. A failed pass is retried from the start.
    """
    passes = []
    prior_attempts = fetcher.landed().select(*REQUEST_KEY).limit(0)
    for pass_number in range(1, MAX_ATTEMPTS_BY_FEED[HISTORY.name] + 1):
        if passes:
            requests = requests.join(
                passes[-1].filter("verdict != 'ok'"), "location_id", "left_semi"
            )
            if requests.isEmpty():
                break
            time.sleep(fetcher.provider.retry_delay)
        passes.append(
            _validate_pass_responses(
                fetcher.fetch_until_failure(
                    _with_prior_attempts(requests, prior_attempts)
                ),
                pass_number,
            )
        )
        prior_attempts = prior_attempts.union(passes[-1].select(*REQUEST_KEY))

    all_attempts = reduce(DataFrame.union, passes)
    successful_passes = all_attempts.filter("failed_day IS NULL")
    responses = fetcher.landed().join(successful_passes, "request_seq", "left_semi")
    load_responses(HISTORY, responses, table, quarantine, order=_RESPONSE_ORDER)

    history_rows = table.read(provenance=True).filter(f"last_feed = '{HISTORY.name}'")
    row_counts = history_rows.groupBy(*aliased_columns(request_seq="last_seq")).agg(
        *aliased_columns(rows="count(*)")
    )
    return (
        all_attempts.join(row_counts, "request_seq", "left")
        .groupBy("location_id")
        .agg(
            *aliased_columns(
                succeeded="bool_or(failed_day IS NULL)",
                passes="max(pass)",
                requests="count(*)",
                failed_day="max_by(failed_day, pass)",
                verdict="nullif(max_by(verdict, struct(pass, request_day)), 'ok')",
                processed="sum(if(failed_day IS NULL, records, 0))",
                rows_written="nvl(sum(rows), 0)",
            )
        )
    )


def _with_prior_attempts(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add an ``asked_before`` column with each request's prior attempt count, for use by the transport."""
    counts = attempts.groupBy(*REQUEST_KEY).agg(
        *aliased_columns(asked_before="count(*)")
    )
    # Materialize the counts so Spark has size statistics to decide whether to broadcast them.
    return requests.join(materialize(counts, "attempts"), REQUEST_KEY, "left").fillna(
        {"asked_before": 0}
    )


def _validate_pass_responses(responses: DataFrame, pass_number: int) -> DataFrame:
    """Return verdicts and record counts for a pass's responses, up to and including each location's ``failed_day``.

    Fetch tasks already stop on errors, but valid JSON with the wrong schema is only detected here. Anything
    fetched for the location after such a response is discarded.
    """
    validated = HISTORY.triage(responses).select(
        *REQUEST_KEY,
        "request_seq",
        "verdict",
        *aliased_columns(records=HISTORY.timed_hours(distinct=False)),
    )
    failed_day = f"min(if(verdict = 'ok', NULL, request_day)) {over(['location_id'])}"
    pass_results = validated.select(
        "*", *aliased_columns(failed_day=failed_day, **{"pass": str(pass_number)})
    )
    return materialize(
        pass_results.filter("failed_day IS NULL OR request_day <= failed_day"), "pass"
    )
