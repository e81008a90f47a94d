"""Recurring ingestion as a restartable streaming query."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.loads import load_responses
from skyledger.operators.feeds import Feed
from skyledger.schema import DEFAULT_LOCATION_NAME
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from skyledger.streaming.landing import LandingStream


def start_ingest(
    stream: LandingStream,
    feed: Feed,
    table: ObservationTable,
    quarantine: Quarantine,
    default_name: str = DEFAULT_LOCATION_NAME,
) -> StreamingQuery:
    """Start a query that loads a feed's responses, applying the batch job's logic to each micro-batch.

    The table is the only state. There is no watermark, so late responses still update their rows.
    Loads are idempotent: replayed or redelivered responses have no effect.
    """
    return stream.start(
        stream.read(feed),
        lambda batch_df: load_responses(
            feed, batch_df, table, quarantine, default_name
        ),
    )
