"""Readers for the seven input tables, each stored as ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import schema
from skyledger.operators.feeds import CURRENT, HISTORY, Feed
from skyledger.sources.folders import Folder

INPUT_TABLES = {
    "tracked_locations": schema.TRACKED_LOCATION_SCHEMA,
    "current_payloads": schema.CURRENT_PAYLOAD_SCHEMA,
    "history_payloads": schema.HISTORY_PAYLOAD_SCHEMA,
    "observations": schema.OBSERVATION_SCHEMA,
    "staged_rows": schema.STAGED_ROW_SCHEMA,
    "exported_rows": schema.EXPORTED_ROW_SCHEMA,
    "report_requests": schema.REPORT_REQUEST_SCHEMA,
}


def get_input_path(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    """Return the path of an input table, either a single Parquet file or a directory of Parquet files."""
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return get_input_path(spark, data_dir, table_name).read(INPUT_TABLES[table_name])


def read_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw response payloads for a feed."""
    return read_input(spark, data_dir, f"{feed.name}_payloads")


def apply_to_both_feeds(
    spark: SparkSession, data_dir: str, operator: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to the current and history payloads and union the results."""
    current_df, history_df = (
        operator(feed, read_payloads(spark, data_dir, feed))
        for feed in (CURRENT, HISTORY)
    )
    return current_df.unionByName(history_df)
