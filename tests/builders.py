"""Helpers for building test inputs and collecting results. All test locations, readings and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import get_or_create_session
from skyledger.schema import OBSERVATION_SCHEMA, Columns, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

HOUR = timedelta(hours=1)


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local SparkSession whose session and JVM time zones observe DST, since results must depend on neither."""
    spark = get_or_create_session(
        "tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin -XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.warehouse.dir": str(warehouse_dir),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(text: str) -> datetime:
    """Parse an ISO-8601 string into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


NOON = at("2026-03-01 12:00")


def make_arrow_table(columns: Columns, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_dataframe(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the given schema and rows."""
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def fill_observation_defaults(
    rows: Iterable[Mapping[str, Any]],
) -> list[dict[str, Any]]:
    """Fill in missing fields: sequential ids from 1, location name ``A``, and either timestamp from the other."""
    return [
        {
            "id": row_id,
            "location_name": "A",
            "fetched_at": row.get("observed_at"),
            "observed_at": row.get("fetched_at"),
        }
        | dict(row)
        for row_id, row in enumerate(rows, 1)
    ]


def observations(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build an observations DataFrame, filling in defaults for missing fields."""
    return make_dataframe(spark, OBSERVATION_SCHEMA, fill_observation_defaults(rows))


def make_response(seq: int, body: Any, **overrides: Any) -> dict[str, Any]:
    """Build a raw response row for the current or history feed. Non-null, non-string bodies are serialised as JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "fetched_at": NOON,
        "request_day": NOON.date(),
        "location_id": 1,
        "http_status": 200,
    }
    return {
        "ingest_seq": seq,
        "request_seq": seq,
        "body": text,
        **defaults,
        **overrides,
    }


def make_current_body(
    name: str, observed_at: datetime | None, **weather: Any
) -> dict[str, Any]:
    """Build the body of a current-conditions response."""
    epoch = observed_at and int(observed_at.timestamp())
    return {
        "location": {"name": name},
        "current": {"last_updated_epoch": epoch, **weather},
    }


def make_history_body(
    name: str, hourly_temps: Mapping[datetime, float | None]
) -> dict[str, Any]:
    """Build the body of a history response from hourly temperatures."""
    hours = [
        {"time_epoch": int(ts.timestamp()), "temp_c": temp_c}
        for ts, temp_c in hourly_temps.items()
    ]
    return {"location": {"name": name}, "forecast": {"forecastday": [{"hour": hours}]}}


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as tuples, sorted with nulls first."""
    table = (df.selectExpr(*expressions) if expressions else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
