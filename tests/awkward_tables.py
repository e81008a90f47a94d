"""Synthetic edge-case input tables: ties, blank strings, polar coordinates, DST transitions and one skewed key."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from skyledger.sources.inputs import INPUT_TABLES
from tests.builders import make_arrow_table, at

NAMES = ["Hub"] * 7 + ["Hub ", "hub", "", " ", "\u3000", "Unknown"]
NAMES += ["Caf\u00e9", "Cafe\u0301", "\uff21", "\U0001d400", "B"]
POINTS = [
    (90, 0),
    (90, 45),
    (-90, 180),
    (0, -0.0),
    (-0.5, 0.25),
    (10, 180),
    (10.2, 179.9),
    (None, 3),
]
ZONES = [
    None,
    "",
    "UTC",
    "utc",
    "+07:00",
    "Asia/Kathmandu",
    "Europe/Berlin",
    "America/New_York",
    "Australia/Adelaide",
]
DAYS = [
    "1969-12-31",
    "2026-03-08",
    "2026-03-28",
    "2026-04-04",
    "2026-04-06",
    "2026-04-06",
]
WEATHER = {
    "temp_c": [
        None,
        -90.0,
        -0.04,
        0.25,
        0.35,
        21.5,
        21.5,
        21.5,
        21.5,
        21.5,
        21.5,
        65.0,
    ],
    "wind_kph": [None, 0.0, 7.25, 400.0],
    "humidity": [None, 0, 55, 100],
    "pressure_mb": [None, 800.0, 1013.45, 1200.0],
    "precip_mm": [None, 0.0, 0.0, 0.1, 500.0],
    "condition_text": [None, "", "Rain", "rain", "Fog "],
    "is_day": [None, 0, 1],
}
MALFORMED_VALUES = [
    None,
    True,
    False,
    "",
    " 12 ",
    "72.9",
    72.9,
    -0.5,
    "1e1",
    "1d",
    "NaN",
    "true",
    [1],
    {"v": 1},
    1e30,
    "+1",
    ".5",
]
MALFORMED_SECTIONS = [None, False, 0, "", [], {}, "offline", 7, True, [{}]]


class EdgeCaseTableGenerator:
    """Generates input tables by sampling small pools of edge-case values to cover their combinations."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path, empty: bool = False) -> str:
        """Write the seven input tables as Parquet files and return the directory path."""
        for table, columns in INPUT_TABLES.items():
            pq.write_table(
                make_arrow_table(columns, [] if empty else getattr(self, table)()),
                folder / f"{table}.parquet",
            )
        return str(folder)

    def sometimes(self, default: Any, alternatives: list) -> Any:
        return self.pick(alternatives) if self.random.random() < 0.12 else default

    def moment(self) -> datetime:
        return at(self.pick(DAYS)) + timedelta(minutes=30 * self.random.randrange(63))

    def reading(self) -> dict[str, Any]:
        observed_at = self.moment()
        lat, lon = self.pick(POINTS)
        return {
            "fetched_at": observed_at
            + timedelta(seconds=self.pick([0, 0, -0.000001, 0.5, 899, 1199.999999])),
            "observed_at": self.sometimes(observed_at, [None]),
            "location_name": self.pick(NAMES),
            "region": self.sometimes("North", [None, "", "South"]),
            "country": self.sometimes("Here", [None, "There"]),
            "lat": lat,
            "lon": lon,
            **{column: self.pick(values) for column, values in WEATHER.items()},
        }

    def sections(self, reading: dict[str, Any], epoch_field: str) -> tuple[Any, Any]:
        def corrupt_fields(**fields: Any) -> dict[str, Any]:
            return {
                name: self.sometimes(value, MALFORMED_VALUES)
                for name, value in fields.items()
            }

        epoch_seconds = reading["observed_at"] and int(
            reading["observed_at"].timestamp()
        )
        location = corrupt_fields(
            lat=reading["lat"],
            lon=reading["lon"],
            localtime_epoch=self.pick([None, epoch_seconds]),
        )
        location |= {
            "name": self.sometimes(reading["location_name"], [None, 0, True, []]),
            "region": reading["region"],
        }
        weather = corrupt_fields(
            **{epoch_field: epoch_seconds},
            **{name: reading[name] for name in WEATHER if name != "condition_text"},
        )
        weather |= corrupt_fields(uv=1.5, cloud=40)
        weather["condition"] = self.sometimes(
            {"text": reading["condition_text"]}, MALFORMED_SECTIONS[:7]
        )
        return self.sometimes(location, MALFORMED_SECTIONS), weather

    def landed(self, bodies: list[Any]) -> list[dict[str, Any]]:
        responses = [
            {
                "ingest_seq": 7 * seq - 100,
                "request_seq": 7 * seq - 100,
                "fetched_at": self.moment(),
                "location_id": self.pick([1, 1, 1, 2, 3, 4, 99]),
                "request_day": date(2026, 4, self.pick([1, 7, 8, 8])),
                "http_status": self.sometimes(200, [None, 304, 400, 503]),
                "body": self.sometimes(
                    text,
                    [
                        None,
                        "",
                        text[:-1],
                        text + "x",
                        text + text,
                        f"[{text}]",
                        "null",
                        "{}",
                    ],
                ),
            }
            for seq, text in enumerate(map(json.dumps, bodies))
        ]
        return responses + self.random.sample(responses, 10) + [responses[0]] * 30

    def tracked_locations(self) -> list[dict[str, Any]]:
        start_dates = [
            None,
            "",
            "2026-04-07",
            "2026-04-08",
            "2026-04-09",
            "2026-02-30",
            "2026-4-7",
            "2026-04-07\n",
        ]
        return [
            {
                "location_id": n,
                "location_query": self.pick([None, *NAMES]),
                "history_start": day,
                "dashboard_tz": tz,
            }
            for n, (day, tz) in enumerate(
                zip(start_dates * 2, self.random.sample(ZONES * 2, 16))
            )
        ]

    def current_payloads(self) -> list[dict[str, Any]]:
        section_pairs = (
            self.sections(self.reading(), "last_updated_epoch") for _ in range(600)
        )
        bodies = [
            {
                "location": location,
                "current": self.sometimes(current, MALFORMED_SECTIONS),
            }
            for location, current in section_pairs
        ]
        return self.landed(bodies)

    def history_payloads(self) -> list[dict[str, Any]]:
        bodies = []
        for _ in range(120):
            locations, hours = zip(
                *(
                    self.sections(self.reading(), "time_epoch")
                    for _ in range(self.pick([1, 5, 40]))
                )
            )
            first_day = {
                "hour": self.sometimes(
                    [*hours, *self.sometimes([], [[None], [{}], [0]])],
                    MALFORMED_SECTIONS,
                )
            }
            days = self.sometimes(
                [self.sometimes(first_day, MALFORMED_SECTIONS), "ignored"],
                MALFORMED_SECTIONS,
            )
            bodies.append({"location": locations[0], "forecast": {"forecastday": days}})
        return self.landed(bodies)

    def observations(self) -> list[dict[str, Any]]:
        readings = [self.reading() for _ in range(2500)]
        rows_by_key = {
            (row["location_name"], row["observed_at"]): row
            for row in readings
            if row["observed_at"]
        }
        null_time_rows = [row for row in readings if not row["observed_at"]]
        rows = [
            *rows_by_key.values(),
            *null_time_rows,
            *({**row, "temp_c": None, "lat": None} for row in null_time_rows[::2]),
        ]
        ids = self.random.sample(range(-50, 10_000), len(rows))
        raw_payloads = (
            dict(zip(("location", "current"), self.sections(row, "last_updated_epoch")))
            for row in rows
        )
        return [
            {
                **row,
                "id": row_id,
                "raw": self.sometimes(json.dumps(raw), [None, "null", "[]"]),
            }
            for row, row_id, raw in zip(rows, ids, raw_payloads)
        ]

    def text_time(self, timestamp: datetime | None, separator: str) -> str | None:
        tz = timezone(timedelta(minutes=self.pick([0, 330, -300])))
        text = timestamp and timestamp.astimezone(tz).isoformat(separator)
        return self.sometimes(
            text,
            [
                None,
                "",
                "soon",
                f"2026-02-30{separator}10:00:00+00:00",
                text and text[:19],
            ],
        )

    def staged_rows(self) -> list[dict[str, Any]]:
        return [
            {
                **row,
                **{
                    column: self.text_time(row[column], "T")
                    for column in ("fetched_at", "observed_at")
                },
                "location_name": self.sometimes(row["location_name"], [None]),
                "load_seq": seq * 2**50,
                "batch_id": seq // 9,
                "raw": self.pick([None, "{}"]),
            }
            for seq, row in enumerate((self.reading() for _ in range(600)), -300)
        ]

    def exported_rows(self) -> list[dict[str, Any]]:
        numeric_strings = [
            None,
            "",
            " 1.5 ",
            "-1e2",
            "5.",
            "12,5",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
        ]
        return [
            {
                **{
                    column: self.pick(numeric_strings)
                    for column in INPUT_TABLES["exported_rows"]
                },
                **{
                    column: self.text_time(self.moment(), " ")
                    for column in ("fetched_at", "observed_at")
                },
                "line_no": line_no,
            }
            for line_no in range(150)
        ]

    def report_requests(self) -> list[dict[str, Any]]:
        return [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "location_filter": self.pick([None, "Nowhere", *NAMES]),
                "tz_name": self.pick(ZONES),
                "report_day": self.pick(
                    [None, self.moment().date(), self.moment().date()]
                ),
                "selected_locations": self.pick(
                    [
                        None,
                        None,
                        [],
                        [None],
                        ["Hub", "Hub", None],
                        [" ", ""],
                        ["B", " "],
                    ]
                ),
            }
            for request_id in range(400)
        ]
