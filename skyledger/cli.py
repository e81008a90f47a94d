"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger import schema
from skyledger.functions.sql import instant_literal, aliased_columns
from skyledger.functions.times import epoch_hour, from_epoch_hour
from skyledger.jobs import backfills, fetch, full_run, loads, migration, reports, upkeep
from skyledger.operators.backfill import plan_requests
from skyledger.operators.feeds import CURRENT, FEEDS, HISTORY, Feed
from skyledger.operators.flat_records import STAGED_FEED
from skyledger.plans.catalogue import get_all_plans
from skyledger.runtime import get_or_create_session
from skyledger.sources.database import DatabaseTable
from skyledger.sources.folders import Folder
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.provider import (
    RETRY_DELAY_SECONDS,
    HttpTransport,
    ProviderClient,
)
from skyledger.sources.quarantine import Quarantine, RejectedInputError
from skyledger.sources.versioned import DEFAULT_PERIOD_HOURS
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.landing import LandingStream
from skyledger.streaming.live_tables import LatestConditions, LiveHourlyMeans
from skyledger.streaming.monitors import FeedHealth, SilenceAlerts

# Maps JDBC properties to environment variables, which keeps the password off the command line.
DATABASE_VARIABLES = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}

LIVE_TABLES = {
    "hourly-means": LiveHourlyMeans,
    "latest-conditions": LatestConditions,
    "feed-health": FeedHealth,
    "silence-alerts": SilenceAlerts,
}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


OPTIONS = {
    "locations": {"required": True, "help": "Parquet table of tracked locations"},
    "landing": {"required": True, "help": "folder of landed responses"},
    "current": {
        "required": True,
        "help": "folder of landed current-conditions responses",
    },
    "history": {"required": True, "help": "folder of landed history responses"},
    "input": {"required": True, "help": "file or folder to read"},
    "output": {"required": True, "help": "folder to write"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "quarantine": {"required": True, "help": "folder for input that can't be used"},
    "strict": {
        "action": "store_true",
        "help": "fail instead of loading if any input can't be used",
    },
    "table": {"required": True, "help": "folder of the observation table"},
    "table-name": {
        "default": "weather.observations",
        "help": "the table's name in SQL (default: %(default)s)",
    },
    "period-hours": {
        "type": int,
        "default": DEFAULT_PERIOD_HOURS,
        "help": "hours per partition of a new table",
    },
    "initial": {"help": "Parquet observations that a new table starts with"},
    "periods-per-write": {
        "type": int,
        "help": "take effect this many partitions at a time",
    },
    "default-name": {
        "default": schema.DEFAULT_LOCATION_NAME,
        "help": "for unnamed places (default: %(default)s)",
    },
    "feed": {
        "choices": FEEDS,
        "default": CURRENT.name,
        "help": "which responses (default: %(default)s)",
    },
    "source": {
        "default": STAGED_FEED,
        "help": "whose numbering load_seq follows (default: %(default)s)",
    },
    "json": {
        "action": "store_true",
        "help": "the input is the JSON lines of an export",
    },
    "url": {
        "required": True,
        "help": "base URL of the provider, or JDBC URL of the database",
    },
    "connections": {"type": int, "help": "most requests under way at once"},
    "wave-size": {
        "type": int,
        "default": fetch.Fetcher.wave_size,
        "help": "requests whose answers land together",
    },
    "retry-delay": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "help": "seconds (default: %(default)s)",
    },
    "retry-failed": {
        "action": "store_true",
        "help": "also repeat requests that have landed as failures",
    },
    "repeat": {
        "choices": list(fetch.RefetchPolicy),
        "default": fetch.RefetchPolicy.UNFINISHED,
        "help": "landed days to ask again",
    },
    "export-name": {
        "default": migration.LEGACY_FEED,
        "help": "tells exports apart (default: %(default)s)",
    },
    "hourly": {
        "action": "store_true",
        "help": "keep running every hour instead of draining the folder",
    },
    "kind": {
        "required": True,
        "choices": LIVE_TABLES,
        "help": "which table to maintain",
    },
    "now": {"type": instant, "help": "ISO-8601 time to use in place of the clock"},
    "today": {
        "type": date.fromisoformat,
        "help": "last day of the backfill (default: the UTC date)",
    },
    "zone": {
        "default": schema.DEFAULT_TIMEZONE,
        "help": "IANA time zone, else UTC is used (default: %(default)s)",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "day to report (default: the latest with rows)",
    },
    "first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day to publish",
    },
    "last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last day to publish",
    },
    "location": {"help": "load only the rows with exactly this name"},
    "select": {
        "nargs": "*",
        "help": "show only these names (default: all that aren't blank)",
    },
    "row-cap": {
        "type": int,
        "default": schema.RECENT_ROWS_LIMIT,
        "help": "newest rows to load, 0 for all (default: 500)",
    },
    "name": {
        "required": True,
        "choices": get_all_plans(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
TABLE_OPTIONS = ("table", "table-name", "period-hours", "initial")
LOAD_OPTIONS = (*TABLE_OPTIONS, "quarantine", "strict")
FETCH_OPTIONS = ("connections", "wave-size", "retry-delay")
REPORT_OPTIONS = ("zone", "day", "location", "select", "row-cap", "now")


class PartialFailureError(Exception):
    """Raised when a command has a result to print but must still report a failure to the scheduler."""

    def __init__(self, message: str, outcome: dict) -> None:
        super().__init__(message)
        self.outcome = outcome


class CommandContext:
    """Holds a command's parsed arguments and builds the objects they configure. Spark is started lazily."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args
        self.now = getattr(args, "now", None) or datetime.now(timezone.utc)
        self.today = getattr(args, "today", None) or self.now.date()

    @property
    def spark(self) -> SparkSession:
        """The active Spark session, created if needed."""
        return SparkSession.getActiveSession() or get_or_create_session(
            f"skyledger {self.args.command}"
        )

    def folder(self, option: str) -> Folder:
        """Return the option's path as a ``Folder``."""
        return Folder(self.spark, getattr(self.args, option))

    def source(self, option: str, columns: schema.Columns) -> Folder:
        """Return the option's Parquet path after checking that it has the required columns.

        Spark would otherwise read missing columns as null and load nothing.
        """
        folder = self.folder(option)
        actual_columns = self.spark.read.parquet(
            folder.path, recursiveFileLookup=True
        ).columns
        if missing := [column for column in columns if column not in actual_columns]:
            raise ValueError(
                f"--{option} {folder.path} lacks the columns {', '.join(missing)}"
            )
        return folder

    def rows(self, option: str, columns: schema.Columns) -> DataFrame:
        """Read the Parquet table at the option's path."""
        return self.source(option, columns).read(columns)

    def locations(self) -> DataFrame:
        """Read the tracked locations."""
        return self.rows("locations", schema.TRACKED_LOCATION_SCHEMA)

    def quarantine(self) -> Quarantine:
        """Return the quarantine for rejected input."""
        return Quarantine(self.folder("quarantine"), self.args.strict)

    def table(self) -> ObservationTable:
        """Return the observation table."""
        initial_df = (
            self.rows("initial", schema.OBSERVATION_SCHEMA)
            if self.args.initial
            else None
        )
        return ObservationTable(
            self.folder("table"),
            self.args.table_name,
            self.args.period_hours,
            initial_df,
        )

    def existing_table(self) -> ObservationTable:
        """Return the observation table, which must exist unless ``--initial`` is given.

        This prevents a mistyped path from being read as an empty table.
        """
        if not (self.args.initial or self.folder("table").exists()):
            raise FileNotFoundError(
                f"there is no observation table in {self.args.table}"
            )
        return self.table()

    def fetcher(self, feed: Feed) -> fetch.Fetcher:
        """Build a fetcher that downloads a feed from the live provider into the landing folder."""
        provider = ProviderClient(
            HttpTransport(self.args.url), retry_delay=self.args.retry_delay
        )
        return fetch.Fetcher(
            feed,
            provider,
            self.folder("landing"),
            self.args.connections,
            self.args.wave_size,
        )

    def view(self) -> reports.ReportSettings:
        """Build the report settings from the arguments."""
        args = self.args
        return reports.ReportSettings(
            args.zone,
            args.day,
            args.location,
            args.select,
            args.row_cap or None,
            self.now,
        )

    def stream(self) -> LandingStream:
        """Return the landing folder as a streaming source."""
        return LandingStream(
            self.folder("landing"), self.folder("checkpoint"), self.args.hourly
        )


Command = Callable[[CommandContext], dict | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``. Its return value is printed as JSON."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command(
    "fetch",
    "feed",
    "locations",
    "landing",
    "url",
    "now",
    *FETCH_OPTIONS,
    "retry-failed",
    "repeat",
)
def _fetch(run: CommandContext) -> dict:
    """Fetch this hour's conditions, or the days of a backfill, from the provider into the landing folder."""
    args = run.args
    if FEEDS[args.feed] is HISTORY:
        requests = plan_requests(run.locations(), run.today)
    else:
        poll_hour = run.spark.range(1).select(
            *aliased_columns(
                poll_hour=from_epoch_hour(epoch_hour(instant_literal(run.now)))
            )
        )
        requests = fetch.plan_polls(run.locations(), poll_hour)
    report = run.fetcher(FEEDS[args.feed]).fetch(
        requests, args.retry_failed, args.repeat
    )
    return _raise_on_failures(report.failed, "requests", asdict(report))


def _raise_on_failures(failure_count: int, item_label: str, outcome: dict) -> dict:
    if failure_count:
        raise PartialFailureError(f"{failure_count} {item_label} failed", outcome)
    return outcome


@command(
    "backfill-again",
    "locations",
    "today",
    "url",
    "landing",
    *FETCH_OPTIONS,
    *LOAD_OPTIONS,
)
def _force_backfill(run: CommandContext) -> dict:
    """Fetch every planned day, including those already fetched, and upsert the responses."""
    requests = plan_requests(run.locations(), run.today)
    report = backfills.backfill_again(
        requests, run.fetcher(HISTORY), run.table(), run.quarantine()
    )
    return _raise_on_failures(report.fetched.failed, "requests", asdict(report))


@command(
    "backfill-whole",
    "locations",
    "today",
    "url",
    "landing",
    *FETCH_OPTIONS,
    *LOAD_OPTIONS,
    "output",
)
def _backfill_atomic(run: CommandContext) -> dict:
    """Backfill each location atomically and write a per-location summary."""
    requests = plan_requests(run.locations(), run.today)
    summary = backfills.backfill_locations_atomically(
        requests, run.fetcher(HISTORY), run.table(), run.quarantine()
    )
    totals = aliased_columns(
        locations="count(*)",
        failed="count_if(NOT succeeded)",
        processed="nvl(sum(processed), 0)",
    )
    outcome = run.folder("output").store(summary).select(*totals).first().asDict()
    return _raise_on_failures(outcome["failed"], "locations", outcome)


@command("land-files", "feed", "input", "landing")
def _land_files(run: CommandContext) -> None:
    """Import responses saved as JSON files into the landing folder."""
    fetch.land_files(FEEDS[run.args.feed], run.folder("input"), run.folder("landing"))


@command("triage", "feed", "landing", "quarantine", "strict", "output")
def _validate_responses(run: CommandContext) -> dict:
    """Validate landed responses without loading them."""
    feed = FEEDS[run.args.feed]
    verdicts = loads.triage(
        feed, run.rows("landing", feed.columns), run.quarantine(), run.folder("output")
    )
    return dict(verdicts.groupBy("verdict").count().collect())


@command("ingest", "landing", *LOAD_OPTIONS, "default-name")
def _ingest(run: CommandContext) -> dict:
    """Clean landed current-conditions responses and upsert them."""
    landing = run.source("landing", CURRENT.columns)
    return asdict(
        loads.ingest_current(
            landing, run.table(), run.quarantine(), run.args.default_name
        )
    )


@command(
    "backfill",
    "locations",
    "today",
    "landing",
    *LOAD_OPTIONS,
    "default-name",
    "periods-per-write",
)
def _backfill(run: CommandContext) -> dict:
    """Explode the landed history responses for all planned days into hourly records and upsert them."""
    report = loads.backfill_history(
        run.locations(),
        run.today,
        run.source("landing", HISTORY.columns),
        run.table(),
        run.quarantine(),
        run.args.default_name,
        run.args.periods_per_write,
    )
    return asdict(report)


def _read_staged_rows(run: CommandContext) -> DataFrame:
    if run.args.json:
        return upkeep.read_flat_records(run.folder("input")).withColumnRenamed(
            "id", "load_seq"
        )
    return run.rows("input", schema.STAGED_ROW_SCHEMA)


@command("load", "input", "json", "source", *LOAD_OPTIONS)
def _load(run: CommandContext) -> dict:
    """Validate flat records and upsert them."""
    return asdict(
        loads.load_staged(
            _read_staged_rows(run), run.table(), run.quarantine(), run.args.source
        )
    )


def _get_database_table(run: CommandContext) -> DatabaseTable:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    return DatabaseTable(run.spark, run.args.url, run.args.table_name, credentials)


@command(
    "load-database",
    "input",
    "json",
    "source",
    "url",
    "table-name",
    "quarantine",
    "strict",
)
def _load_database(run: CommandContext) -> None:
    """Validate flat records and upsert them into a relational table."""
    loads.load_into_database(
        _read_staged_rows(run),
        _get_database_table(run),
        run.quarantine(),
        feed=run.args.source,
    )


@command("dump-database", "url", "table-name", "output")
def _dump_database(run: CommandContext) -> None:
    """Export a relational observation table to Parquet, which can seed a new table via --initial."""
    run.folder("output").write(_get_database_table(run).read())


@command("rebuild", "current", "history", *LOAD_OPTIONS, "default-name")
def _rebuild(run: CommandContext) -> dict:
    """Rebuild a lost table from the archives of both feeds."""
    archives = {feed: run.source(name, feed.columns) for name, feed in FEEDS.items()}
    return asdict(
        loads.rebuild(archives, run.table(), run.quarantine(), run.args.default_name)
    )


@command(
    "run-all",
    "locations",
    "today",
    "current",
    "history",
    *LOAD_OPTIONS,
    "zone",
    "output",
)
def _run_all(run: CommandContext) -> dict:
    """Ingest, backfill, and summarise every report day."""
    daily_summary = full_run.ingest_and_report(
        run.locations(),
        run.today,
        run.source("current", CURRENT.columns),
        run.source("history", HISTORY.columns),
        run.table(),
        run.quarantine(),
        run.folder("output"),
        run.args.zone,
    )
    return {"report_days": daily_summary.count()}


@command(
    "stream-ingest",
    "feed",
    "landing",
    "checkpoint",
    "hourly",
    *LOAD_OPTIONS,
    "default-name",
)
def _stream_ingest(run: CommandContext) -> None:
    """Stream responses from the landing folder and upsert them."""
    feed = FEEDS[run.args.feed]
    start_ingest(
        run.stream(), feed, run.table(), run.quarantine(), run.args.default_name
    ).awaitTermination()


@command("stream-table", "kind", "landing", "checkpoint", "hourly", "output")
def _stream_table(run: CommandContext) -> None:
    """Maintain a live table from the stream of current-conditions responses."""
    LIVE_TABLES[run.args.kind](run.folder("output")).start(
        run.stream()
    ).awaitTermination()


@command("report", *TABLE_OPTIONS, "output", *REPORT_OPTIONS)
def _report(run: CommandContext) -> dict:
    """Write all panels of a daily report."""
    return {
        "status": reports.report_from_table(
            run.existing_table(), run.folder("output"), run.view()
        )
    }


@command("report-database", "url", "table-name", "output", *REPORT_OPTIONS)
def _report_database(run: CommandContext) -> dict:
    """Write all panels of a daily report directly from a relational table."""
    return {
        "status": reports.report_from_database(
            _get_database_table(run), run.folder("output"), run.view()
        )
    }


@command("publish", *TABLE_OPTIONS, "output", "zone", "first-day", "last-day")
def _publish(run: CommandContext) -> None:
    """Publish the hourly grids for a date range, overwriting those days."""
    args = run.args
    observations = reports.rows_around_days(
        run.existing_table(), args.first_day, args.last_day
    )
    reports.publish_day_reports(
        observations, run.folder("output"), args.zone, args.first_day, args.last_day
    )


@command("refresh-hourly", *TABLE_OPTIONS, "output")
def _refresh_hourly(run: CommandContext) -> None:
    """Incrementally update the stored hourly means with the data loaded since the last refresh."""
    table = run.existing_table()
    upkeep.refresh_hourly_means(
        upkeep.hourly_means_table(run.folder("output"), table.storage.period_hours),
        table,
    )


@command("compact", *TABLE_OPTIONS, "output")
def _compact(run: CommandContext) -> dict:
    """Compact the table for faster lookups, and write its constraint violations and control totals."""
    table = run.existing_table()
    output = run.folder("output")
    (output / "control_totals").write(upkeep.compact(table, output / "violations"))
    return {"superseded_folders": table.storage.superseded_folders()}


@command("export", *TABLE_OPTIONS, "output")
def _export(run: CommandContext) -> None:
    """Export the table as JSON lines."""
    upkeep.export_flat_records(run.existing_table().read(), run.folder("output"))


@command("import-text", "input", "output", "quarantine", "strict", "zone")
def _import_text(run: CommandContext) -> None:
    """Parse an untyped export into typed report rows."""
    export_df = run.rows("input", schema.EXPORTED_ROW_SCHEMA)
    upkeep.import_text_export(
        export_df, run.folder("output"), run.quarantine(), run.args.zone
    )


@command("migrate", "input", "export-name", *LOAD_OPTIONS, "output")
def _migrate(run: CommandContext) -> dict:
    """Merge an untyped export into the table, and record the action taken for each line."""
    export_df = run.rows("input", schema.EXPORTED_ROW_SCHEMA)
    output = run.folder("output")
    audit_df = migration.migrate_export(
        export_df, run.table(), run.quarantine(), output, run.args.export_name
    )
    return dict(audit_df.groupBy("action").count().collect())


@command("widen", *TABLE_OPTIONS, "output")
def _enrich(run: CommandContext) -> None:
    """Write the table enriched with additional columns extracted from its audit copies."""
    upkeep.write_enriched_observations(
        run.existing_table().read(), run.folder("output")
    )


@command("query", "name", "input", "output")
def _query(run: CommandContext) -> dict:
    """Run a predefined query on a folder of input tables and write the result."""
    return {
        "rows": run.folder("output")
        .store(get_all_plans()[run.args.name](run.spark, run.args.input))
        .count()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather observations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    handler, _ = COMMANDS[args.command]
    try:
        outcome = handler(CommandContext(args))
    except PartialFailureError as failure:
        print(json.dumps(failure.outcome))
        parser.exit(1, f"skyledger {args.command}: {failure}\n")
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        RejectedInputError,
        ValueError,
    ) as error:
        parser.exit(1, f"skyledger {args.command}: {error}\n")
    if outcome is not None:
        print(json.dumps(outcome))
