"""Isolated workspace for a single plan run, so the input data directory is never modified."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import text_literal
from skyledger.sources.folders import Folder
from skyledger.sources.inputs import get_input_path, read_input
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.scratch import ScratchFolder
from skyledger.sources.versioned import DEFAULT_PERIOD_HOURS

# Fixed default date and time that keep plan results reproducible.
BACKFILL_DAY = date(2026, 4, 8)
REPORT_TIME = datetime(2026, 4, 7, 7, 20, tzinfo=timezone.utc)

# Session config key for plans, equivalent to the --period-hours CLI option.
PERIOD_HOURS_SETTING = "spark.skyledger.periodHours"


class Workspace:
    """Provides a run's inputs and a new scratch directory for its tables, quarantine and checkpoints."""

    def __init__(self, spark: SparkSession, data_dir: str, run_name: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = ScratchFolder(spark, run_name)
        self.quarantine = Quarantine(self.folder / "quarantine")
        self.period_hours = int(
            spark.conf.get(PERIOD_HOURS_SETTING, str(DEFAULT_PERIOD_HOURS))
        )

    def path(self, table_name: str) -> Folder:
        """Return the path of an input table."""
        return get_input_path(self.spark, self.data_dir, table_name)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, table_name)

    def observation_table(
        self, initial_df: DataFrame | None = None
    ) -> ObservationTable:
        """Create a unique namespace and return a handle to an observation table not yet created in it."""
        namespace = f"weather_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {text_literal(self.folder.uri())}"
        )
        return ObservationTable(
            self.folder / "observations",
            f"{namespace}.observations",
            self.period_hours,
            initial_df,
        )

    def copy_of_observations(self) -> ObservationTable:
        """Return a new table seeded with the stored observations."""
        return self.observation_table(self.read("observations"))

    def loaded_rows(self, table: ObservationTable) -> DataFrame:
        """Read the table with provenance columns and ``stored_id``, which is null for rows inserted by a load."""
        last_stored_id = self.read("observations").selectExpr("max(id)").scalar()
        df = table.read(provenance=True).withColumn("last_stored_id", last_stored_id)
        return df.selectExpr(
            "* EXCEPT (last_stored_id)",
            "if(id <= last_stored_id, id, NULL) AS stored_id",
        )
