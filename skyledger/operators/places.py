"""Location history, alias resolution, nearest neighbours and spatial weather aggregations."""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from skyledger.functions.geo import cell_lat, cell_lon
from skyledger.functions.sql import aliased_columns, struct
from skyledger.functions.times import epoch_hour, from_epoch_hour, utc_day
from skyledger.operators.components import EDGES_PER_TASK, connected_components
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.points import (
    CHRONOLOGICAL_ORDER,
    IS_KNOWN_LOCATION,
    HAS_COORDINATES,
)
from skyledger.operators.runs import TIME_BLOCK_BITS, Runs
from skyledger.operators.skew import skew_safe_join
from skyledger.runtime import register_pickle_by_value
from skyledger.sources.scratch import materialize

NEIGHBOUR_COUNT = 3
MAX_NEIGHBOUR_KM = 100

_CELL = {"cell_lat": cell_lat("lat"), "cell_lon": cell_lon("lon")}

register_pickle_by_value(__name__)


def build_location_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's region and country. Reverting to old values starts a new version."""
    eligible = observations.where(
        f"observed_at IS NOT NULL AND {IS_KNOWN_LOCATION} AND coalesce(region, country) IS NOT NULL"
    )
    version_runs = Runs(
        ["location_name"],
        "unix_micros(observed_at)",
        ["region", "country"],
        TIME_BLOCK_BITS,
        "id",
    )
    return version_runs.collapse(eligible).selectExpr(
        "location_name",
        "run AS version",
        "region",
        "country",
        "timestamp_micros(run_first) AS valid_from",
        "timestamp_micros(next_first) AS valid_to",
        "run_rows AS readings",
    )


def find_nearest_locations(
    observations: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    max_km: float = MAX_NEIGHBOUR_KM,
) -> DataFrame:
    """Find each location's nearest neighbours, using the latest non-null coordinates of every location."""
    latest_points = (
        observations.where(HAS_COORDINATES)
        .groupBy("location_name")
        .agg(
            *aliased_columns(
                point=f"max_by(struct(lat, lon), {struct(CHRONOLOGICAL_ORDER)})"
            )
        )
    )
    known_locations = materialize(
        latest_points.where(IS_KNOWN_LOCATION).select("location_name", "point.*"),
        "points",
    )
    return find_nearest_neighbours(known_locations, count, max_km)


def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split())
    )


def find_alias_groups(
    observations: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group names linked transitively by spelling or shared coordinates. The most frequent name is canonical.

    Spelling is compared after Unicode normalisation, lower-casing and collapsing whitespace. To avoid
    pairwise comparison, each name is linked to one graph node per shared spelling or coordinate pair.
    """
    coordinate_counts = observations.groupBy("location_name", "lat", "lon").agg(
        *aliased_columns(row_count="count(*)")
    )
    coordinate_counts = materialize(
        coordinate_counts.where(IS_KNOWN_LOCATION), "sightings"
    )
    name_counts = coordinate_counts.groupBy("location_name").agg(
        *aliased_columns(row_count="sum(row_count)")
    )

    # Spark has no built-in Unicode normalisation. The UDF processes each distinct name once.
    normalised = name_counts.withColumn(
        "folded", pandas_udf(_normalise_names, "string")("location_name")
    )
    match_keys = normalised.selectExpr(
        "location_name", "concat('spelling:', folded) AS trait"
    ).unionByName(
        coordinate_counts.where(HAS_COORDINATES).selectExpr(
            "location_name", "concat('point:', lat, ',', lon) AS trait"
        )
    )
    shared_keys = match_keys.groupBy("trait").count().where("count > 1")
    edges = skew_safe_join(match_keys, shared_keys, ["trait"], "left_semi").selectExpr(
        "trait AS source", "concat('name:', location_name) AS target"
    )

    nodes = name_counts.selectExpr("*", "concat('name:', location_name) AS node")
    labelled = nodes.join(
        connected_components(edges, edges_per_task), "node", "left"
    ).selectExpr("location_name", "row_count", "coalesce(component, node) AS component")
    groups = labelled.groupBy("component").agg(
        *aliased_columns(
            canonical_name="min(struct(-row_count, location_name)).location_name",
            group_names="count(*)",
            group_rows="sum(row_count)",
        )
    )
    return skew_safe_join(labelled, groups, ["component"]).select(
        "location_name", "canonical_name", "row_count", "group_names", "group_rows"
    )


def aggregate_daily_cells(observations: DataFrame) -> DataFrame:
    """Aggregate weather by UTC day and one-degree grid cell, weighting all rows equally."""
    geolocated = observations.where(f"observed_at IS NOT NULL AND {HAS_COORDINATES}")
    return geolocated.groupBy(
        *aliased_columns(observed_day=utc_day("observed_at"), **_CELL)
    ).agg(
        *aliased_columns(
            readings="count(*)",
            locations="count(DISTINCT location_name)",
            temp_mean="avg(temp_c)",
            wind_max="max(wind_kph)",
            wet_share="avg(int(precip_mm > 0))",
        )
    )


def detect_rain_systems(
    observations: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster cell-hours with precipitation into rain systems by adjacency in space and time.

    A system is identified by its first cell-hour. Adjacency wraps around the date line.
    """

    def node_id_expr(hour: str, lat: str, lon: str) -> str:
        # Pad the grid by one row beyond each pole so that a latitude offset can't overflow into another hour.
        return f"(({hour}) * 182 + ({lat}) + 91) * 360 + pmod(({lon}) + 180, 360)"

    rain_readings = observations.where(
        f"observed_at IS NOT NULL AND {HAS_COORDINATES} AND precip_mm > 0"
    )
    peaks = rain_readings.groupBy(
        *aliased_columns(hour=epoch_hour("observed_at"), **_CELL)
    ).agg(*aliased_columns(peak_mm="max(precip_mm)"))
    cell_hours = materialize(
        peaks.select(
            "*", *aliased_columns(node=node_id_expr("hour", "cell_lat", "cell_lon"))
        ),
        "spots",
    )

    # Adjacency is symmetric, so only 13 of the 26 neighbour offsets are needed.
    offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    neighbour_ids = ", ".join(
        node_id_expr(f"hour + {dt}", f"cell_lat + {dy}", f"cell_lon + {dx}")
        for dt, dy, dx in offsets
    )
    edges = cell_hours.selectExpr(
        "node AS source", f"explode(array({neighbour_ids})) AS target"
    ).join(cell_hours.selectExpr("node AS target"), "target", "left_semi")

    labelled = cell_hours.join(
        connected_components(edges, edges_per_task), "node", "left"
    )
    systems = labelled.groupBy(
        *aliased_columns(system="coalesce(component, node)")
    ).agg(
        *aliased_columns(
            started_at=from_epoch_hour("min(hour)"),
            cell_lat="min_by(cell_lat, node)",
            cell_lon="min_by(cell_lon, node)",
            ended_at=from_epoch_hour("max(hour) + 1"),
            spots="count(*)",
            cells="count(DISTINCT cell_lat, cell_lon)",
            peak_mm="max(peak_mm)",
        )
    )
    return systems.drop("system")
