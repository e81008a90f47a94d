"""Brute-force DuckDB SQL equivalents of the queries in ``plans.places``."""

from __future__ import annotations

from skyledger.plans.climate_sql import IS_KNOWN_LOCATION, TIMED_ROWS
from skyledger.plans.payloads_sql import WHITESPACE_PATTERN
from skyledger.plans.quality_sql import number_runs

_ROWS_WITH_REGION_OR_COUNTRY = f"({TIMED_ROWS}) WHERE {IS_KNOWN_LOCATION} AND (region IS NOT NULL OR country IS NOT NULL)"

LOCATION_VERSIONS = f"""
SELECT location_name, run AS version, region, country, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY location_name ORDER BY run) AS valid_to, count(*) AS readings
FROM ({number_runs(_ROWS_WITH_REGION_OR_COUNTRY, "location_name", "observed_at, id", "region, country")})
GROUP BY location_name, run, region, country"""

# Connected components: given nodes(node) and links(source, target), label each node with the smallest reachable node.
_LABEL_PROPAGATION_CTE = """
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT target, min(changed.label)
    FROM labels changed JOIN links ON source = changed.node JOIN recurring.labels known ON known.node = target
    WHERE changed.label < known.label GROUP BY target
)"""

LOCATION_ALIAS_GROUPS = f"""
WITH RECURSIVE nodes AS (
    SELECT location_name AS node, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(location_name)), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS folded
    FROM observations WHERE {IS_KNOWN_LOCATION} GROUP BY location_name
), points AS (
    SELECT DISTINCT location_name AS node, lat, lon FROM observations WHERE {IS_KNOWN_LOCATION}
), links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target FROM nodes a JOIN nodes b USING (folded)
    UNION
    SELECT a.node, b.node FROM points a JOIN points b USING (lat, lon)
), {_LABEL_PROPAGATION_CTE}
SELECT node AS location_name, first(node) OVER (PARTITION BY label ORDER BY row_count DESC, node) AS canonical_name,
       row_count, count(*) OVER (PARTITION BY label) AS group_names,
       (sum(row_count) OVER (PARTITION BY label))::BIGINT AS group_rows
FROM nodes JOIN labels USING (node)"""

NEAREST_LOCATIONS = f"""
WITH points AS (
    SELECT location_name, radians(lat) AS phi, radians(lon) AS theta
    FROM observations WHERE {IS_KNOWN_LOCATION} AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, id DESC) = 1
), distances AS (
    SELECT a.location_name, b.location_name AS neighbour_name,
           2 * 6371 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2))) AS distance_km
    FROM points a JOIN points b ON b.phi BETWEEN a.phi - 0.02 AND a.phi + 0.02
    WHERE a.location_name != b.location_name
)
SELECT location_name,
       (row_number() OVER (PARTITION BY location_name ORDER BY round(distance_km, 6), neighbour_name))::INT AS position,
       neighbour_name, distance_km
FROM distances WHERE distance_km <= 100 QUALIFY position <= 3"""

_ROWS_WITH_CELLS = f"""
SELECT *, if(lat = 90, 89, floor(lat))::INT AS cell_lat, if(lon = 180, -180, floor(lon))::INT AS cell_lon
FROM ({TIMED_ROWS}) WHERE lat IS NOT NULL AND lon IS NOT NULL"""

MAP_CELLS = f"""
SELECT observed_day, cell_lat, cell_lon, count(*) AS readings, count(DISTINCT location_name) AS locations,
       avg(temp_c) AS temp_mean, max(wind_kph) AS wind_max,
       count(*) FILTER (precip_mm > 0) / nullif(count(precip_mm), 0) AS wet_share
FROM ({_ROWS_WITH_CELLS}) GROUP BY ALL"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_ts, cell_lat, cell_lon) AS node
    FROM (SELECT hour_ts, cell_lat, cell_lon, max(precip_mm) AS peak
          FROM ({_ROWS_WITH_CELLS}) WHERE precip_mm > 0 GROUP BY ALL)
), links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM (SELECT *, unnest(range(27)) AS step FROM nodes) a
    JOIN nodes b ON b.hour_ts = a.hour_ts + to_hours(step // 9 - 1) AND b.cell_lat = a.cell_lat + step // 3 % 3 - 1
        AND (b.cell_lon + 360) % 360 = (a.cell_lon + 360 + step % 3 - 1) % 360
), {_LABEL_PROPAGATION_CTE}
SELECT min(hour_ts) AS started_at, arg_min(n.cell_lat, node) AS cell_lat, arg_min(n.cell_lon, node) AS cell_lon,
       max(hour_ts) + to_hours(1) AS ended_at, count(*) AS spots, count(DISTINCT (n.cell_lat, n.cell_lon)) AS cells,
       max(peak) AS peak_mm
FROM nodes n JOIN labels USING (node) GROUP BY label"""
