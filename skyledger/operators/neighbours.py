"""Exact k-nearest-neighbour search on the globe, with cost proportional to the point count regardless of clustering.

A fixed-radius search would compare all pairs within a city. Instead:

1. Names with the same coordinates are grouped into a site. Only its first k + 1 names can be neighbours.
2. Sites are sorted along a Z-order curve. Adjacent sites on the curve give an upper bound on each site's
   search radius: small in dense areas, up to the maximum radius in sparse ones.
3. Each site is joined to the few 3D grid cells that its radius overlaps, at a resolution suited to that radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.geo import cartesian_km, distance_km, z_order_key
from skyledger.functions.sql import aliased_columns, over
from skyledger.operators.ordering import number_rows, top_n_per_group
from skyledger.operators.skew import skew_safe_join

# Distances equal to this many decimal places are ties, which are broken by name.
TIE_DECIMALS = 6

_SITE_KEY = ["lat", "lon"]
_SITES_PER_WINDOW = 4096
_TOLERANCE_KM = 3 * 10**-TIE_DECIMALS
_DISTANCE_ORDER = f"round(distance_km, {TIE_DECIMALS}), neighbour_name"


def find_nearest_neighbours(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Find the ``k`` nearest other names within ``max_km`` of each ``(location_name, lat, lon)``, ranked by ``position``."""
    # Normalize longitude at the poles and the date line, where several values denote the same point.
    normalized = points.selectExpr(
        "location_name",
        "lat",
        "CASE WHEN abs(lat) = 90 THEN 0 WHEN lon = 180 THEN -180 ELSE lon END AS lon",
    )
    # Keep k + 1 names per site, since each name is later excluded from its own neighbours.
    top_names = top_n_per_group(normalized, _SITE_KEY, "location_name", k + 1, "place")
    sites = top_names.groupBy(*_SITE_KEY).agg(
        *aliased_columns(
            names="collect_list(location_name)", curve=z_order_key("lat", "lon")
        )
    )
    ordered_sites = number_rows(sites, ["curve", *_SITE_KEY], "step")

    nearby_sites = _find_sites_within_radius(
        _with_search_radius(ordered_sites, k, max_km), ordered_sites
    )
    candidates = nearby_sites.selectExpr(
        *_SITE_KEY, "distance_km", "explode(names) AS neighbour_name"
    )
    top_candidates = (
        top_n_per_group(candidates, _SITE_KEY, _DISTANCE_ORDER, k + 1, "place")
        .groupBy(*_SITE_KEY)
        .agg(
            *aliased_columns(
                shortlist="sort_array(collect_list(struct(place, neighbour_name, distance_km)))"
            )
        )
    )
    neighbours_expr = f"slice(filter(shortlist, other -> other.neighbour_name != location_name), 1, {k})"
    neighbours = skew_safe_join(normalized, top_candidates, _SITE_KEY).selectExpr(
        "location_name", f"posexplode({neighbours_expr}) AS (index, other)"
    )
    return neighbours.selectExpr(
        "location_name",
        "index + 1 AS position",
        "other.neighbour_name",
        "other.distance_km",
    )


def _with_search_radius(sites: DataFrame, k: int, max_km: float) -> DataFrame:
    """Compute each site's ``radius``, covering ``k`` other sites and all ties up to ``max_km``, and its grid ``level``."""
    adjacent_window = over(
        [f"step DIV {_SITES_PER_WINDOW}"],
        "step",
        f"ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING",
    )
    distances = f"sort_array(transform(beside, site -> {distance_km('lat', 'lon', 'site.lat', 'site.lon')}))"
    return sites.select(
        *_SITE_KEY,
        *aliased_columns(beside=f"collect_list(struct(lat, lon)) {adjacent_window}"),
    ).select(
        *_SITE_KEY,
        *aliased_columns(
            radius=f"least(get({distances}, {k}) + {_TOLERANCE_KM}, {max_km})",
            level=f"ceil(log(4, radius + {_TOLERANCE_KM}))",
        ),
    )


def _find_sites_within_radius(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each query to the ``names`` and ``distance_km`` of every site in its radius. Grid cells are 4 ** level km wide."""
    axes = cartesian_km("lat", "lon")

    def to_cell_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / pow(4, level))"

    # Safe to collect: there are fewer than twenty levels between millimetres and the size of the Earth.
    levels = queries.selectExpr("array_join(collect_set(level), ', ')").collect()[0][0]
    indexed_sites = sites.selectExpr(
        "*", f"explode(CAST(array({levels}) AS array<bigint>)) AS level"
    ).select(
        "level",
        "names",
        *aliased_columns(
            other_lat="lat",
            other_lon="lon",
            **{axis: to_cell_index(coord) for axis, coord in axes.items()},
        ),
    )
    # Chord length never exceeds great-circle distance, so the radius also bounds each Cartesian axis.
    padded_radius = f"(radius + {_TOLERANCE_KM})"
    for axis, coord in axes.items():
        overlapping_cells = f"explode(sequence({to_cell_index(f'{coord} - {padded_radius}')}, {to_cell_index(f'{coord} + {padded_radius}')}))"
        queries = queries.select("*", *aliased_columns(**{axis: overlapping_cells}))
    # Force a sort-merge join: Spark estimates both sides at their pre-explode size and might broadcast one.
    pairs = queries.join(indexed_sites.hint("merge"), ["level", *axes])
    return pairs.select(
        "*",
        *aliased_columns(
            distance_km=distance_km("lat", "lon", "other_lat", "other_lon")
        ),
    ).filter("distance_km <= radius")
