"""Geospatial SQL expressions. Input coordinates are in degrees."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def cell_lat(lat: str) -> str:
    """Return the southern edge of the one-degree grid cell. The North Pole is assigned to cell 89."""
    return f"int(least(floor({lat}), 89))"


def cell_lon(lon: str) -> str:
    """Return the western edge of the one-degree grid cell. Longitude 180 wraps to -180."""
    return f"int(pmod(floor({lon}) + 180, 360) - 180)"


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    haversine = f"""pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"""
    return f"(2 * {EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine})))))"


def cartesian_km(lat: str, lon: str) -> dict[str, str]:
    """Convert to Earth-centred Cartesian coordinates, which avoid edge cases at the poles and the antimeridian."""
    return {
        "x": f"({EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon})))",
        "y": f"({EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon})))",
        "z": f"({EARTH_RADIUS_KM} * sin(radians({lat})))",
    }


def z_order_key(lat: str, lon: str) -> str:
    """Compute the Z-order (Morton) key, which keeps most nearby points close in sort order."""

    def spread_bits(fraction: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return f"bigint(conv(bin(bigint({fraction} * {2**31 - 1})), 4, 10))"

    return f"({spread_bits(f'({lat} + 90) / 180')} * 2 + {spread_bits(f'({lon} + 180) / 360')})"
