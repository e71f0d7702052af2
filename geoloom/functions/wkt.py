"""Parse and serialize well-known text (WKT) using Spark's built-in string and JSON functions."""

from __future__ import annotations

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import (
    KIND_NAMES,
    MULTIPOINT,
    PARTS_TYPE,
    from_parts,
    is_polygonal,
    kind_name,
    members,
)


def _list_pattern(item: str, min_items: int = 1) -> str:
    # Possessive quantifiers keep Java's regex engine from recursing once per vertex.
    return rf"\({item}(?:,{item}){{{min_items - 1},}}+\)"


_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:E[-+]?+\d++)?+"
_VERTEX = f"{_NUMBER} {_NUMBER}"
_LINE = _list_pattern(_VERTEX, 2)
_POLYGON = _list_pattern(_list_pattern(_VERTEX, 4))
_BODY_PATTERNS = {
    "POINT": rf"\({_VERTEX}\)",
    "LINESTRING": _LINE,
    "POLYGON": _POLYGON,
    "MULTIPOINT": _list_pattern(rf"(?:{_VERTEX}|\({_VERTEX}\))"),
    "MULTILINESTRING": _list_pattern(_LINE),
    "MULTIPOLYGON": _list_pattern(_POLYGON),
}
_VALID_WKT_PATTERN = "|".join(
    rf"\A{name}(?: EMPTY|{body})\z" for name, body in _BODY_PATTERNS.items()
)


@formula
def from_wkt(text: str) -> str:
    """Parse WKT into a geometry, returning null for malformed input.

    Valid input is a complete 2-D point, linestring, polygon or multi-geometry, possibly EMPTY. Linestrings need at
    least two vertices, and rings must be closed with at least four. Case and extra whitespace are ignored.
    """
    parsed = let("_parts", wkt_parts.sql("_tidy"), wkt_geometry.sql("_tidy", "_parts"))
    return let("_tidy", tidy_wkt.sql(text), parsed)


@formula
def tidy_wkt(text: str) -> str:
    """Normalize WKT to uppercase, with single spaces only between words or numbers (step 1 of `from_wkt`)."""
    return rf"regexp_replace(trim(regexp_replace(upper({text}), r'\s+', ' ')), ' ?([(),]) ?', '$1')"


@formula
def wkt_parts(tidy: str) -> str:
    """Validate normalized WKT, nest it to multipolygon depth and parse it as JSON (step 2 of `from_wkt`)."""
    body = f"substr({tidy}, instr({tidy}, '('))"
    nested = f"""CASE substring_index({tidy}, '(', 1)
        WHEN 'MULTIPOLYGON' THEN {body}
        WHEN 'MULTILINESTRING' THEN concat('(', replace({body}, '),(', ')),(('), ')')
        WHEN 'MULTIPOINT' THEN concat('(((', replace(translate({body}, '()', ''), ',', ')),(('), ')))')
        WHEN 'POLYGON' THEN concat('(', {body}, ')')
        ELSE concat('((', {body}, '))') END"""
    # Quote the numbers because JSON does not allow '+1', '.5' or '1.'.
    json = f"""translate(regexp_replace({nested}, '([^(), ]++) ([^(), ]++)', '{{"x":"$1","y":"$2"}}'), '()', '[]')"""
    start_coords, end_coords = (
        f"CAST(split(array_join(regexp_extract_all({tidy}, r'{pattern}'), ' '), ' ') AS array<double>)"
        for pattern in (r"\(([^(),]++)", r",([^(),]++)\)")
    )
    return f"""CASE WHEN NOT {tidy} RLIKE r'{_VALID_WKT_PATTERN}' THEN NULL
        WHEN endswith({tidy}, 'EMPTY') THEN CAST(array() AS {PARTS_TYPE})
        WHEN contains({tidy}, 'POLYGON') AND {start_coords} != {end_coords} THEN NULL
        ELSE CAST(from_json({json}, '{PARTS_TYPE.replace("double", "string")}') AS {PARTS_TYPE}) END"""


@formula
def wkt_geometry(tidy: str, parts: str) -> str:
    """Add the geometry kind and bounds, or return null if a coordinate overflows a double (step 3 of `from_wkt`)."""
    kind = f"find_in_set(regexp_extract({tidy}, '^[A-Z]+', 0), '{','.join(KIND_NAMES).upper()}')"
    coords = f"concat(flatten(flatten({parts})).x, flatten(flatten({parts})).y)"
    return f"IF(arrays_overlap({coords}, array(double('inf'), double('-inf'))), NULL, {from_parts.sql(kind, parts)})"


@formula
def to_wkt(g: str) -> str:
    """Serialize a geometry to WKT that round-trips its kind, vertex order and exact coordinate values."""

    def format_list(items: str, var_name: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {var_name} -> {item_expr}), ', '), ')')"

    def format_ring(vertices: str) -> str:
        return format_list(
            vertices, "_vertex", "concat(string(_vertex.x), ' ', string(_vertex.y))"
        )

    def format_member(rings: str) -> str:
        return f"""CASE WHEN size({rings}) = 0 THEN 'EMPTY'
            WHEN {is_polygonal.sql(g)} THEN {format_list(rings, "_ring", format_ring("_ring"))} ELSE {format_ring(f"{rings}[0]")} END"""

    body = f"""CASE WHEN size(_members) = 0 THEN 'EMPTY'
        WHEN {g}.kind >= {MULTIPOINT} THEN {format_list("_members", "_member", format_member("_member"))}
        ELSE {format_member("_members[0]")} END"""
    return f"concat(upper({kind_name.sql(g)}), ' ', {let('_members', members.sql(g), body)})"
