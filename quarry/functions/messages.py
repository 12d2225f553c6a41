"""Codecs for topic messages whose value is one CSV line encoded as a JSON string.

A message value such as ``"100000004,40.6934,-74.4028\\n"`` (with the quotes)
is a JSON string literal holding a CSV line and its newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.coordinates import DECIMAL, shortest_decimal

# Exactly one JSON string literal, with nothing but JSON white space around it.
_JSON_STRING = r'\A[ \t\r\n]*"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"[ \t\r\n]*\z'
# dr_number,lat,lon: an integer, then two decimal numbers that may be empty.
_POINT_LINE = rf"^([+-]?[0-9]+),({DECIMAL})?,({DECIMAL})?\z"


def json_string_content(value: Column) -> Column:
    """The text inside a UTF-8 JSON string literal held in ``value`` (binary or string).

    Null when the bytes are not valid UTF-8, or the text is not exactly one
    JSON string (objects, numbers, cut-off or unquoted text).
    """
    text = value.cast("string")
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(F.is_valid_utf8(text) & text.rlike(_JSON_STRING), F.get(decoded, 0))


def point_line(value: Column) -> Column:
    """The CSV line of a message, less one trailing newline; null unless it has the point shape."""
    line = F.regexp_replace(json_string_content(value), r"\n\z", "")
    return F.when(line.rlike(_POINT_LINE), line)


def parse_point_line(line: Column) -> Column:
    """``struct<dr_number bigint, lat double, lon double>`` from a checked point line.

    Empty coordinate fields give null; a report number outside the bigint
    range makes the whole point null (the message is rejected).
    """
    fields = F.split(line, ",", -1)
    dr = F.get(fields, 0).try_cast("bigint")
    lat, lon = F.get(fields, 1), F.get(fields, 2)
    point = F.struct(
        dr.alias("dr_number"),
        F.when(lat != "", lat.try_cast("double")).alias("lat"),
        F.when(lon != "", lon.try_cast("double")).alias("lon"),
    )
    return F.when(dr.isNotNull(), point)


def decode_point(value: Column) -> Column:
    """Decode a message value into ``struct<dr_number bigint, lat double, lon double>``.

    The content, less one trailing newline, must have exactly three
    comma-separated fields: an integer and two decimal numbers that may be
    empty (empty gives null).  Anything else (the header line, JSON objects,
    non-numeric fields) decodes to null, which marks the message as rejected.
    For large inputs prefer :func:`point_line` then :func:`parse_point_line`
    in two projections, so the line is computed once per row.
    """
    return parse_point_line(point_line(value))


def encode_point_line(dr_number: Column, lat: Column, lon: Column) -> Column:
    """Encode a point as the JSON string literal of the CSV line ``dr_number,lat,lon\\n``.

    Numbers use the shortest decimal text that reads back to the same double;
    a null is an empty field.
    """
    fields = [F.coalesce(shortest_decimal(c), F.lit("")) for c in (dr_number, lat, lon)]
    line = F.concat(F.concat_ws(",", *fields), F.lit("\n"))
    quoted = F.to_json(F.array(line))
    # to_json of a one-element array is '["..."]'; the element is the JSON string literal.
    return quoted.substr(F.lit(2), F.length(quoted) - 2)
