"""Column expressions used by the operators; all built-in Spark functions."""

from quarry.functions.arrays import sorted_set
from quarry.functions.coordinates import decimal_or_null, location_part, shortest_decimal
from quarry.functions.dates import month_day_year
from quarry.functions.messages import decode_point, encode_point_line, json_string_content

__all__ = [
    "decimal_or_null",
    "decode_point",
    "encode_point_line",
    "json_string_content",
    "location_part",
    "month_day_year",
    "shortest_decimal",
    "sorted_set",
]
