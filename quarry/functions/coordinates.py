"""Coordinates from location text such as ``(40.391, -74.7994)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def decimal_or_null(text: Column) -> Column:
    """``text`` read as a plain decimal number, surrounding white space ignored; else null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(f"^{DECIMAL}$"), trimmed.try_cast("double"))


def location_part(location: Column | str, index: int) -> Column:
    """Element ``index`` (0 = latitude, 1 = longitude) of a ``(lat, lon)`` text as a double.

    The text is split at commas, every ``(`` and ``)`` is removed and the part
    is read as a decimal number.  A missing part or text that is not a number
    (``unknown``) gives null.
    """
    c = F.col(location) if isinstance(location, str) else location
    part = F.get(F.split(c, ","), index)
    return decimal_or_null(F.replace(F.replace(part, F.lit("("), F.lit("")), F.lit(")"), F.lit("")))


_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def shortest_decimal(x: Column) -> Column:
    """A number as the shortest decimal text that reads back to it, in plain notation.

    Spark writes a double with Java's ``Double.toString`` digits, which read
    back to the same double (``40.391``, ``-74.5``, ``0.0``) and are the
    shortest such digits (Java 19 on; older runtimes can add digits to rare
    values).  Below 1e-3 and from 1e7 that text is scientific
    (``1.2345E-5``); those digits are rewritten exactly in plain notation
    by moving the decimal point, keeping one digit after it.  Integers keep
    their plain form; null stays null.
    """
    text = x.cast("string")
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(text, _SCIENTIFIC, 2), F.regexp_extract(text, _SCIENTIFIC, 3)), "0+$", ""
    )
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).try_cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    mixed = F.concat(sign, digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n))
    plain = F.when(exp < 0, small).when(n <= exp + 1, whole).otherwise(mixed)
    return F.when(text.rlike(_SCIENTIFIC), plain).otherwise(text)
