"""Parsing of external text: timestamps, positional counters, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

# ISO local date-time with an optional fraction, of which six digits count; the
# appended 'Z' makes the instant UTC whatever the session time zone is.
_ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# The usual form. A cast reads it as the format does, many times faster; years before 1000 are left to the format.
_PLAIN_ISO = r"^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def utc_timestamp(text: Column | str, allow_zone_suffix: bool = False) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text as a UTC instant.

    Unreadable text (including ``0000-00-00T00:00:00``) gives NULL. With
    ``allow_zone_suffix`` a trailing ``Z`` is accepted too.
    """
    col = F.col(text) if isinstance(text, str) else text
    if allow_zone_suffix:
        col = F.regexp_replace(col, "Z$", "")
    micros = F.regexp_replace(col, r"(\.\d{6})\d+$", "$1")
    return F.when(col.rlike(_PLAIN_ISO), F.concat(col, F.lit("Z")).try_cast("timestamp")).otherwise(
        F.try_to_timestamp(F.concat(micros, F.lit("Z")), F.lit(_ISO_UTC)))


def counter_tokens(text: Column | str) -> Column:
    """Space-separated counters as an array; tokens with a type suffix such as ``96d`` are made unreadable.

    A cast would accept those. One search of the whole text finds them all, and
    is left out where none of the letters occurs.
    """
    col = F.col(text) if isinstance(text, str) else text
    lettered = col.contains("d") | col.contains("D") | col.contains("f") | col.contains("F")
    return F.split(F.when(lettered, F.regexp_replace(col, r"([\d.])[dDfF](?=[\t\n\x0B\f\r]*( |$))", "$1?")).otherwise(col), " ")


def cast_type(dtype):
    """The type that the text of a ``dtype`` counter is read as, before ``whole_number``."""
    return DoubleType() if isinstance(dtype, IntegerType) else dtype


def whole_number(number: Column) -> Column:
    """A DOUBLE as INT; a fractional or out-of-range value gives NULL."""
    whole = (number == F.floor(number)) & (F.abs(number) <= F.lit(2147483647.0))
    return F.when(whole, F.floor(number).cast("int"))


def to_number(text: Column, dtype) -> Column:
    """Cast counter text; integer counters accept whole decimals like ``96.0``.

    Integer text goes through DOUBLE so that vendors writing ``96.0`` are
    read as 96; a fractional or out-of-range value gives NULL. So does a number
    with a type suffix such as ``96d``, which a plain cast would accept.
    """
    text = F.when(~text.rlike(r"[\d.][dDfF]\s*$"), text)
    number = text.try_cast(cast_type(dtype))
    return whole_number(number) if isinstance(dtype, IntegerType) else number


def cell_from_ldn(ldn: Column | str) -> Column:
    """The text after ``CellID=`` in a managed-object name, case and spaces kept.

    NULL only for a NULL name; a name without the prefix gives an empty id,
    which the quality rules reject as malformed.
    """
    col = F.col(ldn) if isinstance(ldn, str) else ldn
    pos = F.instr(col, "CellID=")
    return F.when(pos > 0, F.substr(col, pos + 7)).when(col.isNotNull(), F.lit(""))


def derived_enb_id(cell_id: Column | str, sectors_per_site: int = 3,
                   width: int = 5) -> Column:
    """Base-station id from the cell number: ``ENB`` + lpad(n div 3, 5, '0').

    ``n`` is the first run of digits of the id; ``lpad`` cuts longer values
    to their first ``width`` characters.
    """
    col = F.col(cell_id) if isinstance(cell_id, str) else cell_id
    digits = F.regexp_extract(col, r"(\d+)", 1)
    number = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    site = F.floor(number / F.lit(sectors_per_site)).cast("string")
    return F.when(site.isNotNull(),
                  F.concat(F.lit("ENB"), F.lpad(site, width, "0")))
