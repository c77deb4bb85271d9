"""Parsers that turn attribute text into typed values, as JVM column expressions.

Values are typed by hand into the registry, so every parser trims first and returns NULL
for anything outside the accepted forms instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, _SPACES, "")


def blank_to_null(c: Column) -> Column:
    """The trimmed text, NULL when NULL or empty."""
    t = strip(c)
    return F.when(t != "", t)


def parse_decimal(c: Column, unit: str | None = None) -> Column:
    """A number written with digits and at most one decimal separator (comma or dot).

    An optional leading '-' is allowed; with ``unit``, one trailing unit (any case) is
    dropped first. Anything else, NULL or empty gives NULL.
    """
    t = strip(c)
    if unit:
        t = strip(F.regexp_replace(t, f"(?i){unit}$", ""))
    ok = t.rlike(r"^-?[0-9]+([.,][0-9]+)?$")
    return F.when(ok, F.regexp_replace(t, ",", ".").cast("double"))


def parse_int(c: Column) -> Column:
    """A whole number (optional '-') that fits 64 bits, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


# Accepted date forms: (shape of the text, Spark datetime pattern).
DATE_FORMS = [
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
]


def parse_date(c: Column) -> Column:
    """A calendar date in one of :data:`DATE_FORMS`; impossible dates and other forms give NULL."""
    t = strip(c)
    out = F.lit(None).cast("date")
    for shape, pattern in reversed(DATE_FORMS):
        out = F.when(t.rlike(shape), F.try_to_date(t, pattern)).otherwise(out)
    return out


def parse_utm_zone(c: Column) -> Column:
    """A UTM zone such as '19H', also written 'H19', '19 h' or '19-H'; NULL otherwise."""
    t = F.upper(F.regexp_replace(strip(c), r"[\s-]", ""))
    digits_first = F.regexp_extract(t, r"^([0-9]{1,2})([C-X])$", 0)
    letter_first = F.concat(F.regexp_extract(t, r"^([C-X])([0-9]{1,2})$", 2),
                            F.regexp_extract(t, r"^([C-X])([0-9]{1,2})$", 1))
    return (F.when(digits_first != "", digits_first)
            .when(t.rlike(r"^[C-X][0-9]{1,2}$"), letter_first))


def parse_connection_point(c: Column) -> tuple[Column, Column]:
    """(substation name, voltage in kV) of a connection point written 'S/E <name> <kV> kV'."""
    t = strip(c)
    shape = r"^(?i)S/E\s+(.+?)\s+([0-9]+(?:[.,][0-9]+)?)\s*kV$"
    name = F.regexp_extract(t, shape, 1)
    kv = F.regexp_extract(t, shape, 2)
    return (F.when(name != "", name),
            F.when(kv != "", F.regexp_replace(kv, ",", ".").cast("double")))


def parse_yes_no(c: Column) -> Column:
    """True for 'si'/'sí', false for 'no' (any case); NULL otherwise."""
    t = F.lower(strip(c))
    return F.when(t.isin("si", "sí"), F.lit(True)).when(t == "no", F.lit(False))
