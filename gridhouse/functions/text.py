"""Text normalisation used to compare names, months and regions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def nfc(c: Column) -> Column:
    """Unicode NFC composition (Arrow-batched; Spark has no built-in normaliser)."""
    return _nfc(c)


def squeeze_spaces(c: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def name_key(c: Column) -> Column:
    """Comparison key for names: NFC, trimmed, inner white space collapsed, lower-cased."""
    return F.lower(squeeze_spaces(nfc(c)))


# Month codes of the demand forecasts, in calendar order (Spanish abbreviations).
MONTHS = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]
# Accepted spelling of September besides SEP.
MONTH_ALIASES = {"SET": "SEP"}


def month_key(c: Column) -> Column:
    """A raw ``tag_mes`` as months are compared: trimmed, upper-cased, SET read as SEP."""
    m = F.upper(F.trim(c))
    for alias, code in MONTH_ALIASES.items():
        m = F.when(m == alias, F.lit(code)).otherwise(m)
    return m


def month_code(c: Column) -> Column:
    """The month of a raw ``tag_mes``; NULL when it is not one of the twelve codes."""
    m = month_key(c)
    return F.when(m.isin(MONTHS), m)


# Roman numerals of the sixteen region numbers, 1 to 16.
ROMAN_REGIONS = ["I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X", "XI", "XII",
                 "XIII", "XIV", "XV", "XVI"]
# The metropolitan region is also written RM; it is region XIII.
ROMAN_ALIASES = {"RM": "XIII"}


def region_numeral(c: Column) -> Column:
    """A raw region numeral trimmed and upper-cased, with RM read as XIII."""
    r = F.upper(F.trim(c))
    for alias, numeral in ROMAN_ALIASES.items():
        r = F.when(r == alias, F.lit(numeral)).otherwise(r)
    return r


def roman_of(number: Column) -> Column:
    """The Roman numeral of a region number 1..16, NULL outside that range."""
    return F.element_at(F.array(*[F.lit(r) for r in ROMAN_REGIONS]),
                        F.when((number >= 1) & (number <= 16), number))
