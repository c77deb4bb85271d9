"""Mergeable sketches for distinct counts and quantiles over grouped data.

Sketches are combined map-side like any partial aggregate, so a hot group costs one small
sketch per task instead of shipping its rows through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_sketch(c: Column, lg_nom_entries: int = 14) -> Column:
    """Theta sketch of the non-NULL values of ``c``.

    Exact until it holds 2**lg_nom_entries values, then a relative standard error of about
    2**(-lg_nom_entries/2). Values are prefixed before hashing because the sketch ignores
    empty strings, which are distinct values here.
    """
    return F.theta_sketch_agg(F.concat(F.lit("v"), c.cast("string")), lg_nom_entries)


def distinct_estimate(sketch: Column) -> Column:
    """The distinct-count estimate of a theta sketch, 0 for a group with no value."""
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def approx_quantiles(c: Column, probabilities: Sequence[float], accuracy: int = 10000) -> Column:
    """Input values whose ranks are within n/accuracy of the exact ranks ceil(p*n)."""
    return F.percentile_approx(c, list(probabilities), accuracy)
