"""Integer vectors for the operators that compare embeddings exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid_vectors(vectors: DataFrame, scale: int, *columns: str) -> tuple[DataFrame, int, int]:
    """The given columns and ``vector``, whose components are ``floor(scale * x)``.

    Also returns the vectors' length and their largest absolute component. Vectors that are
    NULL or hold a NULL or non-finite component are left out, and so are those whose length
    is not the most common one (of several, the shortest). Both numbers are 0 if none is left.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(F.col("embedding").isNotNull() & ~odd).select(
        *columns, F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(scale * x)).alias("vector"))
    largest = F.array_max(F.transform(F.col("embedding").cast("array<double>"), lambda x: F.abs(F.floor(scale * x).cast("double"))))
    found = vectors.where(F.col("embedding").isNotNull() & ~odd).groupBy(F.size("embedding").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(largest).alias("largest")).orderBy(F.desc("n"), "width").first()
    if found is None or not found["width"]:
        return good.limit(0), 0, 0
    return good.where(F.size("vector") == found["width"]), found["width"], int(found["largest"])
