"""Mix sources to target weights by Pareto order sampling.

A source's target over its size is the number of copies each of its documents should get.
The whole part is certain: every document is copied that often. The rest is an inclusion
probability, and documents are ranked by their random odds divided by their inclusion odds
(Pareto order sampling). The lowest ranks are taken until the source's missing words are
filled, so the sample has a fixed size in words instead of a random one.

Filling needs a running total over a source in rank order. Rows are range-partitioned on
(source, rank), so a source that holds a third of all rows spans many tasks; each piece
sums its own rows and adds the pieces before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.session import scratch_root

#: No document is repeated more often than this.
MOST_COPIES = 3
#: Times that a gap too small for the next document is offered to smaller ones.
FILLS = 4


def word_count(docs: DataFrame) -> DataFrame:
    """The table with ``size``, the number of words between ASCII white space (NULL text: 0)."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", words.cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` holds ``source_key, source, source_size``, a row per source. Sources in
    code-point order, NULL last, take the weights in turn. A target stops at
    ``MOST_COPIES`` times its source's size, and what is over goes to the others by weight
    until none is above. That is one water level: each target is the smaller of its limit
    and its weight times the level. Adds ``target``.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("weight", F.element_at(table, (place % len(weights) + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * MOST_COPIES)
    full_at = everything.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, after = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") < F.col("limit") / F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least(F.col("limit").cast("double"), F.col("weight") * common), F.lit(0.0))).select(
        *sizes.columns, "target")


def _fill(rows: DataFrame) -> DataFrame:
    """Take further documents in rank order while they fit into what their source misses."""
    fits = ~F.col("picked") & (F.col("size") <= F.col("missing"))
    open_rows = rows.where(fits)
    pieces = open_rows.groupBy("source_key", "piece").agg(F.sum("size").alias("words")).select(
        "source_key", "piece", F.coalesce(F.sum("words").over(
            Window.partitionBy("source_key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_key", "piece").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(inside) + F.coalesce("before", F.lit(0))
    taken = rows.join(pieces, ["source_key", "piece"], "left").withColumn("now", fits & (total <= F.col("missing"))).drop("before")
    added = taken.where("now").groupBy("source_key").agg(F.sum("size").alias("added"))
    # The picks are used twice, for the sums and for the rows.
    return taken.join(added, "source_key", "left").select(
        "row", "source_key", "piece", "doc_id", "size", "rank", (F.col("picked") | F.col("now")).alias("picked"),
        (F.col("missing") - F.coalesce("added", F.lit(0))).alias("missing")).checkpoint()


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Choose how often each document enters a mix of sources.

    Needs ``doc_id``, ``source`` and ``text``. Returns the table's columns with ``size``
    (words), ``source_size``, ``target`` (the source's words in the mix), ``copies`` and
    ``taken`` (``copies`` times ``size``); columns of those names are replaced. The draw
    depends only on ids and the seed, so a rerun agrees. A NULL source is a source; rows
    that repeat an id are drawn one by one; an empty table stays empty.
    """
    scratch_root(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("none"))
    plain = word_count(docs.select(*[F.col(f"`{c}`") for c in names]))
    chances = draw(plain.select(F.xxhash64("doc_id", "source", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                "source", key.alias("source_key"), "size"), weights, seed)
    # Equal rows have equal ranks, so some of them may get one copy more than the others.
    drawn = chances.groupBy("row").agg(
        F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.min("copies").alias("least"),
        (F.sum("copies") - F.min("copies") * F.count(F.lit(1))).alias("more"))
    # Joined and numbered by the same key, so that texts are shuffled once.
    numbered = plain.withColumn("row", F.xxhash64("doc_id", "source", "text")).join(drawn, "row").withColumn(
        "nth", F.row_number().over(Window.partitionBy("row").orderBy("size")))
    mixed = numbered.withColumn("copies", F.col("least") + (F.col("nth") <= F.col("more")).cast("long"))
    return mixed.select(*[F.col(f"`{c}`") for c in names], "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def draw(sizes: DataFrame, weights: Sequence[int], seed: int) -> DataFrame:
    """Copies of each ``row, doc_id, source, source_key, size`` row; adds ``source_size, target, copies``."""
    sized = sizes.checkpoint()
    sources = source_targets(sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size")), weights).checkpoint()
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(share + 1e-9)
    odds = lambda p: p / (1 - p)
    chance = F.greatest(share - whole, F.lit(1e-12))
    random = (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = sources.select("source_key", "source_size", "target", whole.cast("long").alias("whole"), chance.alias("chance"))
    rows = (sized.drop("source").join(plan, "source_key")
            .withColumn("rank", odds(random) / odds(F.col("chance")))
            .withColumn("missing", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
            .repartitionByRange(parts, "source_key", "rank", "doc_id")
            .select("row", "source_key", F.spark_partition_id().alias("piece"), "doc_id", "size", "rank",
                    F.lit(False).alias("picked"), "missing")).checkpoint()
    for _ in range(FILLS):
        rows = _fill(rows)
    # What is left is under the smallest open document: take that one where it overshoots by less.
    last = rows.where("not picked and size > missing and size < 2 * missing").groupBy("source_key").agg(
        F.min(F.struct("size", "rank", "row")).alias("last"))
    rows = rows.join(last, "source_key", "left").withColumn(
        "picked", F.col("picked") | F.coalesce((F.col("last.row") == F.col("row")) & (F.col("size") > F.col("missing")), F.lit(False)))
    return rows.join(plan, "source_key").select("row", "doc_id", "size", "source_size", "target",
                                                (F.col("whole") + F.col("picked").cast("long")).alias("copies"))


def document_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a weighted mix takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
