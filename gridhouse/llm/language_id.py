"""Tell a text's language by fusing independent evidence with Bayes' rule.

Four kinds of evidence meet in one posterior:

- the text: a naive Bayes likelihood over byte trigrams;
- the language that the markup or the feed declares;
- the suffix of the address (``de``, ``fr``);
- a prior from the host. A host's language counts are smoothed towards its site's, and the
  site's towards the whole table's, so a host with few texts leans on its surroundings.

Besides the languages there is "other": foreign languages, random letters and the like. Its
trigrams are all equally probable, so it wins where the model has seldom seen a text's
trigrams. A text in "other" is not accepted.

How far a declaration or a suffix can be trusted is not assumed but counted: grouped
aggregation compares each value with the languages that the texts alone suggest. A text's
likelihood counts at most as much as ``MOST_TRIGRAMS`` trigrams would, because neighbouring
trigrams are not independent and a long text would drown everything else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.text import slices, text_bytes
from gridhouse.session import new_scratch_dir

LANGUAGES = ("de", "en", "es", "fr")
#: Labelled texts that the trigram model is fitted on.
SAMPLE_TEXTS = 2_000
BUCKETS = 1 << 15
#: Share of trigrams that may be anything in a text of a known language, such as names.
ANYTHING = 0.1
#: Prior probability of a text in none of the languages; low, so that short texts full of
#: addresses and numbers stay.
OTHER = 1e-6
MOST_TRIGRAMS = 200
#: Weight of the level above in a smoothed count.
SMOOTHING = 10.0


def _trigrams(text: bytes) -> np.ndarray:
    """Hash buckets of the text's byte trigrams, runs of white space as one blank."""
    data = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    return ((data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:]) * np.uint32(2_654_435_761) >> np.uint32(17)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            bucket, n = np.unique(_trigrams(text), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "bucket": bucket.astype(np.int32), "n": n.astype(np.int64)},
                                             schema=pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())]))


def fit_trigrams(labelled: DataFrame, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log probability of each bucket by language, from ``text, lang`` rows.

    The fit uses the whole of the ``SAMPLE_TEXTS`` different texts with the smallest hashes.
    """
    usable = labelled.where(F.col("lang").isin(list(languages)) & (F.length("text") > 0))
    hashed = usable.select("text", "lang", F.xxhash64("text").alias("h"))
    counts = np.full((len(languages), BUCKETS), 0.05)
    last = hashed.select("h").distinct().orderBy("h").limit(SAMPLE_TEXTS).agg(F.max("h")).first()[0]
    if last is not None:
        sample = hashed.where(F.col("h") <= F.lit(last)).dropDuplicates(["h", "lang"]).select("lang", text_bytes().alias("text"))
        found = sample.mapInArrow(_count_trigrams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        # At most a row for each language and bucket.
        for row in found.collect():
            counts[languages.index(row["lang"]), row["bucket"]] += row["n"]
    model = np.log(counts / counts.sum(axis=1, keepdims=True))
    seen = counts.max(axis=1) > 0.05
    if seen.any():
        model[~seen] = -np.inf  # else a language without texts would take all that is strange to the others
    return model


def has_letters(text: bytes) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    if any(65 <= x & 223 <= 90 for x in text[:64]):
        return True
    return bool(text.translate(None, _NO_LETTERS)) or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "ignore")))


def _text_evidence(model: np.ndarray):
    """Log-likelihood of each language over that of "other", whose trigrams are equally probable."""
    table = np.ascontiguousarray(np.log((1 - ANYTHING) * np.exp(model.T) * BUCKETS + ANYTHING), dtype=np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.zeros((batch.num_rows, table.shape[1]))
            letters = np.zeros(batch.num_rows, bool)
            for i, text in enumerate(batch["text"].to_pylist()):
                grams = _trigrams(text)
                letters[i] = has_letters(text)
                if len(grams):
                    seen = np.bincount(grams, minlength=BUCKETS) if len(grams) > BUCKETS else None
                    total = seen @ table if seen is not None else table[grams].sum(axis=0, dtype=np.float64)
                    found[i] = total * min(1.0, MOST_TRIGRAMS / len(grams))
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch["row"], lists, pa.array(letters)], ["row", "text_score", "letters"])
    return score


_NO_LETTERS = bytes(x for x in range(256) if x > 127 or not 65 <= x & 223 <= 90)


def _counts(rows: DataFrame, keys: Sequence[str], languages: Sequence[str]) -> DataFrame:
    """Texts per key and language, as one array."""
    return rows.groupBy(*keys).agg(F.array(*[F.count(F.when(F.col("likely") == i, 1)).cast("double") for i in range(len(languages))]).alias("n"))


def _smoothed(own: Column, above: Column) -> Column:
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(F.coalesce(own, F.transform(above, lambda _: F.lit(0.0))), above,
                      lambda n, p: (n + p * SMOOTHING) / (F.coalesce(total, F.lit(0.0)) + SMOOTHING))


def identify(evidence: DataFrame, model: np.ndarray, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """The most probable language of each row.

    ``evidence`` holds ``row`` (any key), ``text``, ``declared``, ``suffix``, ``site`` and
    ``host``; NULL means no such evidence. Returns ``row, language, probability, accepted``.
    A text without a single letter, or one that is more probably in none of the languages, is
    not accepted and has neither language nor probability. Repeated rows each get an answer; a
    tie goes to the first language of the list.
    """
    spark = evidence.sparkSession
    languages = list(languages)
    path = new_scratch_dir(spark, "language-evidence")
    key = F.struct("row", "declared", "suffix", "site", "host").alias("row")
    kind = evidence.select(key).schema.simpleString()[len("struct<"):-1]
    kind = kind.replace("row:", "row ", 1)
    evidence.select(key, text_bytes().alias("text")).mapInArrow(
        _text_evidence(model), f"{kind}, text_score array<double>, letters boolean").select("row.*", "text_score", "letters").write.parquet(path)
    rows = spark.read.parquet(path).withColumn(
        "likely", F.array_position("text_score", F.array_max("text_score")).cast("int") - 1)
    judged = rows.where(F.col("letters") & (F.array_max("text_score") > 0))
    size = len(languages)
    whole = judged.agg(*[(F.count(F.when(F.col("likely") == i, 1)) + 1.0).alias(f"n{i}") for i in range(size)]).first()
    overall = F.array(*[F.lit(whole[i] / sum(whole)) for i in range(size)])
    # How often a value is declared for each language, over how often it is declared at all.
    def likelihood(column: str) -> DataFrame:
        counts = _counts(judged.where(F.col(column).isNotNull()), [column], languages)
        each = F.transform("n", lambda x, i: (x + 0.5) / (F.element_at(F.array(*[F.lit(float(v)) for v in whole]), i + 1) + 1.0))
        anyhow = (F.aggregate("n", F.lit(0.5), lambda a, x: a + x)) / (float(sum(whole)) + 1.0)
        return counts.select(column, each.alias(f"{column}_share"), anyhow.alias(f"{column}_anyhow"))
    site = _counts(judged.where("site is not null"), ["site"], languages).select("site", _smoothed(F.col("n"), overall).alias("site_prior"))
    host = _counts(judged.where("host is not null"), ["site", "host"], languages).withColumnRenamed("n", "host_n")
    prior = host.join(site, "site", "left").select(
        "site", "host", _smoothed(F.col("host_n"), F.coalesce("site_prior", overall)).alias("prior"))
    joined = (rows.join(likelihood("declared"), "declared", "left").join(likelihood("suffix"), "suffix", "left")
              .join(prior, ["site", "host"], "left"))
    none = F.array(*[F.lit(1.0)] * size)
    logs = F.transform(F.arrays_zip(
        F.col("text_score").alias("t"), F.coalesce("declared_share", none).alias("d"),
        F.coalesce("suffix_share", none).alias("s"), F.coalesce("prior", overall).alias("p")),
        lambda x: x["t"] + F.log(x["d"]) + F.log(x["s"]) + F.log(x["p"]))
    # What "other" declares is independent of it.
    other = F.log(F.lit(OTHER)) + F.log(F.coalesce("declared_anyhow", F.lit(1.0))) + F.log(F.coalesce("suffix_anyhow", F.lit(1.0)))
    scored = joined.withColumns({"score": logs, "other": other}).withColumn("best", F.array_max("score"))
    total = F.aggregate(F.transform("score", lambda x: F.exp(x - F.col("best"))), F.exp(F.col("other") - F.col("best")), lambda a, x: a + x)
    names = F.array(*map(F.lit, languages))
    judged = scored.withColumns({"total": total, "accepted": F.col("letters") & (F.col("best") >= F.col("other"))})
    return judged.select("row", F.when(F.col("accepted"), F.element_at(names, F.array_position("score", F.col("best")).cast("int"))).alias("language"),
                         F.when(F.col("accepted"), 1 / F.col("total")).alias("probability"), "accepted")


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence of ``documents``: the feed's ``lang`` is the declaration, ``source`` the host."""
    return docs.select(F.col("doc_id").alias("row"), "text", F.lower(F.trim("lang")).alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.lit("feeds").alias("site"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of ``pages``: visible text, ``<html lang>``, the address's last label, and its host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#:]*)", 1))
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"(?s)<[^>]*>|&#?\w+;", " ")
    filled = lambda c: F.when(c != "", c)
    return pages.select(F.col("page_id").alias("row"), visible.alias("text"),
                        filled(F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]{2})""", 1))).alias("declared"),
                        filled(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"),
                        filled(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("site"), filled(host).alias("host"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(document_evidence(docs), fit_trigrams(docs)).withColumnRenamed("row", "doc_id")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every crawled page, by a text model fitted on the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(page_evidence(spark.read.parquet(f"{sf_dir}/pages.parquet")), fit_trigrams(docs)).withColumnRenamed("row", "page_id")
