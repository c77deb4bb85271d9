"""Link documents whose sets of word shingles are similar, exactly.

The join splits the universe of shingles into segments. Two sets of similar size that meet
the threshold differ in at most H shingles, so of H + 1 segments at least one is the same in
both (pigeonhole). Every segment's subset is hashed to a key, and sets that share a key are
compared. H follows from the size, so sets are handled in size bands, each with its own
segments; a set is filed under its own band and, as the smaller partner, under the next.

An empty segment looks the same in unrelated sets. The allocation therefore gives it no key
and pays for it elsewhere: for each empty segment, another one may differ by one shingle, and
is filed with every subset that lacks one shingle. If two sets agree only in e empty segments,
at most e - 1 of the others differ by two or more, so e segments filed that way suffice.

Sets that are equal are joined by their fingerprints first and compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridhouse.llm.collisions import PACKED, cluster, key_ranges, pack_keys, shared_keys
from gridhouse.llm.tables import discard, stored
from gridhouse.llm.text import STEP, WordHashes, mix, pack_ints, shingles, slices, text_bytes, unpack_ints

#: Bytes kept of a shingle's hash. Two different shingles of one pair of texts with n and m
#: shingles are taken for equal with probability n * m / 2**48.
SHINGLE_BYTES = 6
#: Shingles handled together in a task.
SLICE = 250_000
#: Candidate rows up to which their ids are sent to every task instead of shuffling all sets.
BROADCAST_ROWS = 1_000_000


def _sets(words: int):
    low = np.uint64(2 ** (8 * SHINGLE_BYTES) - 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            packed = [pack_ints(np.unique(shingles(hashes.of(text), words) & low), SHINGLE_BYTES) for text in batch["text"].to_pylist()]
            prints = np.array([xxh3_64_intdigest(x) for x in packed], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // SHINGLE_BYTES for x in packed], pa.int64()), pa.array(prints),
                 pa.array(packed, pa.binary())], ["doc_id", "size", "print", "shingles"])
    return emit


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, size, print, shingles`` of every whole text; ``print`` identifies the set."""
    return _texts(docs).mapInArrow(_sets(words), "doc_id long, size long, print long, shingles binary")


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Upper sizes of the bands; partners of a size lie in its own band or a neighbouring one."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array([*tops, max(tops[-1] + 1, tops[-1] * 100 // percent)])


def segment_keys(tokens: np.ndarray, sizes: np.ndarray, bands: np.ndarray, tops: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sets filed under the given bands, and the number of the set each key is from.

    ``tokens`` are the sets' shingles one set after the other.
    """
    count = 2 * tops[bands] * (100 - percent) // (100 + percent) + 1
    offset = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    random = mix(tokens + (bands[owner].astype(np.uint64) + np.uint64(1)) * STEP)
    segment = offset[owner] + (random % count[owner].astype(np.uint64)).astype(np.int64)
    low, high = random & np.uint64(2**32 - 1), random >> np.uint64(32)
    filled = np.bincount(segment, minlength=offset[-1])
    low_sum, high_sum = (np.bincount(segment, x.astype(np.float64), offset[-1]).astype(np.uint64) for x in (low, high))
    home = np.repeat(np.arange(len(sizes)), count)
    place = mix((np.arange(offset[-1]) - offset[home]).astype(np.uint64) + (bands[home].astype(np.uint64) << np.uint64(40)))

    def key(lows: np.ndarray, highs: np.ndarray, places: np.ndarray) -> np.ndarray:
        return mix(lows * STEP + highs * np.uint64(0xD6E8FEB86659FD93) + places)

    whole = key(low_sum, high_sum, place)
    empty = np.bincount(home[filled == 0], minlength=len(sizes))
    pairs = np.concatenate([[0], np.cumsum(filled >= 2)])
    # Segments up to the e-th that holds two shingles are also filed with one shingle missing.
    loose = (pairs[:-1] - pairs[offset[home]]) < empty[home]
    short = (pairs[offset[1:]] - pairs[offset[:-1]]) < empty
    out = (filled > 0) | short[home]
    less = loose[segment] & (filled[segment] >= 2)
    at = segment[less]
    return (np.concatenate([whole[out], key(low_sum[at] - low[less], high_sum[at] - high[less], place[at])]),
            np.concatenate([home[out], owner[less]]))


def _file_sets(percent: int, tops: np.ndarray, ranges: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            prints, first = np.unique(np.asarray(batch["print"]), return_index=True)
            packed = batch["shingles"].take(pa.array(first)).to_pylist()
            sizes = np.array([len(x) // SHINGLE_BYTES for x in packed], np.int64)
            group = np.cumsum(sizes) // SLICE
            for number in np.unique(group):
                here = np.flatnonzero(group == number)
                tokens = unpack_ints(b"".join(packed[i] for i in here), SHINGLE_BYTES)
                own = np.searchsorted(tops, sizes[here])
                found = [segment_keys(tokens, sizes[here], bands, tops, percent) for bands in (own, own + 1)]
                yield pack_keys(np.concatenate([k for k, _ in found]), prints[here][np.concatenate([o for _, o in found])], ranges)
    return emit


def filed_texts(docs: DataFrame, words: int, percent: int, tops: np.ndarray, ranges: int) -> DataFrame:
    """The packed keys of all texts with an id and a word.

    Sets are made and filed by one Python process a task: a second one would hold as much
    memory again, and all sets would pass through Spark in between.
    """
    make, file = _sets(words), _file_sets(percent, tops, ranges)
    filled = lambda batches: (x.filter(pc.greater(x["size"], 0)) for x in make(batches))
    return _texts(docs).where("doc_id is not null").mapInArrow(lambda batches: file(filled(batches)), PACKED)


def _similar(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                one, other = unpack_ints(a, SHINGLE_BYTES), unpack_ints(b, SHINGLE_BYTES)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return check


#: 64-bit words of a sketch. A shingle flips one of its bits.
SKETCH_WORDS = 8


def _sketch(width: int, words: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            rows = []
            for packed in batch["shingles"].to_pylist():
                tokens = np.unique(unpack_ints(packed, width))
                odd = np.bincount((mix(tokens) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
                rows.append([len(tokens), *np.packbits(odd.astype(np.uint8)).view(np.int64)])
            columns = np.array(rows, np.int64).reshape(-1, words + 1).T
            yield pa.RecordBatch.from_arrays([batch["print"], *map(pa.array, columns)], ["owner", "size", *(f"w{i}" for i in range(words))])
    return emit


def set_sketches(sets: DataFrame, width: int = SHINGLE_BYTES, words: int = SKETCH_WORDS) -> DataFrame:
    """``owner, sketch`` of shingle sets ``print, shingles``, packed with ``width`` bytes each."""
    fields = ["size", *(f"w{i}" for i in range(words))]
    return sets.select("print", "shingles").mapInArrow(_sketch(width, words), "owner long, " + ", ".join(f"{x} long" for x in fields)).select(
        "owner", F.struct(*fields).alias("sketch"))


def may_be_similar(percent: int, words: int = SKETCH_WORDS):
    """False where two sketches differ in more bits than linked sets can have different shingles."""
    def check(one: str, other: str) -> Column:
        differ = sum((F.bit_count(F.col(f"{one}.w{i}").bitwiseXOR(F.col(f"{other}.w{i}"))) for i in range(words)), F.lit(0))
        return differ * (100 + percent) <= (F.col(f"{one}.size") + F.col(f"{other}.size")) * (100 - percent)
    return check


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A set holds the distinct runs of ``words`` words, A-Z lower-cased; a shorter text is one
    run, and a text without words has an empty set and no links. Returns ``doc_id,
    n_shingles, component_id`` (the smallest id that links reach, the document's own
    included) for every row. Rows that repeat an id are linked by their texts. A row
    without an id has no component. Other columns are ignored. The texts are read three times,
    so ``docs`` has to give the same rows each time.
    """
    # All sets take more room than the texts, so they are made anew for each step instead of stored.
    sizes = stored(shingle_sets(docs, words).drop("shingles"), "set-sizes")
    some = "size > 0 and doc_id is not null"
    total, largest = sizes.where(some).agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(1))).first()
    ranges = key_ranges(total * 4 * (100 - percent) // (100 + percent) + 1)
    members = shared_keys(filed_texts(docs, words, percent, size_bands(largest, percent), ranges))
    equal = sizes.where(some).groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    wanted = stored(members.select(F.col("owner").alias("print")).distinct().join(equal, "print").select(
        "print", F.col("first_id").alias("doc_id")), "candidates")
    near = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(near.select("doc_id"), "doc_id", "left_semi")
    found = stored(shingle_sets(texts, words).join(near, ["print", "doc_id"]).select("print", "shingles"), "candidate-sets", "none")
    discard(wanted)

    def confirm(pairs: DataFrame) -> DataFrame:
        one = found.select(F.col("print").alias("a"), F.col("shingles").alias("x"))
        other = found.select(F.col("print").alias("b"), F.col("shingles").alias("y"))
        return pairs.join(one, "a").join(other, "b").mapInArrow(_similar(percent), "a long, b long")

    clusters = cluster(members, confirm, set_sketches(found), may_be_similar(percent))
    discard(members, found)
    groups = equal.join(clusters, equal["print"] == clusters["id"], "left").select(
        "print", "first_id", "copies", F.coalesce("component", "print").alias("component"))
    lowest = groups.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("together"))
    linked = groups.join(lowest.where("together > 1"), "component").select("print", "component_id")
    nothing = F.col("doc_id").isNull() | (F.col("size") == 0)
    keyed = sizes.select("doc_id", F.col("size").alias("n_shingles"), F.when(~nothing, F.col("print")).alias("print"))
    return keyed.join(linked, "print", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
