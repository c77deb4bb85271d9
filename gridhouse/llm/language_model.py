"""Score texts with a bigram model by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood estimates: the pair's
count over the first word's, the word's own share, and an even share. The mixture weights
depend on how often the first word occurs, and expectation-maximisation learns them on the
pair counts of training texts that are held out from the estimates.

Every word has its own pairs, however rare it is. Words and pairs are known by hashes, so no
task needs the vocabulary.

Counts cover the whole table without a shuffle of single tokens. Texts are packed into
chunks. Each chunk asks each key range once for its distinct words and pairs and passes its
own counts along; the range adds them up and answers with the totals.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridhouse.llm.tables import stored
from gridhouse.llm.text import STEP, WordHashes, mix, slices, text_bytes

#: Keys that one task adds up.
RANGE_KEYS = 2_000_000
#: Parts in which it sorts them, one after the other, to need little memory.
SHARES = 8
#: Text packed into one chunk; a larger one repeats fewer pairs of others.
CHUNK_BYTES = 4_000_000
#: The hash of a text's end, which no word has.
END = np.uint64(xxh3_64_intdigest(b""))
#: Keys of words are even and keys of pairs odd.
KEY_BYTES = 7
COUNT_BYTES = 5
#: Bytes of numbers up to a chunk's tokens.
PLACE_BYTES = 4
#: What a chunk's texts are used for: estimates, mixture weights, or no learning at all.
MAIN, HELD, UNSEEN = 0, 1, 2
#: Steps per doubling in the table of held-out counts.
FINE = 4
#: Shift that makes logarithmic steps positive, and the step of a zero.
ORIGIN, ZERO = 1024, -999


def pack_planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value: all lowest bytes first, then all second ones, and so on.

    Most values are small, so the later planes are nearly all zeros and compress to nothing.
    """
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_planes(packed: bytes, width: int) -> np.ndarray:
    """The values that ``pack_planes`` packed."""
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def split_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``fold``: 1 is never learned from, 0 teaches only the mixture weights."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"),
                       F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(1)).cast("int").alias("fold"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in slices(batches, "text", CHUNK_BYTES):
        fold = np.asarray(batch["fold"])
        for role, chosen in ((MAIN, fold > 1), (HELD, fold == 0), (UNSEEN, fold == 1)):
            if not chosen.any():
                continue
            part = batch.filter(pa.array(chosen))
            found = [known.of(text) for text in part["text"].to_pylist()]
            words, places = np.unique(np.concatenate(found), return_inverse=True)
            lengths = np.array([len(x) for x in found], np.int32)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([int.from_bytes(os.urandom(8)) >> 1], pa.int64()), "role": pa.array([role], pa.int32()),
                "tokens": pa.array([int(lengths.sum()) + len(lengths)], pa.int64()),
                "docs": [np.asarray(part["doc_id"].fill_null(-1)).tobytes()], "nulls": [np.asarray(part["doc_id"].is_null()).tobytes()],
                "lengths": [lengths.tobytes()], "places": [pack_planes(places, PLACE_BYTES)], "words": [words.tobytes()]})


CHUNK = "chunk long, role int, tokens long, docs binary, nulls binary, lengths binary, places binary, words binary"


class Chunk:
    """A chunk's tokens as arrays: every text's words and its end, each with the token before it.

    ``keys`` are the sorted keys of its words and pairs; ``first``, ``second`` and ``pair``
    say for each token where the one before it, itself, and both together stand there.
    """

    def __init__(self, row: dict):
        self.docs, self.nulls = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["nulls"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64) + 1
        words = np.append(np.frombuffer(row["words"], np.uint64), END)
        end = len(words) - 1
        inner = np.ones(int(self.lengths.sum()), bool)
        inner[np.cumsum(self.lengths) - 1] = False
        token = np.full(len(inner), end)
        token[inner] = unpack_planes(row["places"], PLACE_BYTES)
        before = np.concatenate([[end], token[:-1]])
        self.owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        short = lambda hashes: mix(hashes) >> np.uint64(64 - 8 * KEY_BYTES)
        of_words = short(words + STEP) & ~np.uint64(1)
        of_pairs = short(words[before] * STEP + words[token]) | np.uint64(1)
        self.keys, at = np.unique(np.concatenate([of_words, of_pairs]), return_inverse=True)
        self.first, self.second, self.pair = at[before], at[token], at[len(words):]

    def counts(self) -> np.ndarray:
        return (np.bincount(self.second, minlength=len(self.keys)) + np.bincount(self.pair, minlength=len(self.keys))).astype(np.uint32)

    def cuts(self, ranges: int) -> list[slice]:
        """The part of the keys that each range answers for."""
        number = (self.keys >> np.uint64(8 * KEY_BYTES - 32)) * np.uint64(ranges) >> np.uint64(32)
        edge = np.searchsorted(number, np.arange(ranges + 1))
        return [slice(*x) for x in zip(edge, edge[1:])]

    def totals(self, answers: pa.Table, name: str, ranges: int) -> np.ndarray:
        out, cuts = np.zeros(len(self.keys)), self.cuts(ranges)
        for reply in answers.select(["range", name]).to_pylist():
            out[cuts[reply["range"]]] = unpack_planes(reply[name], COUNT_BYTES)
        return out


def _ask(ranges: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):  # a chunk is large
                row = batch.slice(at, 1).to_pylist()[0]
                chunk = Chunk(row)
                counts = chunk.counts()
                rows = [{"range": i, "chunk": row["chunk"], "role": row["role"], "keys": pack_planes(chunk.keys[x], KEY_BYTES),
                         "counts": pack_planes(counts[x], PLACE_BYTES)} for i, x in enumerate(chunk.cuts(ranges)) if x.stop > x.start]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("range", pa.int32()), ("chunk", pa.int64()), ("role", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return emit


def _add_up(rows: pa.Table) -> pa.Table:
    """Answer each chunk with the totals of its keys: ``all`` training texts', and to held-out chunks the ``main`` part's."""
    joined = lambda name, width, kind: np.concatenate([unpack_planes(x.as_py(), width).astype(kind) for x in rows[name]])
    keys, counts = joined("keys", KEY_BYTES, np.uint64), joined("counts", PLACE_BYTES, np.uint32)
    stops = np.cumsum(pc.binary_length(rows["keys"]).to_numpy() // KEY_BYTES)
    roles = rows["role"].to_pylist()
    role = np.repeat(np.array(roles, np.int8), np.diff(stops, prepend=0))
    total, main = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
    distinct = 0
    share = (keys >> np.uint64(1)).astype(np.uint8) % SHARES
    for number in range(SHARES):
        here = np.flatnonzero(share == number)
        known, at = np.unique(keys[here], return_inverse=True)
        of_main, of_held = (np.bincount(at, np.where(role[here] == x, counts[here], 0), len(known)).astype(np.uint64) for x in (MAIN, HELD))
        total[here], main[here] = (of_main + of_held)[at], of_main[at]
        distinct += int(np.count_nonzero((of_main + of_held)[known & np.uint64(1) == 0]))
    cuts = [slice(*x) for x in zip([0, *stops], stops)]
    return pa.table([
        rows["chunk"], rows["range"], rows["role"], pa.array([pack_planes(total[x], COUNT_BYTES) for x in cuts], pa.binary()),
        pa.array([pack_planes(main[x], COUNT_BYTES) if r == HELD else b"" for x, r in zip(cuts, roles)], pa.binary()),
        pa.array([distinct, *[None] * (len(cuts) - 1)], pa.int64())], ["chunk", "range", "role", "all", "main", "distinct"])


def _mixture_parts(chunk: Chunk, count: np.ndarray, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the bucket of the first word's count, and the pair and word estimates as multiples of the even share."""
    seen = count[chunk.first]
    word = count[chunk.second] / max(tokens, 1) * (distinct + 1)
    pair = np.where(seen > 0, count[chunk.pair] / np.maximum(seen, 1) * (distinct + 1), word)
    return np.log2(seen + 1).astype(np.int64), pair, word


def _held_out_cells(ranges: int, tokens: int, distinct: int):
    def tell(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)]
        for row in chunks.to_pylist():
            chunk = Chunk(row)
            bucket, *parts = _mixture_parts(chunk, chunk.totals(answers, "main", ranges), tokens, distinct)
            for x in parts:
                fine = np.where(x > 0, np.round(FINE * np.log2(np.maximum(x, 1e-30))), ZERO).astype(np.int64)
                bucket = bucket * 2 * ORIGIN + fine + ORIGIN
            found.append(bucket)
        cells, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"cell": cells, "n": n})
    return tell


def learn_weights(cells: np.ndarray, buckets: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, even share) of each bucket by expectation-maximisation.

    ``cells`` are rows of bucket, the two estimates in logarithmic steps, and held-out
    count. A bucket without counts takes the weights of the one below it.
    """
    weights = np.full((buckets, 3), 1 / 3)
    for bucket in range(buckets):
        own = cells[cells[:, 0] == bucket]
        if not len(own):
            weights[bucket] = weights[max(bucket - 1, 0)]
            continue
        parts = np.column_stack([*(np.where(own[:, i] > -999, 2.0 ** (own[:, i] / FINE), 0) for i in (1, 2)), np.ones(len(own))])
        for _ in range(rounds):
            shares = parts * weights[bucket]
            weights[bucket] = (own[:, 3:] * shares / shares.sum(axis=1, keepdims=True)).sum(axis=0) / own[:, 3].sum()
        weights[bucket] = 0.999 * weights[bucket] + 0.001 / 3
    return weights


def _score(weights: np.ndarray, ranges: int, tokens: int, distinct: int):
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in chunks.to_pylist():
            chunk = Chunk(row)
            total = chunk.totals(answers, "all", ranges)
            bucket, pair, word = _mixture_parts(chunk, total, tokens, distinct)
            weight = weights[np.minimum(bucket, len(weights) - 1)]
            mixed = weight[:, 0] * pair + weight[:, 1] * word + weight[:, 2]
            count = total[chunk.second]
            base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
            add = lambda x: np.bincount(chunk.owner, x, len(chunk.docs))
            out.append(pa.table({
                "doc_id": pa.array(chunk.docs, mask=chunk.nulls), "held_out": np.full(len(chunk.docs), row["role"] == UNSEEN), "n_tokens": chunk.lengths,
                "n_known": add(count > 0).astype(np.int64), "train_tokens": np.full(len(chunk.docs), tokens),
                "base_score": add(base), "score": add(np.log10(mixed / (distinct + 1)))}))
        return pa.concat_tables(out) if out else pa.schema([
            ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
            ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]).empty_table()
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text with a model learned from four fifths of the table.

    Texts whose ``crc32(doc_id)`` leaves 1 when divided by 5 are never learned from. Tokens
    are the text's words, A-Z lower-cased, and one end; a NULL text is only an end. Returns
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word counts plus one half) and ``score``, both as log10 probabilities
    of the text. Repeated rows count and are scored each; a row without an id is held out.
    Other columns are ignored.
    """
    chunks = stored(split_texts(docs).mapInArrow(_chunks, CHUNK), "text-chunks")
    size = {r["role"]: r["n"] for r in chunks.groupBy("role").agg(F.sum("tokens").alias("n")).collect()}
    main, tokens = size.get(MAIN, 0), size.get(MAIN, 0) + size.get(HELD, 0)
    ranges = max(1, math.ceil(sum(size.values()) / RANGE_KEYS))
    answers = stored(chunks.mapInArrow(_ask(ranges), "range int, chunk long, role int, keys binary, counts binary").groupBy("range").applyInArrow(
        _add_up, "chunk long, range int, role int, all binary, main binary, distinct long"), "key-totals")
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0
    of_held = lambda df: df.where(F.col("role") == HELD).groupBy("chunk")
    told = of_held(chunks).cogroup(of_held(answers.select("chunk", "range", "role", "main"))).applyInArrow(
        _held_out_cells(ranges, main, distinct), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.array([tuple(x) for x in stored(told, "held-out-counts").collect()], np.int64).reshape(-1, 2)
    cell, wide = found[:, 0], 2 * ORIGIN
    cells = np.column_stack([cell // wide**2, cell // wide % wide - ORIGIN, cell % wide - ORIGIN, found[:, 1]]).astype(np.float64)
    weights = learn_weights(cells, int(math.log2(tokens + 2)) + 2)
    return chunks.groupBy("chunk").cogroup(answers.select("chunk", "range", "all").groupBy("chunk")).applyInArrow(
        _score(weights, ranges, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
