"""Encode texts with byte-level BPE, and decode them again.

A text is split by the vocabulary's pattern, and every distinct piece is encoded once.
Pieces are encoded together by replaying merges over all of them: an inverted index maps a
pair of tokens to the places where they meet, every piece takes its merges in rank order, and
a merge changes only the neighbours it touches. A lower rank that a merge brings up goes
first, so the tokens equal those of encoding each piece by itself.

Each task replays the pieces that its texts bring up and remembers them, so no text is
shuffled and memory does not grow with the table.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.text import slices, text_bytes

#: How the multilingual vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Text whose pieces are held at a time; they take about 15 times as much memory.
TEXT_BYTES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens: a line each, base64 bytes and the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that merges, as sorted 64-bit keys, and the rank of its merge."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(keys)
    return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]


class PieceEncoder(dict):
    """Token ids of pieces, as packed 32-bit integers, remembered up to a bound."""

    LIMIT = 200_000
    #: Bytes up to which pieces are replayed side by side, one merge of each at a time. A longer
    #: one would take as many turns as it has merges, so it gets a queue of its merges instead.
    SHORT = 64
    NO_MERGE = np.int64(2**62)

    def __init__(self, ranks: dict[bytes, int], merging: tuple[np.ndarray, np.ndarray]):
        super().__init__()
        self.ranks = ranks
        self.pairs, self.pair_ranks = merging
        self.bytes = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges: dict[tuple[int, int], int | None] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are new."""
        fresh = [p for p in pieces if p not in self]
        if len(self) + len(fresh) > self.LIMIT:
            self.clear()
            fresh = list(pieces)
        if len(self.merges) > self.LIMIT:
            self.merges.clear()
        short, long = [], []
        for piece in fresh:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is None:
                (short if len(data) <= self.SHORT else long).append((piece, data))
            else:
                self[piece] = np.int32(whole).tobytes()
        for (piece, _), ids in zip(short, self.replay_short([data for _, data in short])):
            self[piece] = ids
        for (piece, _), ids in zip(long, self.replay([data for _, data in long])):
            self[piece] = np.array(ids, np.int32).tobytes()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of merges, each distinct pair looked up once for all its places."""
        pairs, places = np.unique(left << 32 | right, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], self.NO_MERGE)[places]

    def replay_short(self, pieces: list[bytes]) -> list[bytes]:
        """Apply the lowest merge of every piece, leftmost first, until no piece has one."""
        if not pieces:
            return []
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        home = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(token), self.NO_MERGE)
        touched = np.flatnonzero(home[1:] == home[:-1])
        done_tokens, done_homes = [], []
        while len(token):
            if len(touched):
                rank[touched] = self._ranks_of(token[touched], token[touched + 1])
            starts = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1]]))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(token)))
            open_ = lowest < self.NO_MERGE
            done_tokens.append(token[~open_])
            done_homes.append(home[~open_])
            token, home, rank, lowest = token[open_], home[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            at = at[np.concatenate([[True], home[at[1:]] != home[at[:-1]]])] if len(at) else at
            token[at] = lowest[at]
            rank[at] = self.NO_MERGE
            stay = np.ones(len(token), bool)
            stay[at + 1] = False
            token, home, rank = token[stay], home[stay], rank[stay]
            at -= np.arange(len(at))  # each merge before it took one place away
            right = at[at + 1 < len(home)]
            left = at[at > 0] - 1
            touched = np.concatenate([left[home[left] == home[left + 1]], right[home[right] == home[right + 1]]])
        tokens, homes = np.concatenate(done_tokens), np.concatenate(done_homes)
        packed = tokens[np.argsort(homes, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(homes, minlength=len(pieces)))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _merge(self, left: int, right: int) -> int | None:
        pair = (left, right)
        if pair not in self.merges:
            self.merges[pair] = self.ranks.get(self.tokens[left] + self.tokens[right])
        return self.merges[pair]

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Apply every merge in rank order to all pieces at once."""
        token: list[int] = []
        after: list[int] = []
        before: list[int] = []
        starts = []
        for piece in pieces:
            start = len(token)
            starts.append(start)
            token += [self.ranks[piece[i : i + 1]] for i in range(len(piece))]
            before += [-1, *range(start, len(token) - 1)]
            after += [*range(start + 1, len(token)), -1]
        places: dict[int, list[int]] = defaultdict(list)
        waiting: list[int] = []

        def note(at: int) -> int | None:
            rank = self._merge(token[at], token[after[at]])
            if rank is not None:
                if not places[rank]:
                    heappush(waiting, rank)
                places[rank].append(at)
            return rank

        for at, right in enumerate(after):
            if right >= 0:
                note(at)
        while waiting:
            rank = heappop(waiting)
            todo = sorted(places.pop(rank, ()))
            for done, at in enumerate(todo):
                right = after[at]
                if token[at] < 0 or right < 0 or self._merge(token[at], token[right]) != rank:
                    continue
                token[at], token[right] = rank, -1
                after[at] = after[right]
                if after[at] >= 0:
                    before[after[at]] = at
                found = [note(x) for x in (before[at], at) if x >= 0 and after[x] >= 0]
                if any(x is not None and x < rank for x in found):
                    if todo[done + 1 :]:
                        if not places[rank]:
                            heappush(waiting, rank)
                        places[rank] += todo[done + 1 :]
                    break
        out = []
        for start in starts:
            ids, at = [], start
            while at >= 0:
                ids.append(token[at])
                at = after[at]
            out.append(ids)
        return out


def _lists(ends: list[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values, pa.int32()))


def _encoding(ranks: Broadcast, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(pattern).findall, PieceEncoder(*ranks.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            cut = [split(x.decode("utf-8", "replace")) for x in batch["text"].to_pylist()]
            known.learn(set().union(*cut))
            packed = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
            ends = np.cumsum([len(x) // 4 for x in packed]).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(ends, np.frombuffer(b"".join(packed), np.int32))], ["doc_id", "ids"])
    return encode


def _decoding(ranks: Broadcast):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _ = ranks.value
        tokens = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            joined = vocabulary.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset : joined.offset + len(joined) + 1]
            cuts = ends[np.asarray(ids.offsets) - ids.offsets[0].as_py()]
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts.astype(np.int32).tobytes()), joined.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, texts], ["doc_id", "ids", "decoded"])
    return decode


def _send_ranks(spark: SparkSession, path: str) -> Broadcast:
    """One vocabulary file with its merges, for every task."""
    vocabulary = read_ranks(path)
    return spark.sparkContext.broadcast((vocabulary, merge_table(vocabulary)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """The token ids of every whole text: ``doc_id, ids``.

    A NULL or empty text has no ids. Bytes that are no UTF-8 become U+FFFD first. Special
    tokens' strings are ordinary text. Repeated rows are encoded each.
    """
    ranks = _send_ranks(docs.sparkSession, ranks_path)
    return _texts(docs).mapInArrow(_encoding(ranks, pattern), "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that token ids stand for: ``doc_id, ids, decoded``."""
    ranks = _send_ranks(encoded.sparkSession, ranks_path)
    return encoded.select("doc_id", "ids").mapInArrow(_decoding(ranks), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``decode_texts`` of ``encode_texts``, with one Python process a task instead of two."""
    ranks = _send_ranks(docs.sparkSession, ranks_path)
    encode, decode = _encoding(ranks, pattern), _decoding(ranks)
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded binary")


def document_token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    back = encode_and_decode(docs, path)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
