"""Exact vector search, vector codes and the prefix trie against brute-force versions.

All vectors and turns are made up for the tests.
"""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse.llm import conversation_trie, top_products, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, vector string, code string, part int"


def made_up_vectors(size=300, width=8):
    """Random vectors with copies, a common vector, and odd rows."""
    rng = np.random.default_rng(2)
    found = [rng.normal(0, 0.4, width).tolist() for _ in range(size)]
    found[7] = found[50]
    found[20:60] = [found[20]] * 40
    rows = [(i, v, [None, 1, 1, 2][i % 4], "clash", "clash", i) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * width, [None] + [0.1] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.5]]
    rows += [(1000 + i, v, 5, None, None, None) for i, v in enumerate(odd)]
    return [*rows, rows[0], rows[50], (None, found[3], 1, None, None, None)]


def usable(rows, width=8):
    return [r for r in rows if r[1] is not None and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]


def grid(vector, scale):
    return np.floor(np.float32(vector).astype(float) * scale).astype(np.int64)


@pytest.mark.parametrize("tile", [10, 131_072])
def test_largest_products_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(top_products, "TILE", tile)
    monkeypatch.setattr(top_products, "FAN", 3)
    rows = made_up_vectors()
    held = {r[0]: grid(r[1], 256) for r in usable(rows) if r[0] is not None}
    expected = []
    for q in sorted(held):
        if q % 10 == 0:
            best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = top_products.largest_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected


def test_few_no_and_large_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lambda rows: sorted(map(tuple, top_products.largest_products(table(rows), F.lit(True), scale=1).collect()))
    assert found([]) == found([(1, None)]) == found([(1, [2.0])]) == []
    assert found([(1, [2.0]), (2, [-3.5])]) == [(1, 1, 2, -8), (2, 1, 1, -8)]
    # Sums that double precision would round.
    assert found([(1, [2.0**30, 1.0]), (2, [2.0**30, 3.0])]) == [(1, 1, 2, 2**60 + 3), (2, 1, 1, 2**60 + 3)]
    with pytest.raises(ValueError):
        found([(1, [1e30]), (2, [1.0])])


def test_best_columns_prefer_the_first_of_equal_scores():
    scores = np.array([[1, 5, 5, 5, 0], [2, 2, 2, 2, 2], [9, 1, 1, 8, 1]])
    assert [sorted(x) for x in top_products.best_columns(scores, 3).tolist()] == [[1, 2, 3], [0, 1, 2], [0, 1, 3]]


def plain_codes(vectors, start, parts=4, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    codes, errors, books = [], 0, []
    for x, book in zip(np.split(vectors, parts, axis=1), np.split(start, parts, axis=1)):
        book = book.copy()
        for again in range(rounds + 1):
            distance = ((x[:, None] - book) ** 2).sum(axis=2)
            own = distance.argmin(axis=1)
            if again < rounds:
                for entry in set(own.tolist()):
                    book[entry] = x[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(own)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return [bytes(map(int, c)) for c in zip(*codes)], errors.tolist(), books


def test_codes_match_plain_quantisation(spark):
    rows = made_up_vectors(600)
    good = usable(rows)
    vectors = np.stack([grid(r[1], 1024) for r in good])
    by_id = {r[0]: grid(r[1], 1024) for r in good if r[0] is not None}
    codes, errors, books = plain_codes(vectors, np.stack([by_id[i] for i in sorted(by_id)[:256]]))
    found, found_books = vector_codes.compress(spark.createDataFrame(rows, VECTORS))
    assert all((a == b).all() for a, b in zip(books, found_books))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in found.collect()), key=key) == sorted(
        ((r[0], r[2], c, e) for r, c, e in zip(good, codes, errors)), key=key)


def test_tables_without_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, 2)], [(None, [1.0, 2.0], 2)]):
        assert vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))[0].count() == 0


def test_remembered_cells_change_nothing():
    rng = np.random.default_rng(4)
    parts, book = rng.integers(-300, 300, (500, 3)), rng.integers(-300, 300, (40, 3))
    known = vector_codes.Codebook(book)
    for _ in range(2):
        own, least = known.assign(parts)
        distance = ((parts[:, None] - book) ** 2).sum(axis=2)
        assert (own == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def plain_trie(turns, further=()):
    conversations = collections.defaultdict(list, {c: [] for c in further})
    for c, _, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations[c].append((role or "", text or ""))
    members, children, leaves, saved = (collections.defaultdict(x) for x in (list, int, int, int))
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    ended = lambda node, own: ",".join(str(c) for c in own if len(conversations[c]) == len(node))
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(ended(node, own).encode()).hexdigest()) for node, own in members.items())


def test_prefix_trie_matches_a_plain_one(spark):
    rng = random.Random(6)
    turns = []
    for c in range(120):
        common = c % 3 == 0
        turns += [(c, t if t else None, "user", "Hi" if common and t < 2 else rng.choice(["a", "bb", "\U0001f600", None])) for t in range(rng.randint(1, 6))]
    # Two long conversations with one beginning; the second one has a third of all turns.
    turns += [(500, t, "user", f"part {t}") for t in range(200)]
    turns += [(3000, t, "user", f"part {t}" if t < 150 else "other") for t in range(400)]
    turns += [(501, 7, None, None)] * 3 + [(None, 1, "user", "lost")]
    rows = [(*t, "clash", 1) for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string, place int")
    found = conversation_trie.prefix_nodes(conversation_trie.turn_digests(table), spark.createDataFrame([(900,), (None,)], "conv_id long"))
    assert sorted(map(tuple, found.collect())) == plain_trie(turns, [900])


def test_no_conversations_have_no_trie(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_nodes(conversation_trie.turn_digests(table)).count() == 0


def test_digests_with_one_key_get_another_salt(monkeypatch):
    monkeypatch.setattr(conversation_trie, "slot_keys", lambda a, b, salt: (a if salt == 0 else a + 10 * b).astype(np.uint64))
    a, b = np.array([1, 1, 2, 1]), np.array([1, 2, 1, 1])
    _, salt, slots, row = conversation_trie.node_table(a, b)
    assert salt == 1 and len(set(slots.tolist())) == 3 and (a[row[slots]] == a).all() and (b[row[slots]] == b).all()
