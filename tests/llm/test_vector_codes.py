"""Codes and codebooks against plain comparison of every part with every entry."""

import math

import numpy as np
import pytest

from altcredit.llm.vector_codes import Tree, assign, compress

SCHEMA = "vec_id long, embedding array<float>, label int, code string, points int"


def plain(rows, parts=8, entries=16, rounds=6):
    """The same codes in ordinary loops over whole numbers."""
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in cut.values():
                groups[nearest(v[p], book)].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors = {i: sum(apart(cut[i][p], books[p][c]) for p, c in enumerate(code)) for i, code in codes.items()}
    return {i: ("".join(f"{c:02x}" for c in code), errors[i]) for i, code in codes.items()}, books


@pytest.mark.parametrize("count", [1, 3, 16, 21, 300])
def test_codes_equal_plain_comparison(spark, count):
    draw = np.random.default_rng(count)
    centres = draw.normal(size=(4, 16))
    rows = [(i * 3, [float(np.float32(x)) for x in centres[i % 4] + draw.normal(size=16) * (i % 3) / 10]) for i in range(count)]
    table = spark.createDataFrame([(i, v, i % 5, "x", 0) for i, v in rows], SCHEMA).repartition(3)
    coded, books = compress(table)
    want, want_books = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_odd_vectors_are_left_out(spark):
    good = [0.5] * 8
    rows = [(1, good, 1), (1, good, 1), (2, None, 1), (3, [None] + good[1:], 1), (4, [math.nan] + good[1:], 1), (5, [math.inf] + good[1:], 1),
            (6, [], 1), (7, [0.1] * 16, 1), (8, [0.1] * 3, 1), (None, [-0.5] * 8, None), (9, [1e30] * 8, None)]
    coded, _ = compress(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA))
    found = coded.collect()
    assert sorted((r.vec_id or 0, r.label) for r in found if r.label) == [(1, 1), (1, 1)]
    assert len(found) == 4 and all(len(r.code) == 16 and r.error >= 0 for r in found)
    empty, books = compress(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.size == 0


def test_close_parts_go_to_an_entry_as_a_whole():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, (16, 8))
    points = centres[draw.integers(0, 16, 4000)] + draw.integers(-5, 5, (4000, 8))
    whole, to, single = assign(points, Tree.grow(points, 8), 8, centres)
    assert len(whole) > 16 and (single < 0).mean() > 0.9
