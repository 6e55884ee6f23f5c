"""Exact copies, repeated passages and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from altcredit.llm import exact_duplicates
from altcredit.llm import similar_documents as near
from altcredit.llm.exact_duplicates import drop_copies, find_copies
from altcredit.llm.groups import connected_groups
from altcredit.llm.repeated_lines import remove_repeated_lines


def test_copies_match_brute_force(table):
    texts = ["a b", "ab", " a\tb\n", "é x", "éx", "", None, " \n", "A b", "long " * 5000]
    rng = random.Random(3)
    rows = [(i - 20, rng.choice(texts)) for i in range(150)] + [(5, "ab"), (5, "ab")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id))
    expected = sorted(
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, members in groups.items() for _, doc_id in members)
    assert sorted(tuple(r) for r in find_copies(table(rows)).collect()) == expected
    kept = drop_copies(table(rows))
    assert kept.columns == table(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())


def test_texts_that_share_a_hash_stay_apart(table, monkeypatch):
    monkeypatch.setattr(exact_duplicates.F, "md5", lambda text: F.lit("00" * 16))
    found = find_copies(table([(1, "x"), (2, "y"), (3, "x ")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 3, 2), (2, 2, 1), (3, 3, 2)]


def test_copies_of_empty_table_and_null_ids(table):
    assert find_copies(table([])).count() == 0
    assert drop_copies(table([])).count() == 0
    found = find_copies(table([(None, "x"), (3, "x"), (None, "y")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in found) == [("3", "3", True), ("None", "3", False), ("None", "None", True)]


def _without_repeats(rows):
    """Later occurrences of three-line windows go, one window at a time."""
    first, kept = {}, {}
    order = sorted(rows)
    for doc_id, text in order:
        lines = text.split("\n")
        for i in range(len(lines) - 2):
            window = tuple(x.strip(" ") for x in lines[i : i + 3])
            if any(window):
                first.setdefault(window, (doc_id, i))
    for doc_id, text in order:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(x.strip(" ") for x in lines[i : i + 3])
            if any(window) and first[window] != (doc_id, i):
                start = first[window][1] + 3 if first[window][0] == doc_id else 0
                gone |= set(range(max(i, start), i + 3))
        kept[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return kept


def test_repeated_lines_match_brute_force(table):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "", " d "]) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(100, "x\n" * 9 + "x"), (101, "one\ntwo"), (102, "new 1\nnew 2\nnew 3\nnew 4")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(rows)).collect()}
    assert found == _without_repeats(rows)
    assert found[100] == "x\nx\nx"


def test_repeated_lines_of_odd_rows(table):
    rows = [(1, None), (2, ""), (3, "a\nb\nc"), (3, "a\nb\nc"), (None, "q\nr\ns"), (4, "q\nr\ns\nt")]
    found = remove_repeated_lines(table(rows)).collect()
    assert sorted((str(r.doc_id), r.text or "", r.removed_lines) for r in found) == [
        ("1", "", 0), ("2", "", 0), ("3", "a\nb\nc", 0), ("3", "a\nb\nc", 0), ("4", "t", 3), ("None", "q\nr\ns", 0)]
    assert remove_repeated_lines(table([])).count() == 0


def _grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _links(rows):
    sets = [_grams(text) if doc_id is not None else set() for doc_id, text in rows]
    return [{j for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9} for i in range(len(rows))]


def _near_copies(count, rng):
    base = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, 120))] for _ in range(25)]
    for i in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        yield i, " ".join(words)


def test_similar_documents_match_brute_force(table, monkeypatch):
    rows = [*_near_copies(240, random.Random(9)), (900, None), (901, " "), (902, "two words"), (903, "two  words"), (None, "two words"), (904, "one")]
    links = _links(rows)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    expected = {d: (rows[root[i]][0], len(links[i])) for i, (d, _) in enumerate(rows)}
    for size, block in (("BLOCK_NODES", 400), ("BLOCK_NODES", 7), ("BLOCK_GRAMS", 900)):  # also with groups that span many blocks
        monkeypatch.setattr(near, size, block)
        found = {r.doc_id: (r.class_id, r.links) for r in near.link_similar(table(rows)).collect()}
        assert found == expected
    kept = near.drop_similar(table(rows))
    assert kept.columns == table(rows).columns
    assert {r.doc_id for r in kept.collect()} == {None, *(c for c, _ in expected.values() if c is not None)}


def test_similar_documents_of_odd_tables(table):
    assert near.link_similar(table([])).count() == 0
    text = " ".join(f"v{i}" for i in range(40))
    found = near.link_similar(table([(1, text), (1, text), (1, "other text"), (2, text + " more")])).collect()
    assert sorted((r.doc_id, r.links) for r in found) == [(1, 0), (1, 2), (1, 2), (2, 2)]


def test_banding_reaches_its_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = near.bands_and_rows(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99 and bands * rows <= near.MAX_HASHES
    with pytest.raises(ValueError):
        near.bands_and_rows(0.01, 0.999)


def test_groups_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in nodes}, 100: 100, 101: 100}
