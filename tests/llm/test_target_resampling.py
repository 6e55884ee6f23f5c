"""Weights, scores and ranks against sums in ordinary loops."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from altcredit.llm.target_resampling import bucket_counts, draw_like_target, word_buckets


def features(text, longest_run=1):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def plain(rows, target, longest_run=1):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [x for _, x in rows]), (t, target)):
        for text in texts:
            counts.update(features(text, longest_run)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    found = []
    for i, text in rows:
        own, words = features(text, longest_run)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        found.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    long = sorted((r for r in found if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: 10 * len(long) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in found)


TARGET = ["How many apples does ANNA hold?", None, "", "anna's apples: 12, 13 — élan vital"]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_equal_to_plain_sums(spark, table, longest_run):
    words = ["apples", "Anna", "hold", "Élan", "élan", "12", "pear", "x-y", "日本　語", "How", "the", " ", "a\x00b"]
    rows = [(i, " ".join(words[(i * k + k // 3) % len(words)] for k in range(i % 90))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "..."), (1003, "the " * 50_000), (1004, rows[80][1]), (None, "apples"), (5, "pear")]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(TARGET)], "item_id long, text string")
    found = draw_like_target(table(rows).repartition(4), target, longest_run=longest_run)
    assert Counter(tuple(r) for r in found.collect()) == plain(rows, TARGET, longest_run)


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], "text string")
    assert draw_like_target(table([]), none).count() == 0
    assert bucket_counts(none).sum() == 0
    assert [r["weight"] for r in draw_like_target(table([(1, "a b"), (2, None)]), none).orderBy("doc_id").collect()][1] == 0


def test_part_of_a_column(spark):
    texts = pa.array(["left out", "One two", None, "two", "left out"]).slice(1, 3)
    owners, found, words = word_buckets(texts, 10_000)
    assert owners.tolist() == [0, 0, 2] and words.tolist() == [2, 0, 1] and found[1] == found[2]
