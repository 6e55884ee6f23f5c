"""Draw the documents that look most like a target collection.

Every document gets an importance weight: how much likelier its words are in
the target texts than in the documents as a whole.  Words fall into a fixed
number of buckets by checksum, and each bucket has a whole-number gain, the
logarithm of its share in the target against its share in the documents.  A
document's weight is the sum of its words' gains.

The sums are taken on bits.  A document's bucket counts are written as planes
of one bit per bucket: the first holds the counts' ones, the next their twos,
and so on.  The gains are planes too, the last one negative.  A pair of planes
adds the number of bits they share, times a power of two, so the weight is
exact and costs the same for any document with equally large counts.

Noise from a hash of the document's id turns the highest scores into a weighted
draw without replacement that any run repeats.  Documents are sorted by score
across the cluster; a rank is a row's place in its sorted part plus the sizes of
the parts before.

Defined cases: a null text has no words, weight 0, and isn't drawn.  Rows that
repeat an id get ranks of their own; a null id hashes like an empty one.  Without
target texts, the target counts as having every bucket equally often.  An empty
table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_corpus_table, read_documents, stored
from altcredit.llm.ngrams import slices

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Gains are kept in thousandths.
SCALE = 1000

#: What each byte becomes: A-Z lose their case; digits, letters and bytes beyond ASCII stay; others are blanks.
_KEPT = np.array([b if chr(b).isdigit() or chr(b).islower() or b > 127 else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def word_buckets(texts: pa.Array, buckets: int, longest_run: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all runs of up to ``longest_run`` words: the text each is in, its bucket; and every text's number of words."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    clean = _KEPT[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(clean)]))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    words = split.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(full), owner[full.to_numpy(zero_copy_only=False)]
    owners, found, runs = [owner], [], words
    for size in range(1, longest_run + 1):
        if size > 1:
            inside = owner[size - 1 :] == owner[: len(owner) - size + 1]
            runs = pc.binary_join_element_wise(runs.slice(0, max(0, len(owner) - size + 1)), words.slice(size - 1), " ")
            owners.append(owner[: len(inside)][inside])
        coded = runs.dictionary_encode()
        bucket = np.array([zlib.crc32(w.encode()) % buckets for w in coded.dictionary.to_pylist()], np.int64)
        bucket = bucket[coded.indices.to_numpy()] if len(runs) else np.zeros(0, np.int64)
        found.append(bucket if size == 1 else bucket[inside])
    return np.concatenate(owners), np.concatenate(found), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest_run: int = 1) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(word_buckets(part.column("text"), buckets, longest_run)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    sums = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row per bucket
        found[row.bucket] = row.n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from its counts in the documents and in the target; every bucket counts once more than seen."""
    buckets = len(documents)
    all_documents, all_target = float(documents.sum() + buckets), float(target.sum() + buckets)
    return np.array([
        math.floor(SCALE * math.log((float(t) + 1) * all_documents / ((float(s) + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of all gains, one plane per power of two, and what each plane's bits are worth; the last is negative."""
    size = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(size, dtype=np.int64)
    planes = _packed((gains[None, :] & worth[:, None]) != 0)
    worth[-1] *= -1
    return planes, worth


def weigh(owners: np.ndarray, found: np.ndarray, texts: int, planes: np.ndarray, worth: np.ndarray, at_once: int = 2_000) -> np.ndarray:
    """The sum of gains over each text's buckets, from shared bits of count planes and gain planes."""
    width = planes.shape[1] * 64
    cells, counts = np.unique(owners * width + found, return_counts=True)
    weights = np.zeros(texts, np.int64)
    for power in range(int(counts.max(initial=0)).bit_length()):
        ones = cells[(counts >> power) & 1 == 1]
        rows, row = np.unique(ones // width, return_inverse=True)  # texts with anything in this plane
        for first in range(0, len(rows), at_once):
            a, b = np.searchsorted(row, [first, first + at_once])
            here = rows[first : first + at_once]
            bits = np.zeros((len(here), width), bool)
            bits[row[a:b] - first, ones[a:b] % width] = True
            held = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
            for plane, value in zip(planes, worth.tolist()):
                shared = np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64)
                weights[here] += shared * (value << power)
    return weights


def _noise(doc_id: Column, seed: int) -> Column:
    """Whole-number noise from a hash of the id, spread like the largest of many draws."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(SCALE)) * F.ln(-F.ln(share)))


def draw_like_target(
    documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, longest_run: int = 1, seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row; ``rank`` is null unless drawn.

    ``percent`` of the rows with at least ``min_words`` words are drawn.
    """
    counts = [bucket_counts(texts, col, buckets, longest_run) for texts, col in ((documents, text_col), (target, target_col))]
    planes, worth = gain_planes(bucket_gains(*counts))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owners, found, words = word_buckets(part.column("text"), buckets, longest_run)
                features = np.bincount(owners, minlength=part.num_rows)
                weight = weigh(owners, found, part.num_rows, planes, worth)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(features), pa.array(words >= min_words), pa.array(weight)],
                    names=["doc_id", "n_features", "long_enough", "weight"])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    weighed = texts.mapInArrow(weights, f"doc_id {id_type}, n_features long, long_enough boolean, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)))  # sorting reads it twice

    order = [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")]
    # This id holds the number of the part and, in its lower 33 bits, the place in it.
    ordered = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.count_if("long_enough")).collect())  # one row per part
    before, starts, candidates = 0, [], 0
    for number, rows, eligible in sizes:
        starts.append((number, before))
        before, candidates = before + rows, candidates + eligible
    starts = F.broadcast(documents.sparkSession.createDataFrame(starts, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (
        ordered.withColumn("part", part).join(starts, "part")
        .select("doc_id", "n_features", "weight", "score", F.when(rank <= candidates * percent // 100, rank).alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark texts, and its rank if it is drawn."""
    return draw_like_target(read_documents(spark, source_dir), read_corpus_table(spark, source_dir, "benchmark"))
