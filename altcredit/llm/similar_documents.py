"""Join documents whose sets of word n-grams overlap.

Two texts are linked when the Jaccard similarity of their sets of five-word
runs is at least 0.8.  Minima of random hash functions over a text's n-grams
are put into bands, and texts that agree in a whole band are compared.  The
numbers of bands and rows follow from the wanted recall at the threshold.

1. Texts with equal n-gram sets become one node, so copies cost nothing more.
2. Nodes that share a band get linked to the band's first node, never to each
   other; connected nodes form a neighbourhood.
3. Neighbourhoods are compared on full n-gram sets in blocks of bounded size.
   A block returns one row per node: its links, and its group in the block.

Defined cases: a text of one to four words is one n-gram; a text without
words, or a row without id, links to nothing.  Rows that repeat an id are
compared by their own texts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.groups import connected_groups
from altcredit.llm.inputs import read_documents, stored
from altcredit.llm.ngrams import hashed_ngrams, mixed, odd_numbers, slices

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 256
#: Nodes, and their n-grams in all, per side of a compared block.
BLOCK_NODES, BLOCK_GRAMS = 400, 2_000_000
#: N-grams compared at once within a block.
BLOCK_COLUMNS = 4096


def bands_and_rows(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most selective banding that finds a pair at the threshold with probability ``recall``.

    Raises an error where ``max_hashes`` can't reach it.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        agree = threshold**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError(f"a recall of {recall} at a similarity of {threshold} takes more than {max_hashes} hashes")
    return best


def _sketches(documents: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``set_a``, ``set_b``, ``grams`` (identify the n-gram set) and the ``bands`` of every row."""
    factors, offsets = odd_numbers(bands * rows, 17), odd_numbers(bands * rows, 18)
    band_weights = odd_numbers(rows, 19)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1_000_000):
                grams, bounds = hashed_ngrams(part.column("text"), words)
                full = np.flatnonzero(np.diff(bounds))
                found = np.zeros((part.num_rows, bands), np.uint64)
                ids = np.zeros((part.num_rows, 3), np.uint64)
                if len(full):
                    starts = bounds[full]
                    minima = np.empty((bands * rows, len(full)), np.uint64)
                    for i in range(bands * rows):
                        np.minimum.reduceat(grams * factors[i] + offsets[i], starts, out=minima[i])
                    banded = (minima.reshape(bands, rows, -1) * band_weights[None, :, None]).sum(axis=1, dtype=np.uint64)
                    found[full] = mixed(banded).T
                    for i in full:
                        once = np.unique(grams[bounds[i] : bounds[i + 1]])
                        ids[i] = once.sum(dtype=np.uint64), mixed(once * factors[0]).sum(dtype=np.uint64), len(once)
                values = pa.array(found.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands), values)
                signed = ids.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(signed[:, k].copy()) for k in range(3)), lists],
                    names=["doc_id", "set_a", "set_b", "grams", "bands"])

    return documents.mapInArrow(sketch, "doc_id long, set_a long, set_b long, grams long, bands array<long>")


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes that share a band with another."""
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    first = banded.groupBy("band", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return connected_groups(banded.join(first, ["band", "value"]).select(F.col("node").alias("a"), F.col("first").alias("b")))


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    owners, column = owners[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        held = np.zeros((len(sets), min(BLOCK_COLUMNS, int(shared.sum()) - start)), np.float32)
        held[owners[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def _compare(threshold: float, words: int):
    """Compare the nodes of each block; blocks arrive one after the other."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part in slices(batch):
                grams, bounds = hashed_ngrams(part.column("text"), words)
                keys = [part.column(c).to_pylist() for c in ("root", "low", "high", "chunk", "node", "copies", "set_a")]
                for i, key in enumerate(zip(*keys)):
                    once = np.unique(grams[bounds[i] : bounds[i + 1]])
                    if once.sum(dtype=np.uint64).astype(np.int64) == key[-1]:  # else another text of the same id
                        yield key, once

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), block in groupby(rows(batches), key=lambda r: r[0][:3]):
            members = {key[4]: (key, once) for key, once in block}
            nodes = np.array(sorted(members), np.int64)
            chunk = np.array([members[n][0][3] for n in nodes.tolist()])
            copies = np.array([members[n][0][5] for n in nodes.tolist()], np.int64)
            linked = _similar([members[n][1] for n in nodes.tolist()], threshold)
            np.fill_diagonal(linked, False)
            if low != high:
                linked &= chunk[:, None] != chunk[None, :]
            root = np.arange(len(nodes))
            while True:
                least = np.minimum(root, np.where(linked, root[None, :], len(nodes)).min(axis=1))
                least = least[least]
                if (least == root).all():
                    break
                root = least
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[root]), pa.array(linked @ copies)], names=["a", "b", "links"])

    return compare


def link_similar(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL,
) -> DataFrame:
    """For every row its ``class_id`` (smallest id of its linked group) and its number of ``links``."""
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, words, *bands_and_rows(threshold, recall)))
    same_set = ["set_a", "set_b", "grams"]
    nodes = stored(
        sketches.filter("grams > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), *same_set, F.col("first.doc_id").alias("doc_id"),
                F.col("first.bands").alias("bands"), "copies")
    )
    near = stored(_neighbourhoods(nodes))
    size = F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("grams") / BLOCK_GRAMS)
    chunks = near.join(nodes.select("node", "grams"), "node").groupBy("root").agg(F.ceil(size).cast("int").alias("chunks"))
    blocks = (
        near.join(chunks, "root").join(nodes.drop("bands", "set_b", "grams"), "node")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    key = ["root", "low", "high"]
    compared = stored(
        texts.join(blocks, "doc_id").withColumn("other", other)
        .select("root", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                "chunk", "node", "copies", "set_a", "text")
        .repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(_compare(threshold, words), "a long, b long, links long")
    )
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = connected_groups(compared.select("a", "b"))
    placed = (
        nodes.drop("bands").join(links, "node", "left").join(groups, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    named = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = placed.join(named, "root").select(*same_set, "class_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = sketches.drop("bands").join(known, same_set, "left")
    has_id = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", F.when(has_id, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(has_id, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("links"))


def drop_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one document (id) of every linked group, the one with the smallest id; columns unchanged."""
    linked = link_similar(documents, id_col, text_col)
    gone = (
        linked.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("class_id")).alias("stays")).filter("NOT stays")
        .select(F.col("doc_id").alias("_gone"))
    )
    return documents.join(gone, documents[id_col].cast("long") == F.col("_gone"), "left_anti")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and the number of documents it is linked to."""
    return link_similar(read_documents(spark, source_dir))
