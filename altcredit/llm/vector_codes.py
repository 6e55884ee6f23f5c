"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts, and the parts of each position share a codebook.
Codebooks improve in rounds: parts go to their nearest entry, entries move to the
mean of their parts.

A round compares two trees.  Blocks of vectors are sorted once into trees over
their parts, which keep every node's box, size and sum, and are stored; the
entries form a small tree too.  The search goes down both at once.  Distances
between two boxes bound those of all that is inside, so an entry node that is
farther than another can ever be drops out.  Once one entry is left, the whole
node goes to it, by its stored sum.  The parts of leaves with several entries
left are compared one by one.  Everything is in whole numbers, so results don't
depend on how rows are dealt, and only sums for each entry reach the driver.

Defined cases: vectors that are null, or hold a null or non-finite component,
are dropped.  So are those that can't be cut, or have another length than the
one with the smallest id.  Ties go to the lower entry.  Components count up to
131,072 in size.  Fewer vectors than entries make as many entries.  Rows that
repeat an id are coded one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_corpus_table, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Whole-number steps in a component of 1.
STEPS = 4096
LARGEST = 2**29
#: Vectors in a tree, and the fewest in a leaf.
BLOCK = 4096
LEAF = 8


def whole_numbers(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (rows) as whole numbers: position, vector, component."""
    steps = np.clip(np.floor(STEPS * values.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    return np.ascontiguousarray(steps.reshape(len(steps), parts, -1).swapaxes(0, 1))


@dataclass
class Tree:
    """A binary tree over points.  Node 0 is the root; node i has the children 2i + 1 and 2i + 2."""

    order: np.ndarray  # points, so that each node's lie together
    low: np.ndarray  # node, component
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def depth(points: int, leaf: int) -> int:
        return max(0, (points // leaf).bit_length() - 1)

    @staticmethod
    def bounds(points: int, depth: int) -> np.ndarray:
        """Start and end of every node's points."""
        ends = [np.arange(2**level + 1) * points // 2**level for level in range(depth + 1)]
        return np.concatenate([np.stack([e[:-1], e[1:]], axis=1) for e in ends])

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int) -> Tree:
        """Cut every node in half across its widest side until leaves hold less than twice ``leaf`` points."""
        depth, order, boxes = cls.depth(len(points), leaf), np.arange(len(points)), []
        for level in range(depth + 1):
            ends = np.arange(2**level + 1) * len(points) // 2**level
            low, high = np.minimum.reduceat(points[order], ends[:-1]), np.maximum.reduceat(points[order], ends[:-1])
            boxes.append((low, high, np.add.reduceat(points[order], ends[:-1])))
            if level < depth:
                node = np.repeat(np.arange(2**level), np.diff(ends))
                order = order[np.lexsort((points[order, (high - low).argmax(axis=1)[node]], node))]
        return cls(order, *(np.concatenate(b) for b in zip(*boxes)))


def nearest(points: np.ndarray, entries: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The nearest of each point's ``allowed`` entries, the lower of equals."""
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return np.where(allowed, apart, np.iinfo(np.int64).max).argmin(axis=1)


def assign(points: np.ndarray, tree: Tree, leaf: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes that go to one entry as a whole, those entries, and the other points' entries (-1 for points of whole nodes)."""
    other = Tree.grow(entries, 1)
    bounds, held = Tree.bounds(len(points), Tree.depth(len(points), leaf)), Tree.bounds(len(entries), Tree.depth(len(entries), 1))
    first_leaf, first_entry = len(bounds) // 2, len(held) // 2
    whole, to, single = [], [], np.full(len(points), -1)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(node):
        gap = np.maximum(0, np.maximum(other.low[entry] - tree.high[node], tree.low[node] - other.high[entry]))
        reach = np.maximum(other.high[entry] - tree.low[node], tree.high[node] - other.low[entry])
        best = np.full(len(bounds), np.iinfo(np.int64).max)
        np.minimum.at(best, node, (reach**2).sum(axis=1))
        near = (gap**2).sum(axis=1) <= best[node]
        node, entry = node[near], entry[near]

        size = held[entry, 1] - held[entry, 0]
        left = np.bincount(node, size, len(bounds))[node]
        whole.append(node[left == 1])
        to.append(other.order[held[entry[left == 1], 0]])
        node, entry = node[left > 1], entry[left > 1]

        split = np.zeros(len(bounds), bool)
        split[node[entry < first_entry]] = True  # nodes with entry nodes to go down yet
        last = (node >= first_leaf) & ~split[node]
        if last.any():
            leaves, row = np.unique(node[last], return_inverse=True)
            allowed = np.zeros((len(leaves), len(entries)), bool)
            for within in range(int((held[first_entry:, 1] - held[first_entry:, 0]).max())):
                at = held[entry[last], 0] + within
                inside = at < held[entry[last], 1]
                allowed[row[inside], other.order[at[inside]]] = True
            sizes = bounds[leaves, 1] - bounds[leaves, 0]
            at = np.arange(sizes.sum()) + np.repeat(bounds[leaves, 0] - np.cumsum(sizes) + sizes, sizes)
            at = tree.order[at]
            single[at] = nearest(points[at], entries, np.repeat(allowed, sizes, axis=0))
            node, entry = node[~last], entry[~last]

        node, entry = _children(node, entry, first_leaf)
        entry, node = _children(entry, node, first_entry)
    return np.concatenate(whole), np.concatenate(to), single


def _children(node: np.ndarray, pair: np.ndarray, first_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace nodes by their children, each with the same ``pair``; leaves stay."""
    inner = node < first_leaf
    return np.concatenate([node[~inner], 2 * node[inner] + 1, 2 * node[inner] + 2]), np.concatenate([pair[~inner], pair[inner], pair[inner]])


TREES = "points int, vectors binary, orders binary, boxes binary, sums binary"


def _plant(parts: int, leaf: int):
    """Turn batches of vectors into blocks with a tree for each position."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                values = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
                vectors = whole_numbers(values, parts)
                trees = [Tree.grow(v, leaf) for v in vectors]
                packed = [
                    vectors.astype(np.int32), np.stack([t.order for t in trees]).astype(np.int32),
                    np.stack([[t.low, t.high] for t in trees]).astype(np.int32), np.stack([t.sums for t in trees])]
                kept = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(c)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([block.num_rows], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in packed)],
                    names=["vec_id", "label", "points", "vectors", "orders", "boxes", "sums"])

    return plant


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray, list[Tree]]]:
    """Row number, vectors and trees of every block."""
    for i, row in enumerate(batch.select(["points", "vectors", "orders", "boxes", "sums"]).to_pylist()):
        vectors = np.frombuffer(row["vectors"], np.int32).reshape(parts, row["points"], -1).astype(np.int64)
        width = vectors.shape[2]
        orders = np.frombuffer(row["orders"], np.int32).reshape(parts, -1)
        boxes = np.frombuffer(row["boxes"], np.int32).reshape(parts, 2, -1, width).astype(np.int64)
        sums = np.frombuffer(row["sums"], np.int64).reshape(parts, -1, width)
        yield i, vectors, [Tree(o, *b, s) for o, b, s in zip(orders, boxes, sums)]


def _sum_up(codebooks: np.ndarray, leaf: int):
    """Number and sum of the parts nearest to each entry, one total for a task."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, vectors, trees in _blocks(batch, parts):
                for mine, points, tree, book in zip(total, vectors, trees, codebooks):
                    whole, to, single = assign(points, tree, leaf, book)
                    bounds = Tree.bounds(len(points), Tree.depth(len(points), leaf))[whole]
                    alone = np.flatnonzero(single >= 0)
                    np.add.at(mine, to, np.column_stack([tree.sums[whole], bounds[:, 1] - bounds[:, 0]]))
                    np.add.at(mine, single[alone], np.column_stack([points[alone], np.ones(len(alone), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "n"])

    return sum_up


def _name(codebooks: np.ndarray, leaf: int):
    """Code and error of every vector."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for batch in batches:
            for row, vectors, trees in _blocks(batch, parts):
                codes, error = np.empty((vectors.shape[1], parts), np.uint8), np.zeros(vectors.shape[1], np.int64)
                for position, (points, tree, book) in enumerate(zip(vectors, trees, codebooks)):
                    whole, to, code = assign(points, tree, leaf, book)
                    bounds = Tree.bounds(len(points), Tree.depth(len(points), leaf))[whole]
                    for (start, end), entry in zip(bounds.tolist(), to.tolist()):
                        code[tree.order[start:end]] = entry
                    codes[:, position] = code
                    error += ((points - book[code]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                texts = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values, pa.array(texts), pa.array(error)],
                    names=["vec_id", "label", "code", "error"])

    return name


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, leaf: int = LEAF,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector, and the codebooks: position, entry, component.

    Codebooks start as the parts of the vectors with the smallest ids; at most 256 entries fit a code.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0) & finite
    rows = vectors.filter(F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = rows.orderBy("vec_id", "vector").limit(1).collect()
    rows = rows.filter(F.size("vector") == (len(first[0].vector) if first else 0))
    start = rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    types = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    if not start:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    codebooks = whole_numbers(np.array([r.vector for r in start]), parts)

    trees = stored(rows.mapInArrow(_plant(parts, leaf), f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, {TREES}"))
    for _ in range(rounds):
        cells = trees.drop("vec_id", "label").mapInArrow(_sum_up(codebooks, leaf), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        total = np.zeros(codebooks.size + codebooks[..., 0].size, np.int64)
        for row in cells.collect():  # one row per component of an entry
            total[row.cell] = row.n
        total = total.reshape(*codebooks.shape[:2], -1)
        count = total[..., -1:]
        codebooks = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)
    coded = trees.select("vec_id", "label", "points", "vectors", "orders", "boxes", "sums").mapInArrow(
        _name(codebooks, leaf), f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    return coded, codebooks


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's error, and a checksum of the codebooks."""
    coded, codebooks = compress(read_corpus_table(spark, source_dir, "embeddings"))
    coded = stored(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
