"""Exact path-dependent Shapley attributions for a boosted-tree model.

For a tree and a set S of known inputs, the expected leaf value follows the
row's branch at splits on inputs in S and averages both branches, weighted
by their training cover, at every other split.  A leaf's share of that
expectation is a product over the distinct inputs on its path:
``a_f`` (1 if the row satisfies every split on f, else 0) when f is known,
``b_f`` (the product of cover ratios on f's splits) when it is not.  For
such a product game the Shapley value of input i is

    v * (a_i - b_i) * sum_s  s! (m-s-1)! / m!  * e_s(others)

where ``e_s`` sums, over the size-s subsets of the other inputs on the
path, the products of their ``a`` with the remaining ones' ``b``.  Summed
over leaves and trees (times the tree weights) this is the exact Shapley
value of the ensemble margin, and ``base + sum = margin`` holds.

A leaf's values depend on a row only through the set of inputs whose splits
the row satisfies.  So they are worked out once per leaf and set, and a row
adds up one entry per leaf.

The tree table is bounded by the model (rounds x 2^(depth+1) nodes), so it
is shipped to the tasks; users are streamed through ``mapInPandas`` in
small NumPy blocks, never collected.
"""

from __future__ import annotations

from math import factorial
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config

BLOCK_ROWS = 256


def read_tree_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """Node table of a saved tree-ensemble model; the model's rounds and depth bound its size."""
    return spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.split.numCategories").alias("categories"),
    ).toPandas()


def leaf_table(nodes: pd.DataFrame, tree_weights, slots: int = config.GBT_DEPTH):
    """Per leaf: weighted value, and per path slot the input, cover ratio and split tests.

    Returns arrays ``value (L)``, ``slot_feature (L, slots)`` (-1 when
    unused), ``ratio (L, slots)``, ``split_feature / split_threshold /
    split_left / split_slot (L, depth)`` with -1 features for unused steps.
    """
    if (nodes["categories"].fillna(-1) > 0).any():
        raise ValueError("categorical splits are not supported")
    leaves = []
    for tree_id, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        children = {int(c) for c in tree["left"] if c >= 0} | {int(c) for c in tree["right"] if c >= 0}
        root = next(i for i in by_id if i not in children)
        weight = float(tree_weights[int(tree_id)])
        stack = [(root, [])]
        while stack:
            node_id, path = stack.pop()
            node = by_id[node_id]
            if node.left < 0:
                leaves.append((weight * float(node.prediction), path))
                continue
            for child, goes_left in ((int(node.left), True), (int(node.right), False)):
                ratio = float(by_id[child].cover) / float(node.cover) if node.cover else 0.0
                stack.append((child, path + [(int(node.feature), float(node.threshold), goes_left, ratio)]))
    depth = max([len(p) for _, p in leaves] + [1])
    slots = max(slots, depth)
    n_leaves = len(leaves)
    value = np.zeros(n_leaves)
    slot_feature = np.full((n_leaves, slots), -1, dtype=np.int64)
    ratio = np.ones((n_leaves, slots))
    split_feature = np.full((n_leaves, depth), -1, dtype=np.int64)
    split_threshold = np.zeros((n_leaves, depth))
    split_left = np.zeros((n_leaves, depth), dtype=bool)
    split_slot = np.zeros((n_leaves, depth), dtype=np.int64)
    for li, (v, path) in enumerate(leaves):
        value[li] = v
        order: list[int] = []
        for j, (f, t, left, r) in enumerate(path):
            if f not in order:
                order.append(f)
            s = order.index(f)
            slot_feature[li, s] = f
            ratio[li, s] *= r
            split_feature[li, j], split_threshold[li, j], split_left[li, j], split_slot[li, j] = f, t, left, s
    return value, slot_feature, ratio, split_feature, split_threshold, split_left, split_slot


def leaf_shares(table, n_inputs: int) -> np.ndarray:
    """What each leaf adds to every attribution and, last, to the margin, by the inputs whose splits a row satisfies.

    Shape ``(L, 2^m, n_inputs + 1)`` for at most ``m`` inputs on a path; bit
    ``s`` of the second index stands for the leaf's slot ``s``.  The tree path
    and the number of inputs bound ``m``, so the table is as small as the model.
    """
    value, slot_feature, ratio = table[:3]
    m = max(int((slot_feature >= 0).sum(axis=1).max()), 1)
    a = ((np.arange(2 ** m) >> np.arange(m)[:, None]) & 1).astype("float64")[None]
    b = ratio[:, :m, None]
    leaves = np.arange(len(value))
    weights = [factorial(s) * factorial(m - s - 1) / factorial(m) for s in range(m)]
    shares = np.zeros((len(value), 2 ** m, n_inputs + 1))
    for i in range(m):
        coef = [np.ones((len(value), 2 ** m))]
        for j in range(m):
            if j == i:
                continue
            aj, bj = a[:, j], b[:, j]
            coef = [coef[0] * bj, *(coef[s] * bj + coef[s - 1] * aj for s in range(1, len(coef))), coef[-1] * aj]
        mix = sum(w * c for w, c in zip(weights, coef))
        present = slot_feature[:, i] >= 0
        shares[leaves[present], :, slot_feature[present, i]] = (value[:, None] * (a[:, i] - b[:, i]) * mix)[present]
    shares[:, -1, -1] = value
    return shares


def shapley_block(x: np.ndarray, table, shares: np.ndarray):
    """(attributions (n, n_inputs), margin (n,), base) for a block of rows, from :func:`leaf_shares`."""
    value, _, ratio, split_feature, split_threshold, split_left, split_slot = table
    n_leaves, cases, width = shares.shape
    columns = np.ascontiguousarray(x.T)
    case = np.full((n_leaves, len(x)), cases - 1, dtype=np.int32)
    for f, threshold, left, slot in zip(split_feature.T, split_threshold.T, split_left.T, split_slot.T):
        fails = ((columns[f] <= threshold[:, None]) != left[:, None]) & (f >= 0)[:, None]
        case &= ~(fails * (1 << slot).astype(np.int32)[:, None])
    total = np.zeros((len(x), width))
    for share, known in zip(shares, case):
        total += share[known]
    return total[:, :-1], total[:, -1], float((value * ratio.prod(axis=1)).sum())


def explain(rows: DataFrame, inputs: list[str], table, spark: SparkSession) -> DataFrame:
    """Long table ``user_id, feature, attribution, base_value`` for every row."""
    shipped = spark.sparkContext.broadcast(table)
    names = list(inputs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = shipped.value
        shares = leaf_shares(tab, len(names))
        for pdf in batches:
            for start in range(0, len(pdf), BLOCK_ROWS):
                part = pdf.iloc[start:start + BLOCK_ROWS]
                x = part[names].to_numpy(dtype="float64")
                phi, _, base = shapley_block(x, tab, shares)
                # Equal users in different blocks may differ in the last bits, which must not turn a sign.
                phi = np.round(phi, 12) + 0.0
                yield pd.DataFrame({
                    "user_id": np.repeat(part["user_id"].to_numpy(dtype=object), len(names)),
                    "feature": np.tile(np.array(names, dtype=object), len(part)),
                    "attribution": phi.ravel(),
                    "base_value": np.full(len(part) * len(names), base),
                })

    src = rows.select("user_id", *[F.col(c).cast("double").alias(c) for c in names])
    return src.mapInPandas(run, "user_id string, feature string, attribution double, base_value double")


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Mean |attribution| per input, rank 1 for the largest, ties by name."""
    per = attributions.groupBy("feature").agg(F.round(F.avg(F.abs("attribution")), 6).alias("mean_abs_attribution"))
    # One row per model input: the ranking window sees a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_attribution"), "feature"))
    return per.select("feature", "mean_abs_attribution", rank.cast("int").alias("importance_rank"))


def top_factors(attributions: DataFrame, k: int = 4) -> DataFrame:
    """Each user's k inputs with the largest |attribution|, ties by name."""
    w = Window.partitionBy("user_id").orderBy(F.desc(F.abs("attribution")), "feature")
    ranked = attributions.withColumn("factor_rank", F.row_number().over(w)).filter(F.col("factor_rank") <= k)
    return ranked.select(
        "user_id", F.col("factor_rank").cast("int"), "feature", "attribution",
        F.when(F.col("attribution") > 0, "strength").otherwise("improve").alias("direction"),
    )
