"""Tree attributions against a brute-force Shapley enumeration and Spark's margin."""

from itertools import combinations
from math import factorial
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from altcredit.operators import attribution

INPUTS = ["a", "b", "c"]


def _expected(nodes, tree_id, x, known):
    """Path-dependent expectation of one tree given the known inputs."""
    tree = nodes[nodes.treeID == tree_id]
    by_id = {int(r.id): r for r in tree.itertuples(index=False)}
    children = {int(c) for c in tree.left if c >= 0} | {int(c) for c in tree.right if c >= 0}
    root = next(i for i in by_id if i not in children)

    def walk(i):
        n = by_id[i]
        if n.left < 0:
            return n.prediction
        left, right = by_id[int(n.left)], by_id[int(n.right)]
        if int(n.feature) in known:
            return walk(int(n.left)) if x[int(n.feature)] <= n.threshold else walk(int(n.right))
        return (left.cover * walk(int(n.left)) + right.cover * walk(int(n.right))) / n.cover

    return walk(root)


def _brute_force(nodes, weights, x, m):
    def v(s):
        return sum(w * _expected(nodes, t, x, set(s)) for t, w in enumerate(weights))

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in combinations(others, size):
                w = factorial(size) * factorial(m - size - 1) / factorial(m)
                phi[i] += w * (v(s + (i,)) - v(s))
    return phi, v(())


def test_shapley_matches_enumeration_and_margin(spark):
    rng = np.random.default_rng(5)
    n = 300
    x = rng.integers(0, 6, size=(n, 3)).astype(float)
    y = ((x[:, 0] + 2 * x[:, 1] - x[:, 2] + rng.normal(size=n)) > 4).astype(float)
    pdf = pd.DataFrame({"user_id": [f"u{i}" for i in range(n)], "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "label": y})
    df = spark.createDataFrame(pdf)
    feats = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(df)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(feats)
    path = os.path.join(tempfile.mkdtemp(prefix="gbt-"), "model")
    model.write().overwrite().save(path)
    nodes = attribution.read_tree_nodes(spark, path)
    table = attribution.leaf_table(nodes, model.treeWeights)
    got = attribution.explain(df, INPUTS, table, spark).toPandas()
    margins = model.transform(feats).select("user_id", vector_to_array("rawPrediction")[1].alias("m")).toPandas()
    margin = dict(zip(margins.user_id, margins.m))
    sums = got.groupby("user_id").agg(total=("attribution", "sum"), base=("base_value", "first"))
    for uid, row in sums.iterrows():
        assert abs(row.base + row.total - margin[uid]) < 1e-6
    for i in range(0, n, 37):
        phi, base = _brute_force(nodes, model.treeWeights, x[i], 3)
        mine = got[got.user_id == f"u{i}"].set_index("feature").loc[INPUTS, "attribution"].to_numpy()
        assert np.allclose(mine, phi, atol=1e-9)
        assert abs(sums.loc[f"u{i}", "base"] - base) < 1e-9


def test_leaf_values_are_worked_out_before_any_row():
    # One split: a quarter of the training rows went left to 2, the others right to -2.
    nodes = pd.DataFrame(
        [(0, 0, 0.0, 4.0, 1, 2, 1, 1.0, -1), (0, 1, 2.0, 1.0, -1, -1, -1, 0.0, -1), (0, 2, -2.0, 3.0, -1, -1, -1, 0.0, -1)],
        columns=["treeID", "id", "prediction", "cover", "left", "right", "feature", "threshold", "categories"])
    table = attribution.leaf_table(nodes, [1.0])
    shares = attribution.leaf_shares(table, 2)
    assert shares.shape == (2, 2, 3)
    phi, margin, base = attribution.shapley_block(np.array([[9.0, 0.0], [9.0, 5.0]]), table, shares)
    assert phi.tolist() == [[0.0, 3.0], [0.0, -1.0]] and margin.tolist() == [2.0, -2.0] and base == -1.0


def test_importance_and_top_factors(spark):
    rows = [("u1", "a", 0.5, 0.0), ("u1", "b", -0.7, 0.0), ("u1", "c", 0.5, 0.0),
            ("u2", "a", -0.1, 0.0), ("u2", "b", 0.1, 0.0), ("u2", "c", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "user_id string, feature string, attribution double, base_value double")
    imp = {r.feature: (r.mean_abs_attribution, r.importance_rank) for r in attribution.feature_importance(df).collect()}
    assert imp == {"b": (0.4, 1), "a": (0.3, 2), "c": (0.25, 3)}
    top = attribution.top_factors(df, k=2).orderBy("user_id", "factor_rank").collect()
    assert [(r.user_id, r.feature, r.direction) for r in top] == [
        ("u1", "b", "improve"), ("u1", "a", "strength"), ("u2", "a", "improve"), ("u2", "b", "strength"),
    ]
