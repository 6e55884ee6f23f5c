"""Choosing the size of a boosted-tree model on held-back users.

Boosting only adds trees, so the first k trees of a long run are the model of
k rounds.  One fit per depth therefore serves every number of rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit.operators.models import auc


def validation_flag(user_id: Column, percent: int = 20) -> Column:
    """True for about ``percent`` % of users, fixed by the id and independent of the hold-out."""
    return F.pmod(F.xxhash64(user_id, F.lit("validation")), F.lit(100)) < percent


def leaf_values(nodes: pd.DataFrame, tree_weights: list[float]) -> np.ndarray:
    """Weighted value of every leaf by tree and place; leaves count from the left, as node ids do."""
    leaves = nodes[nodes["left"] < 0].sort_values(["treeID", "id"])
    places = leaves.groupby("treeID").cumcount()
    values = np.zeros((len(tree_weights), places.max() + 1))
    values[leaves["treeID"], places] = leaves["prediction"] * np.asarray(tree_weights)[leaves["treeID"]]
    return values


def margins_by_rounds(rows: DataFrame, model: GBTClassificationModel, nodes: pd.DataFrame, rounds: tuple[int, ...]) -> DataFrame:
    """``rows`` with ``margin_<k>``, the margin after the first k trees, for each k of ``rounds``."""
    values, last = leaf_values(nodes, model.treeWeights), np.array(rounds) - 1
    trees = np.arange(len(values))

    @F.pandas_udf("array<double>")
    def margins(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return pd.Series([], dtype=object)
        found = values[trees, np.stack(leaves.to_numpy()).astype(int)]
        return pd.Series(list(found.cumsum(axis=1)[:, last]))

    scored = model.copy().setLeafCol("_leaves").transform(rows)
    staged = scored.select(*rows.columns, margins(vector_to_array("_leaves")).alias("_margins"))
    return staged.select(*rows.columns, *(F.col("_margins")[i].alias(f"margin_{k}") for i, k in enumerate(rounds)))


def areas(scored: DataFrame, columns: list[str]) -> list[float | None]:
    """Area under the ROC curve of each column; None where a label is missing."""
    if scored.select("label").distinct().count() < 2:
        return [None] * len(columns)
    return [auc(scored, c) for c in columns]
