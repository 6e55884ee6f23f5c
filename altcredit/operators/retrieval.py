"""Lesson retrieval: lexical embeddings, a cell index and top-k search.

Search compares tiles: up to ``TILE`` passages of one cell with up to ``QUERIES``
queries.  A tile returns its best ``k`` passages per query, and these are merged
per query.  A task so holds one tile whatever the size of the corpus, and there
is one way at every size; an exact search is one with a single cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config

#: Passages and queries that one task compares.
TILE = 8192
QUERIES = 8192
HIT_SCHEMA = "query_id string, rank int, chunk_id string, similarity double"


def embed_text(df: DataFrame, id_col: str, text_col: str, num_features: int = 1 << 12) -> DataFrame:
    """Lexical unit vector per text: tf-idf over letter/digit tokens, L2-normalised.

    Tokens are maximal runs of letters or digits, lower-cased.  Hashing the
    terms keeps the mapping fixed and independent of partitioning; document
    frequencies are counted over the rows of ``df``.  A text without tokens
    gets the zero vector.
    """
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0),
    ])
    src = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    model = pipe.fit(src)
    return model.transform(src).select(id_col, vector_to_array("_unit").alias("embedding"))


def build_index(vectors: DataFrame, id_col: str = "chunk_id", nlist: int = config.INDEX_CELLS,
                seed: int = config.SEED) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``min(nlist, n)`` k-means cells.

    Returns the (id, cell) table and the centroid matrix (``nlist`` rows).
    k-means runs to convergence (zero tolerance), so each centroid is the
    mean of its cell and every vector sits in its nearest cell.
    """
    n = vectors.count()
    k = max(1, min(nlist, n))
    feats = vectors.select(id_col, array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    if n == 0:
        return vectors.select(id_col, F.lit(0).alias("cell")), np.zeros((0, 0))
    if k == 1:
        mean = feats.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"].toArray()
        return vectors.select(id_col, F.lit(0).alias("cell")), mean.reshape(1, -1)
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, featuresCol="features", predictionCol="cell").fit(feats)
    cells = model.transform(feats).select(id_col, F.col("cell").cast("int"))
    return cells, np.array(model.clusterCenters())


def _unit_rows(vecs: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vecs, axis=1, keepdims=True)
    return vecs / np.where(norms > 0, norms, 1.0)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy()).astype("float64")


def best_passages(queries: pd.DataFrame, passages: pd.DataFrame, k: int, at_once: int = 256) -> pd.DataFrame:
    """The ``k`` passages most similar to each query, ties by ``chunk_id``."""
    found: dict[str, list] = {"query_id": [], "chunk_id": [], "similarity": []}
    if len(queries) and len(passages):
        passages = passages.sort_values("chunk_id", kind="stable")
        ids, vectors, k = passages["chunk_id"].to_numpy(dtype=object), _unit_rows(_matrix(passages["embedding"])), min(k, len(passages))
        for start in range(0, len(queries), at_once):
            part = queries.iloc[start : start + at_once]
            similarity = _unit_rows(_matrix(part["embedding"])) @ vectors.T
            least = -np.partition(-similarity, k - 1, axis=1)[:, k - 1 : k]
            row, column = np.nonzero(similarity >= least)  # more than k where values tie
            order = np.lexsort((column, -similarity[row, column], row))
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < k], column[place < k]
            found["query_id"] += part["query_id"].to_numpy(dtype=object)[row].tolist()
            found["chunk_id"] += ids[column].tolist()
            found["similarity"] += similarity[row, column].tolist()
    return pd.DataFrame({name: pd.Series(values, dtype=float if name == "similarity" else object) for name, values in found.items()})


def _nearest_cells(centroids: np.ndarray, nprobe: int, at_once: int = 256):
    """The numbers of the ``nprobe`` cells whose centroids are nearest, ties to the lower cell."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(vectors), at_once):
            apart = ((_matrix(vectors[start : start + at_once])[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
            found += np.argsort(apart, axis=1, kind="stable")[:, :nprobe].astype("int32").tolist()
        return pd.Series(found)

    return nearest


def retrieve(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = config.TOP_K,
    cells: DataFrame | None = None,
    centroids: np.ndarray | None = None,
    nprobe: int | None = None,
    tile: int = TILE,
    queries_at_once: int = QUERIES,
) -> DataFrame:
    """Top-k passages per query by cosine similarity; ties by ``chunk_id``.

    ``queries`` has ``query_id, embedding``; ``corpus`` has ``chunk_id,
    embedding``.  With ``cells``/``centroids``/``nprobe`` only passages in
    the ``nprobe`` cells whose centroids are nearest the query (Euclidean,
    ties to the lower cell) are candidates; ``nprobe`` equal to the number
    of cells is exact.  Fewer than ``k`` candidates give fewer rows.
    """
    probed = cells is not None and centroids is not None and nprobe is not None
    passages = corpus.select("chunk_id", F.col("embedding").cast("array<double>").alias("embedding"))
    passages = passages.join(cells, "chunk_id") if probed else passages.withColumn("cell", F.lit(0))
    visits = _nearest_cells(np.asarray(centroids, "float64"), nprobe)("embedding") if probed else F.array(F.lit(0))
    asked = queries.select("query_id", F.col("embedding").cast("array<double>").alias("embedding"))

    tiles = passages.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    blocks = -(-queries.count() // queries_at_once)
    if not blocks:
        return queries.sparkSession.createDataFrame([], HIT_SCHEMA)
    key = ["cell", "tile", "block"]
    passages = passages.join(tiles, "cell").select(
        "chunk_id", "embedding", "cell", F.pmod(F.xxhash64("chunk_id"), "tiles").cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.withColumn("cell", F.explode(visits)).join(tiles, "cell").select(
        "query_id", "embedding", "cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    found = asked.groupBy(*key).cogroup(passages.groupBy(*key)).applyInPandas(
        lambda left, right: best_passages(left, right, k), "query_id string, chunk_id string, similarity double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("similarity"), "chunk_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "chunk_id", "similarity")


def build_prompts(questions: DataFrame, hits: DataFrame, passages: DataFrame,
                  reading_level: str = "medium") -> DataFrame:
    """Retrieved context in rank order and a prompt for a separate text generator.

    ``questions`` has ``message_id, question``; ``hits`` has ``message_id,
    rank, chunk_id``; ``passages`` has ``chunk_id, text``.  Reading levels are
    low, medium and high; anything else means medium.
    """
    level = reading_level if reading_level in ("low", "medium", "high") else "medium"
    ctx = hits.join(passages.select("chunk_id", "text"), "chunk_id").groupBy("message_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))), lambda x: x["text"]), "\n\n"
        ).alias("context")
    )
    template = (
        "You are a friendly financial-literacy tutor. Answer at a %s reading level, "
        "using only the lesson extracts below.\n\nLessons:\n%s\n\nQuestion: %s\nAnswer:"
    )
    return ctx.join(questions, "message_id").select(
        "message_id",
        "question",
        "context",
        F.lit(level).alias("reading_level"),
        F.format_string(template, F.lit(level), F.col("context"), F.col("question")).alias("prompt"),
    )


NO_MATCH_ANSWER = "Sorry, no lesson matches this question yet."


def extractive_answer(message_ids: DataFrame, hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Answer without a text generator: best passage plus a tip, or an apology.

    The tip is the second-to-last ``.``-separated piece of the last-ranked
    hit's passage, trimmed; NULL when the passage has fewer than two pieces.
    """
    per = hits.join(passages.select("chunk_id", "text"), "chunk_id").groupBy("message_id").agg(
        F.min_by("text", "rank").alias("_best"),
        F.max_by("text", "rank").alias("_last"),
        F.min_by("chunk_id", "rank").alias("top_chunk_id"),
    )
    pieces = F.split(F.col("_last"), r"\.", -1)
    tip = F.when(F.size(pieces) >= 2, F.trim(F.element_at(pieces, -2)))
    return message_ids.join(per, "message_id", "left").select(
        "message_id",
        F.coalesce(F.col("_best"), F.lit(NO_MATCH_ANSWER)).alias("answer"),
        tip.alias("tip"),
        "top_chunk_id",
    )
