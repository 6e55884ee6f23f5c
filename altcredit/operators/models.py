"""Model training and scoring with MLlib.

* a fixed hold-out split that depends on the user id alone;
* five logistic component models (inputs scaled to unit deviation, not
  centred) whose probabilities of no default become 0-max points;
* a segment index and two boosted-tree meta-models, without (v1) and with
  (v2) the literacy signal;
* hold-out metrics: exact area under the ROC curve (ties count one half)
  and accuracy;
* behavioural clusters by k-means on standardised features.

All fitting is distributed MLlib work over the feature table; the only
values that reach the driver are model parameters and scalar metrics.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit import config
from altcredit.operators.features import COMPONENT_INPUTS

META_V1_INPUTS = [
    "payment_discipline_score", "financial_stability_score", "asset_verification_score", "digital_trust_score",
    "segment_idx",
]
META_V2_INPUTS = META_V1_INPUTS + ["financial_awareness_score", "data_completeness"]
META_INPUTS = {"v1": META_V1_INPUTS, "v2": META_V2_INPUTS}

CLUSTER_INPUTS = [
    "bill_payment_timeliness_score", "income_stability_cv", "savings_ratio", "expense_to_income_ratio",
    "merchant_diversity_index", "overall_literacy_score", "modules_completed_count",
]


def holdout_flag(user_id: Column, test_percent: int = config.TEST_PERCENT) -> Column:
    """True for about ``test_percent`` % of users, fixed by the id alone."""
    return F.pmod(F.xxhash64(user_id), F.lit(100)) < test_percent


def _label_and_split() -> list[Column]:
    return [F.when(F.col("default_flag"), 0.0).otherwise(1.0).alias("label"), holdout_flag(F.col("user_id")).alias("is_test")]


def training_frame(features: DataFrame) -> DataFrame:
    """``user_id, label, is_test``: label 1.0 for no default, users with a known outcome only."""
    return features.filter(F.col("default_flag").isNotNull()).select("user_id", *_label_and_split())


def labelled(features: DataFrame) -> DataFrame:
    """Feature rows joined to their label and split flag."""
    return features.filter(F.col("default_flag").isNotNull()).select("*", *_label_and_split())


def _prob_col(component: str) -> str:
    return f"_p_{component}"


def component_pipeline(component: str) -> Pipeline:
    inputs = COMPONENT_INPUTS[component]
    vec, scaled = f"_v_{component}", f"_s_{component}"
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol=vec, handleInvalid="keep"),
        StandardScaler(inputCol=vec, outputCol=scaled, withMean=False, withStd=True),
        LogisticRegression(
            featuresCol=scaled, labelCol="label", maxIter=config.LOGISTIC_MAX_ITER, regParam=config.LOGISTIC_REG,
            probabilityCol=_prob_col(component), rawPredictionCol=f"_r_{component}",
            predictionCol=f"_y_{component}",
        ),
    ])


def fit_in_parallel(fits: dict) -> dict:
    """Run independent fits (name -> zero-argument callable) as concurrent Spark jobs.

    Each learner on its own runs many small jobs one after another; running
    the independent ones side by side keeps the executors busy.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(fits))) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: f.result() for name, f in futures.items()}


def fit_component_models(train: DataFrame) -> dict[str, PipelineModel]:
    return fit_in_parallel({c: (lambda c=c: component_pipeline(c).fit(train)) for c in config.COMPONENTS})


def _drop_stage_columns(df: DataFrame, component: str) -> DataFrame:
    return df.drop(f"_v_{component}", f"_s_{component}", f"_r_{component}", f"_y_{component}")


def p_no_default(prob_vector_col: str) -> Column:
    return vector_to_array(F.col(prob_vector_col))[1]


def component_points(features: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Feature rows plus the five ``<component>_score`` integer points.

    Points are r0(P(no default) x component maximum), rounding half up.
    """
    out = features
    for c, model in models.items():
        out = _drop_stage_columns(model.transform(out), c)
        points = F.round(p_no_default(_prob_col(c)) * F.lit(float(config.COMPONENT_MAX[c])), 0).cast("int")
        out = out.withColumn(f"{c}_score", points).drop(_prob_col(c))
    return out


def auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Exact area under the ROC curve; tied scores count one half.

    ``numBins=0`` keeps every distinct score (no down-sampling); the sort is
    distributed, only the area comes back.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def component_metrics(spark: SparkSession, labelled_rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """``component, feature_count, train_rows, test_auc`` per component model."""
    train_rows = labelled_rows.filter(~F.col("is_test")).count()
    test = labelled_rows.filter(F.col("is_test"))
    rows = []
    for c, model in models.items():
        scored = model.transform(test).withColumn("_score", p_no_default(_prob_col(c)))
        rows.append((c, len(COMPONENT_INPUTS[c]), train_rows, auc(scored, "_score")))
    return spark.createDataFrame(rows, "component string, feature_count int, train_rows bigint, test_auc double")


def fit_segment_index(features: DataFrame) -> StringIndexerModel:
    """Segments numbered by descending user count, ties by name; unseen or NULL get the next number."""
    return StringIndexer(
        inputCol="segment", outputCol="segment_idx", stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(features)


def segment_index_table(spark: SparkSession, features: DataFrame, index: StringIndexerModel) -> DataFrame:
    """One row per indexed segment, plus the NULL row when NULL segments occur."""
    labels = list(index.labels)
    rows = [(s, i) for i, s in enumerate(labels)]
    table = spark.createDataFrame(rows, "segment string, segment_idx int")
    has_null = features.filter(F.col("segment").isNull()).limit(1).count() > 0
    if has_null:
        table = table.unionByName(spark.createDataFrame([(None, len(labels))], "segment string, segment_idx int"))
    return table


def training_partitions(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread training rows over ``partitions`` tasks, by default one for each of the cluster's cores."""
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)


def meta_assembler(variant: str) -> VectorAssembler:
    return VectorAssembler(inputCols=META_INPUTS[variant], outputCol=f"_m_{variant}", handleInvalid="keep")


def meta_classifier(variant: str) -> GBTClassifier:
    gbt = GBTClassifier(
        featuresCol=f"_m_{variant}", labelCol="label", maxIter=config.GBT_ROUNDS, maxDepth=config.GBT_DEPTH,
        seed=config.SEED, predictionCol=f"_my_{variant}",
    )
    return gbt.setProbabilityCol(f"_mp_{variant}").setRawPredictionCol(f"_mr_{variant}")


def meta_inputs(points: DataFrame, index: StringIndexerModel) -> DataFrame:
    """Component points plus ``segment_idx`` and ``data_completeness`` as doubles."""
    return index.transform(points).withColumn("segment_idx", F.col("segment_idx").cast("double"))


def meta_metrics(spark: SparkSession, test: DataFrame, models: dict) -> DataFrame:
    """``variant, feature_count, test_auc, test_accuracy`` on the hold-out users."""
    rows = []
    for variant, gbt in models.items():
        scored = gbt.transform(meta_assembler(variant).transform(test))
        area = auc(scored.withColumn("_s", p_no_default(f"_mp_{variant}")), "_s")
        accuracy = scored.agg(F.avg((F.col(f"_my_{variant}") == F.col("label")).cast("double"))).first()[0]
        rows.append((variant, len(META_INPUTS[variant]), area, float(accuracy) if accuracy is not None else None))
    return spark.createDataFrame(rows, "variant string, feature_count int, test_auc double, test_accuracy double")


def meta_probability(rows: DataFrame, gbt, variant: str = "v2") -> DataFrame:
    """Rows plus ``p_no_default`` and ``margin`` from a fitted meta-model."""
    scored = gbt.transform(meta_assembler(variant).transform(rows))
    return scored.withColumn("p_no_default", p_no_default(f"_mp_{variant}")).withColumn(
        "margin", vector_to_array(F.col(f"_mr_{variant}"))[1]
    ).drop(f"_m_{variant}", f"_mp_{variant}", f"_mr_{variant}", f"_my_{variant}")


#: Users among whom first cluster centres are chosen, by a hash of their id.
SEED_USERS = 2000


def _standardised(features: DataFrame) -> DataFrame:
    """``user_id`` and ``x``: the cluster inputs, centred and divided by their sample deviation."""
    moments = features.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in CLUSTER_INPUTS for f in (F.avg, F.stddev_samp))).first()
    spread = {c: moments[f"stddev_samp_{c}"] or 1.0 for c in CLUSTER_INPUTS}
    return features.select("user_id", F.array(*(
        (F.col(c).cast("double") - F.lit(moments[f"avg_{c}"])) / F.lit(spread[c]) for c in CLUSTER_INPUTS)).alias("x"))


def _first_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` points far from each other: each next one by its squared distance to those before."""
    draw = np.random.default_rng(seed)
    centres = sample[draw.integers(len(sample), size=1)]
    while len(centres) < k:
        apart = ((sample[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1)
        chosen = draw.choice(len(sample), p=apart / apart.sum()) if apart.sum() else draw.integers(len(sample))
        centres = np.vstack([centres, sample[chosen]])
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of every point and the squared distance to it."""
    apart = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
    return apart.argmin(axis=1), apart.min(axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _moved(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of the users nearest to each centre, and the summed squared distances, for all starts in one pass."""
    starts, k, width = centres.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((starts, k, width + 2))
        for batch in batches:
            x = _vectors(batch)
            for mine, start in zip(sums, centres):
                near, apart = _nearest(x, start)
                mine += (np.arange(k)[:, None] == near) @ np.column_stack([x, np.ones(len(x)), apart])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "total"])

    sums = np.zeros(starts * k * (width + 2))
    for row in points.select("x").mapInArrow(totals, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    sums = sums.reshape(starts, k, width + 2)
    count = sums[..., -2:-1]
    return np.where(count > 0, sums[..., :-2] / np.maximum(count, 1), centres), sums[..., -1].sum(axis=1)


def cluster_users(features: DataFrame, k: int = config.KMEANS_K, seed: int = config.SEED, starts: int = 10, trial: int = 12) -> DataFrame:
    """``user_id, cluster_id``: k-means on the centred, unit-deviation cluster inputs.

    All ``starts`` move together, one pass over the users a round.  After
    ``trial`` rounds the three tightest go on until no centre moves, and the
    tightest counts.  The result is a fixed point: every user sits with the
    nearest of the means of the final clusters.
    """
    points = _standardised(features).persist()
    sample = points.orderBy(F.xxhash64("user_id")).limit(SEED_USERS).collect()
    if not sample:
        return points.select("user_id", F.lit(0).alias("cluster_id"))
    sample = np.array([r.x for r in sample])
    centres, rounds, still = np.stack([_first_centres(sample, k, seed + i) for i in range(starts)]), 0, False
    while not still:
        moved, cost = _moved(points, centres)
        rounds, still = rounds + 1, np.abs(moved - centres).max() < 1e-9
        keep = np.argsort(cost, kind="stable")[: 3 if rounds >= trial else starts]
        centres, cost = moved[keep], cost[keep]
    final = centres[0]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _nearest(_vectors(batch), final)[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(near)], names=["user_id", "cluster_id"])

    points.unpersist()
    return points.mapInArrow(label, "user_id string, cluster_id int")


def cluster_profile(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Users per (cluster, segment) pair and per cluster, largest cluster first."""
    pairs = clusters.join(features.select("user_id", "segment"), "user_id").groupBy("cluster_id", "segment").agg(
        F.count(F.lit(1)).alias("user_count")
    )
    sizes = pairs.groupBy("cluster_id").agg(F.sum("user_count").alias("cluster_size"))
    return pairs.join(sizes, "cluster_id").select("cluster_id", "segment", "user_count", "cluster_size").orderBy(
        F.desc("cluster_size"), "cluster_id", F.desc("user_count"), "segment"
    )
