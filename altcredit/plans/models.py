"""Model jobs over a folder of raw tables: training, scoring and explanation.

The feature table is built once per source folder and session (clean layer
-> features, written to the workspace) and then read by every model job;
fitted models are kept for the session and saved under
``<workspace>/models/<name>/<run id>``.  Training metrics are appended to the
run-metrics table, partitioned by run and stage, so a retried write
replaces exactly its own partition.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit import config
from altcredit.functions.columns import confidence_level, score_band
from altcredit.operators import attribution, changes, models, scoring
from altcredit.operators.scoring import POINT_COLUMNS
from altcredit.plans import store
from altcredit.plans.batch import feature_path
from altcredit.plans.clean_layer import CLEAN_PROFILES_SQL
from altcredit.plans.inputs import clean
from altcredit.sources.history import newest_version, write_version
from altcredit.sources.tables import exists, read_table, workspace, write_table


def _state(spark: SparkSession, source_dir: str):
    return store.state(spark, source_dir)


def model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return store.stored_features(spark, source_dir)


def model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{workspace(spark, source_dir)}/models/{name}/{_state(spark, source_dir).run_id}"


def append_metrics(spark: SparkSession, source_dir: str, stage: str, metrics: DataFrame, name_col: str) -> None:
    """Long metric rows of one stage of this run into the run-metrics table."""
    st = _state(spark, source_dir)
    value_cols = [c for c in metrics.columns if c != name_col]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in value_cols)
    long = metrics.selectExpr(f"`{name_col}` AS model", f"stack({len(value_cols)}, {stack}) AS (metric, value)")
    rows = long.select(
        F.lit(st.run_time).alias("recorded_at"), "model", "metric", "value",
        F.lit(st.run_id).alias("run_id"), F.lit(stage).alias("stage"),
    )
    write_table(rows, run_metrics_path(spark, source_dir), partition_by=["run_id", "stage"])


def run_metrics_path(spark: SparkSession, source_dir: str) -> str:
    return f"{workspace(spark, source_dir)}/run_metrics"


# ---------------------------------------------------------------- training


def prepare_training(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.training_frame(model_features(spark, source_dir))


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.labelled(model_features(spark, source_dir))


def fit_components(spark: SparkSession, source_dir: str) -> dict:
    """Fit (once per session), save and evaluate the five component models."""
    st = _state(spark, source_dir)
    if st.components is None:
        rows = _labelled(spark, source_dir).persist()
        train = models.training_partitions(rows.filter(~F.col("is_test"))).persist()
        fitted = models.fit_component_models(train)
        for c, m in fitted.items():
            m.write().overwrite().save(model_path(spark, source_dir, f"component_{c}"))
        metrics = models.component_metrics(spark, rows, fitted)
        append_metrics(spark, source_dir, "component", metrics, "component")
        st.components, st.component_metrics = fitted, metrics
        train.unpersist()
        rows.unpersist()
    return st.components


def train_component_models(spark: SparkSession, source_dir: str) -> DataFrame:
    fit_components(spark, source_dir)
    return _state(spark, source_dir).component_metrics


def _points(spark: SparkSession, source_dir: str, features: DataFrame | None = None) -> DataFrame:
    return models.component_points(features or model_features(spark, source_dir), fit_components(spark, source_dir))


def component_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five component points per user; the component table is written and read back."""
    path = f"{workspace(spark, source_dir)}/component_scores"
    write_table(_points(spark, source_dir).select("user_id", *POINT_COLUMNS), path)
    return read_table(spark, path)


def segment_index(spark: SparkSession, source_dir: str):
    st = _state(spark, source_dir)
    if st.segment_index is None:
        st.segment_index = models.fit_segment_index(model_features(spark, source_dir))
    return st.segment_index


def index_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.segment_index_table(spark, model_features(spark, source_dir), segment_index(spark, source_dir))


def meta_rows(spark: SparkSession, source_dir: str, features: DataFrame | None = None) -> DataFrame:
    return models.meta_inputs(_points(spark, source_dir, features), segment_index(spark, source_dir))


def fit_meta(spark: SparkSession, source_dir: str) -> dict[str, GBTClassificationModel]:
    """Fit (once per session), save and evaluate the v1 and v2 meta-models."""
    st = _state(spark, source_dir)
    if not st.meta:
        labels = models.training_frame(model_features(spark, source_dir)).drop("default_flag")
        rows = meta_rows(spark, source_dir).join(labels, "user_id").persist()
        train = models.training_partitions(rows.filter(~F.col("is_test"))).persist()
        fitted = models.fit_in_parallel({
            v: (lambda v=v: models.meta_classifier(v).fit(models.meta_assembler(v).transform(train)))
            for v in ("v1", "v2")
        })
        for variant, gbt in fitted.items():
            gbt.write().overwrite().save(model_path(spark, source_dir, f"meta_{variant}"))
            st.meta[variant] = gbt
        st.meta_metrics = models.meta_metrics(spark, rows.filter(F.col("is_test")), st.meta)
        append_metrics(spark, source_dir, "meta", st.meta_metrics, "variant")
        train.unpersist()
        rows.unpersist()
    return st.meta


def train_meta_model(spark: SparkSession, source_dir: str) -> DataFrame:
    fit_meta(spark, source_dir)
    return _state(spark, source_dir).meta_metrics


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC of 1 - prior default probability against the no-default label."""
    rows = clean(spark, source_dir, "user_profiles").filter(
        F.col("default_flag").isNotNull() & F.col("default_probability").isNotNull()
    ).select(
        (1.0 - F.col("default_probability")).alias("score"),
        F.when(F.col("default_flag"), 0.0).otherwise(1.0).alias("label"),
    ).persist()
    counts = rows.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    area = models.auc(rows, "score") if counts["p"] and counts["n"] else None
    rows.unpersist()
    return spark.createDataFrame([(area, int(counts["p"]), int(counts["n"]))],
                                 "auc double, positives bigint, negatives bigint")


def prediction_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of predicting no default when the prior default probability is below one half."""
    rows = clean(spark, source_dir, "user_profiles").filter(
        F.col("default_flag").isNotNull() & F.col("default_probability").isNotNull()
    )
    correct = (F.col("default_probability") < 0.5) == ~F.col("default_flag")
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(correct).alias("correct")).select(
        "rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy")
    )


def ablation_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC lift of the literacy signal from the latest meta-model run's metrics."""
    fit_meta(spark, source_dir)
    metrics = read_table(spark, run_metrics_path(spark, source_dir)).filter(
        (F.col("stage") == "meta") & (F.col("metric") == "test_auc")
    )
    latest = metrics.agg(F.max_by("run_id", "recorded_at").alias("run_id"))
    pick = metrics.join(latest, "run_id").groupBy().agg(
        F.max(F.when(F.col("model") == "v1", F.col("value"))).alias("auc_v1"),
        F.max(F.when(F.col("model") == "v2", F.col("value"))).alias("auc_v2"),
    )
    uplift = F.col("auc_v2") - F.col("auc_v1")
    return pick.select(
        "auc_v1", "auc_v2", uplift.alias("uplift"), (uplift / F.col("auc_v1")).alias("relative_uplift"),
        (uplift > config.UPLIFT_SIGNIFICANCE).alias("significant"),
    )


def compare_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded metric by run, with whether the run holds the model's latest version."""
    fit_meta(spark, source_dir)
    fit_components(spark, source_dir)
    metrics = read_table(spark, run_metrics_path(spark, source_dir))
    latest = metrics.groupBy("stage", "model").agg(F.max_by("run_id", "recorded_at").alias("_latest"))
    return metrics.join(latest, ["stage", "model"]).select(
        "run_id", "recorded_at", "stage", "model", "metric", "value",
        (F.col("run_id") == F.col("_latest")).alias("is_latest"),
    )


# ---------------------------------------------------------------- scoring


def blended_scores(
    spark: SparkSession, source_dir: str, features: DataFrame | None = None, also: tuple[str, ...] = ()
) -> DataFrame:
    """The final score of every feature row, by default of the stored ones; ``also`` names columns to pass on."""
    rows = meta_rows(spark, source_dir, features)
    meta = fit_meta(spark, source_dir)
    with_p = models.meta_probability(rows, meta["v2"], "v2")
    weighted = scoring.weighted_scores(with_p, {c: F.col(f"{c}_score") for c in config.COMPONENTS}, ("p_no_default", *also))
    refined, score = scoring.blend(F.col("weighted_score"), F.col("p_no_default"))
    return weighted.select(
        "user_id", "segment", "data_completeness", *POINT_COLUMNS, "weighted_score",
        refined.cast("int").alias("refined_score"), score.cast("int").alias("score"), *also,
    )


def blend_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return blended_scores(spark, source_dir).select("user_id", "weighted_score", "refined_score", "score")


def score_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every borrower, replace the scores and component tables, add a history version."""
    run_time = F.lit(datetime.now(timezone.utc))
    out = workspace(spark, source_dir)
    blended = blended_scores(spark, source_dir)
    scores = blended.select(
        "user_id", "score", score_band(F.col("score")).alias("score_band"),
        confidence_level(F.col("data_completeness")).alias("confidence"), *POINT_COLUMNS, "segment",
        "data_completeness", F.lit("model").alias("score_method"), run_time.alias("scored_at"),
    )
    write_table(scores, f"{out}/model_scores")
    stored = read_table(spark, f"{out}/model_scores")
    write_table(stored.select("user_id", *POINT_COLUMNS), f"{out}/component_scores")
    hist = f"{out}/model_score_versions"
    version = newest_version(read_table(spark, hist)) + 1 if exists(spark, f"{hist}/version=0") else 0
    write_version(changes.history_rows(stored, run_time), hist, version)
    return stored


# ---------------------------------------------------------------- explanation


def explain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact path-dependent Shapley attribution of the v2 margin to each input."""
    gbt = fit_meta(spark, source_dir)["v2"]
    nodes = attribution.read_tree_nodes(spark, model_path(spark, source_dir, "meta_v2"))
    table = attribution.leaf_table(nodes, gbt.treeWeights)
    return attribution.explain(meta_rows(spark, source_dir), models.META_V2_INPUTS, table, spark)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.feature_importance(explain_scores(spark, source_dir))


def top_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.top_factors(explain_scores(spark, source_dir))


# ---------------------------------------------------------------- clusters


def segment_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session's behavioural clusters, found and stored by the first call."""
    st = _state(spark, source_dir)
    if st.clusters is None:
        path = f"{workspace(spark, source_dir)}/clusters/{st.run_id}"
        write_table(models.cluster_users(model_features(spark, source_dir)), path)
        st.clusters = path
    return read_table(spark, st.clusters)


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.cluster_profile(segment_users(spark, source_dir), model_features(spark, source_dir))


__all__ = [
    "model_features", "prepare_training", "train_component_models", "component_scores", "index_segments",
    "train_meta_model", "roc_auc", "prediction_accuracy", "ablation_uplift", "compare_runs", "blend_score",
    "score_users", "explain_scores", "feature_importance", "top_factors", "segment_users", "cluster_profile",
    "feature_path",
]


# Reference SQL (DuckDB dialect, raw tables as views by name) for the
# stand-in prediction checks over clean profiles.
_KNOWN_OUTCOMES = """
SELECT 1 - default_probability AS score, CASE WHEN default_flag THEN 0 ELSE 1 END AS label, default_probability
FROM (""" + CLEAN_PROFILES_SQL + """)
WHERE default_flag IS NOT NULL AND default_probability IS NOT NULL
"""

# Accuracy of predicting no default when the prior default probability is below one half.
PRIOR_ACCURACY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE CAST(default_probability < 0.5 AS INTEGER) = label) AS correct,
       count(*) FILTER (WHERE CAST(default_probability < 0.5 AS INTEGER) = label) / count(*) AS accuracy
FROM (""" + _KNOWN_OUTCOMES + """)
"""

# Area under the ROC curve of 1 - prior default probability, by mid-ranks (ties count one half).
PRIOR_AUC_SQL = """
WITH r AS (""" + _KNOWN_OUTCOMES + """),
ranked AS (
  SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid FROM r
),
totals AS (
  SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
         sum(mid) FILTER (WHERE label = 1) AS rank_sum
  FROM ranked
)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM totals
"""
