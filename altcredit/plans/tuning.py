"""Choosing depth and rounds of the final score's boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit import config
from altcredit.operators import models, tuning
from altcredit.operators.attribution import read_tree_nodes
from altcredit.plans.models import append_metrics, meta_rows, model_features, model_path, segment_index


def tune_meta_model(
    spark: SparkSession, source_dir: str, depths: tuple[int, ...] = config.TUNED_DEPTHS, rounds: tuple[int, ...] = config.TUNED_ROUNDS
) -> DataFrame:
    """Compare tree depths and numbers of rounds on users who trained nothing, and refit the best setting.

    The refitted model is saved, and its metrics go to the run-metrics table.
    Hold-out users only measure the chosen model.
    """
    known = models.labelled(model_features(spark, source_dir)).withColumn("_validation", tuning.validation_flag(F.col("user_id")))
    tried = known.filter("NOT is_test").persist()
    components = models.fit_component_models(models.training_partitions(tried.filter("NOT _validation")))
    inputs = models.meta_inputs(models.component_points(tried, components), segment_index(spark, source_dir))
    keep = ["label", "_validation", "_m_v2"]
    rows = models.training_partitions(models.meta_assembler("v2").transform(inputs).select(*keep)).persist()

    def compare(depth: int) -> list[tuple]:
        model = models.meta_classifier("v2").setMaxDepth(depth).setMaxIter(max(rounds)).fit(rows.filter("NOT _validation"))
        path = model_path(spark, source_dir, f"meta_v2_depth_{depth}")
        model.write().overwrite().save(path)
        scored = tuning.margins_by_rounds(rows, model, read_tree_nodes(spark, path), rounds).persist()
        columns = [f"margin_{k}" for k in rounds]
        train, validation = (tuning.areas(scored.filter(part), columns) for part in ("NOT _validation", "_validation"))
        scored.unpersist()
        return [(depth, k, t, v) for k, t, v in zip(rounds, train, validation)]

    found = [row for part in models.fit_in_parallel({d: (lambda d=d: compare(d)) for d in depths}).values() for row in part]
    rows.unpersist()
    tried.unpersist()
    best = max(found, key=lambda r: (-1.0 if r[3] is None else r[3], -r[1], -r[0]))

    final = models.meta_assembler("v2").transform(meta_rows(spark, source_dir, models.labelled(model_features(spark, source_dir))))
    final = final.select("label", "is_test", "_m_v2").persist()
    chosen = models.meta_classifier("v2").setMaxDepth(best[0]).setMaxIter(best[1]).fit(
        models.training_partitions(final.filter("NOT is_test")))
    chosen.write().overwrite().save(model_path(spark, source_dir, "meta_v2_tuned"))
    scored = chosen.transform(final.filter("is_test")).withColumn("_s", models.p_no_default("_mp_v2"))
    test_auc = tuning.areas(scored, ["_s"])[0]
    final.unpersist()

    table = spark.createDataFrame(
        [(*r, r == best, test_auc if r == best else None) for r in found],
        "max_depth int, rounds int, train_auc double, validation_auc double, chosen boolean, test_auc double")
    append_metrics(spark, source_dir, "tuning", table.filter("chosen").drop("chosen").withColumn("model", F.lit("v2_tuned")), "model")
    return table
