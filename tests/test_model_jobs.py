"""Laws of the model and retrieval jobs on the small tables."""

from pyspark.sql import functions as F

from altcredit import config
from altcredit.plans import lessons, models


def test_probed_retrieval_recall_and_bounds(spark, tiny):
    exact = lessons.retrieve_lessons(spark, tiny)
    probed = lessons.retrieve_lessons_probed(spark, tiny)
    hits = exact.select("message_id", "chunk_id")
    found = probed.select("message_id", "chunk_id").join(hits, ["message_id", "chunk_id"]).count()
    assert found >= 0.8 * hits.count()
    same = probed.join(exact.select("message_id", "chunk_id", F.col("similarity").alias("s")), ["message_id", "chunk_id"])
    assert same.filter(F.abs(F.col("similarity") - F.col("s")) > 1e-6).count() == 0


def test_component_points_and_blend(spark, tiny):
    comps = models.component_scores(spark, tiny)
    for c in config.COMPONENTS:
        col = F.col(f"{c}_score")
        assert comps.filter(col.isNull() | (col < 0) | (col > config.COMPONENT_MAX[c])).count() == 0
    assert comps.count() == models.model_features(spark, tiny).count()
    blend = models.blend_score(spark, tiny).collect()
    for r in blend:
        assert 0 <= r.refined_score <= 900 and 0 <= r.score <= 900
        mix = 0.6 * r.weighted_score + 0.4 * r.refined_score
        assert abs(r.score - min(900, max(0, int(mix + 0.5 + 1e-9)))) <= 0
