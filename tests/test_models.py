"""Hold-out split, labels, segment index and clusters on built rows."""

from pyspark.sql import functions as F

from altcredit.operators import models


def test_holdout_is_a_fifth_and_fixed_by_id(spark):
    ids = spark.range(20000).select(F.format_string("USR_%010d", "id").alias("user_id"))
    flagged = ids.select("user_id", models.holdout_flag(F.col("user_id")).alias("t"))
    share = flagged.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22
    again = ids.repartition(7).select("user_id", models.holdout_flag(F.col("user_id")).alias("t2"))
    assert flagged.join(again, "user_id").filter(F.col("t") != F.col("t2")).count() == 0


def test_training_frame_labels_no_default_as_one(spark):
    feats = spark.createDataFrame(
        [("u1", False), ("u2", True), ("u3", None)], "user_id string, default_flag boolean"
    )
    got = {r.user_id: r.label for r in models.training_frame(feats).collect()}
    assert got == {"u1": 1.0, "u2": 0.0}


def test_segment_index_by_count_then_name_with_null_row(spark):
    rows = [("a", "gig"), ("b", "gig"), ("c", "farm"), ("d", "shg"), ("e", "farm"), ("f", None)]
    feats = spark.createDataFrame(rows, "user_id string, segment string")
    index = models.fit_segment_index(feats)
    table = {r.segment: r.segment_idx for r in models.segment_index_table(spark, feats, index).collect()}
    assert table == {"farm": 0, "gig": 1, "shg": 2, None: 3}
    unseen = spark.createDataFrame([("z", "new")], "user_id string, segment string")
    assert index.transform(unseen).first().segment_idx == 3.0


def test_clusters_are_a_kmeans_fixed_point(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    centres = rng.normal(scale=5, size=(5, len(models.CLUSTER_INPUTS)))
    pts = np.vstack([c + rng.normal(size=(40, len(models.CLUSTER_INPUTS))) for c in centres])
    rows = [(f"u{i}", *map(float, p)) for i, p in enumerate(pts)]
    schema = "user_id string, " + ", ".join(f"{c} double" for c in models.CLUSTER_INPUTS)
    feats = spark.createDataFrame(rows, schema)
    got = {r.user_id: r.cluster_id for r in models.cluster_users(feats).collect()}
    z = (pts - pts.mean(axis=0)) / pts.std(axis=0, ddof=1)
    labels = np.array([got[f"u{i}"] for i in range(len(pts))])
    means = np.vstack([z[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).all()
