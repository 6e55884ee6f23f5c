"""Rescore borrowers as lesson engagement rows arrive.

Rows are cleaned like in the batch cleaning job, and repeats of an engagement
id count once however late they come.  Spark's state store keeps each
borrower's running totals, so a micro-batch works on its own rows only and
hands on the new engagement metrics of the borrowers it touched.  For them:

1. awareness points are replaced and the score is recomputed with the global
   weights (update-only merge onto the current scores);
2. the changed rows become history version ``batch_id + 1``; version 0 is
   the starting scores table.  The history has regular snapshots and is
   partitioned by user bucket: a lookup reads the batch's buckets in the last
   snapshot and the few versions since;
3. module recommendations are written, and the borrowers' current ones are
   replaced or withdrawn in a table of their own;
4. the per-segment portfolio is refreshed from a score histogram (users per
   segment, score, band and confidence) that is updated with the changed
   users' old and new rows only, so a batch never rescans all scores.

A batch without usable rows changes nothing.  Every write is keyed by the
batch (partition ``version``, stamped with the latest arrival time), so a
retried batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from altcredit.operators import changes, reports, summaries
from altcredit.operators.cleaning import LITERACY, finish_literacy
from altcredit.sources.history import latest_rows, newest_version, write_version
from altcredit.sources.tables import read_table, run_together, write_table

RECOMMENDATIONS = """user_id string, segment string, current_awareness_score int, recommended_modules string,
    estimated_improvement int, priority string, generated_at timestamp, version long, user_bucket int"""


def paths(work_dir: str) -> dict[str, str]:
    root = work_dir.rstrip("/")
    return {
        "history": f"{root}/score_history",
        "recommendations": f"{root}/recommendations",
        "current_recommendations": f"{root}/current_recommendations",
        "portfolio": f"{root}/portfolio",
        "histogram": f"{root}/score_histogram",
        "checkpoint": f"{root}/_checkpoint",
    }


def write_starting_scores(scores: DataFrame, work_dir: str) -> None:
    """History version 0: the scores the stream starts from (with segment)."""
    base = scores.withColumn("score_method", F.coalesce(
        F.col("score_method") if "score_method" in scores.columns else F.lit(None).cast("string"), F.lit("weighted")
    ))
    stamp = F.lit(None).cast("timestamp")
    p = paths(work_dir)
    write_version(bucketed(changes.history_rows(base, stamp)), p["history"], 0, ("user_bucket",))
    hist = reports.score_histogram(base).withColumn("version", F.lit(0).cast("long"))
    write_table(hist, p["histogram"], partition_by=["version"])
    write_table(reports.portfolio_from_histogram(hist), p["portfolio"])
    none = scores.sparkSession.createDataFrame([], RECOMMENDATIONS).drop("version", "user_bucket")
    write_table(none, f"{p['current_recommendations']}/version=0/user_bucket=0")


def latest_histogram(spark: SparkSession, work_dir: str, up_to_version: int) -> DataFrame:
    """The score histogram as of the newest version not above ``up_to_version``."""
    hist = read_table(spark, paths(work_dir)["histogram"]).filter(F.col("version") <= up_to_version)
    top = hist.agg(F.max("version")).first()[0]
    return hist.filter(F.col("version") == top).drop("version")


USER_BUCKETS = 32


def user_bucket(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(USER_BUCKETS)).cast("int")


def bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("user_bucket", user_bucket(F.col("user_id")))


def current_scores(spark: SparkSession, work_dir: str, up_to_version: int | None = None,
                   users: DataFrame | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Scores as of a history version (latest by default), with segment.

    With ``users`` only their history rows are aggregated; with ``buckets``
    only those user-bucket partitions of the history are read.
    """
    history = read_table(spark, paths(work_dir)["history"])
    version = newest_version(history) if up_to_version is None else up_to_version
    if buckets is not None:
        history = history.filter(F.col("user_bucket").isin(*buckets))
    if users is not None:
        history = history.join(users, "user_id", "left_semi")
    return latest_rows(history, version).select(*changes.SCORE_COLUMNS, "segment")


def _latest_recommendations(spark: SparkSession, work_dir: str, before_version: int | None = None) -> DataFrame:
    """Each user bucket as its newest version (below ``before_version``) left it."""
    rows = spark.read.schema(RECOMMENDATIONS).parquet(paths(work_dir)["current_recommendations"])
    if before_version is not None:
        rows = rows.filter(F.col("version") < before_version)
    newest = rows.groupBy("user_bucket").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["user_bucket", "version"])  # a row per bucket


def update_recommendations(spark: SparkSession, work_dir: str, changed: DataFrame, recommended: DataFrame,
                           version: int, buckets: list[int]) -> None:
    """Write the buckets of the ``changed`` users anew: theirs from ``recommended``, the others' as they were.

    A user who needs no modules any more stays as a row without modules, so a
    bucket's newest version always exists.  A repeated batch starts from the
    versions before it and writes the same rows.
    """
    rows = changed.select("user_id").join(recommended, "user_id", "left")
    others = _latest_recommendations(spark, work_dir, version).filter(F.col("user_bucket").isin(*buckets))
    rows = rows.unionByName(others.join(changed, "user_id", "left_anti").select(*rows.columns))
    write_table(bucketed(rows).repartition("user_bucket").withColumn("version", F.lit(version).cast("long")),
                paths(work_dir)["current_recommendations"], partition_by=["version", "user_bucket"])


def current_recommendations(spark: SparkSession, work_dir: str) -> DataFrame:
    """Modules recommended to each borrower now."""
    return _latest_recommendations(spark, work_dir).filter("recommended_modules IS NOT NULL").select(
        "user_id", "segment", "current_awareness_score", "recommended_modules", "estimated_improvement", "priority")


def start_rescoring(stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the rescoring stream over raw ``literacy_engagement`` rows.

    ``write_starting_scores`` must have written version 0 into ``work_dir``.
    """
    p = paths(work_dir)

    def rescore_batch(metrics: DataFrame, batch_id: int) -> None:
        spark = metrics.sparkSession
        version = batch_id + 1
        metrics = metrics.persist()
        # At most USER_BUCKETS small values: which buckets this batch touched.
        touched = metrics.agg(F.collect_set(user_bucket(F.col("user_id"))).alias("b"), F.max("last_received_at").alias("t")).first()
        if not touched["b"]:
            metrics.unpersist()
            return
        committed = F.lit(touched["t"])
        users = metrics.select("user_id")
        awareness = changes.rescore_awareness(metrics, users)
        # The batch's users' rows before and after are small and feed four
        # writes; keep them for the batch instead of recomputing each time.
        before = current_scores(spark, work_dir, version - 1, users, touched["b"]).persist()
        changed = changes.rescore(before, awareness).filter("updated").persist()
        recs = changes.recommend_modules(changed, committed).persist()
        hist = reports.update_histogram(latest_histogram(spark, work_dir, version - 1), before, changed).persist()
        stamp = F.lit(version).cast("long")
        run_together([
            lambda: write_version(bucketed(changes.history_rows(changed, committed)), p["history"], version, ("user_bucket",)),
            lambda: write_table(recs.withColumn("version", stamp), p["recommendations"], partition_by=["version"]),
            lambda: update_recommendations(spark, work_dir, changed, recs, version, touched["b"]),
            lambda: write_table(hist.withColumn("version", stamp), p["histogram"], partition_by=["version"]),
            lambda: write_table(reports.portfolio_from_histogram(hist), p["portfolio"]),
        ])
        for df in (hist, recs, changed, before, metrics):
            df.unpersist()

    clean = finish_literacy(LITERACY.usable(stream).dropDuplicates(["engagement_id"]))
    totals = summaries.engagement_metrics(clean, {"last_received_at": F.max("received_at")})
    writer = totals.writeStream.outputMode("update").foreachBatch(rescore_batch).option("checkpointLocation", p["checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def portfolio(spark: SparkSession, work_dir: str) -> DataFrame:
    """The portfolio table as of the last processed batch."""
    return read_table(spark, paths(work_dir)["portfolio"])


def final_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """The scores table after every processed batch, in the rescore layout."""
    return current_scores(spark, work_dir).select(*changes.SCORE_COLUMNS)
