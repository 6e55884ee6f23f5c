"""Summary tables over the clean layer: lesson engagement and segment risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit import config
from altcredit.functions.columns import mean_half_up, ratio_half_up


def engagement_metrics(literacy: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """Per-user lesson engagement over clean lesson sessions, a table or a stream.

    Sessions, distinct modules tried, completions (not distinct), mean quiz
    score (2 dp), mean quiz score over credit topics (NULL if none), hours
    spent (2 dp), last session date and a performance index (3 dp mean of
    1.0 / 0.7 / 0.4 / 0.1 by score category).  All rounding is exact half-up
    on integer sums, so results do not depend on partitioning.  ``also`` holds
    further named aggregates to return.  A user's different modules are a few
    dozen at most, so they are kept as a set.
    """
    q = F.col("quiz_score")
    credit = F.col("topic_category").isin(*config.CREDIT_TOPICS)
    tenths = (
        F.when(F.col("score_category") == "excellent", 10)
        .when(F.col("score_category") == "good", 7)
        .when(F.col("score_category") == "fair", 4)
        .otherwise(1)
    )
    agg = literacy.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_engagements"),
        F.size(F.collect_set("module_id")).cast("long").alias("modules_attempted"),
        F.count_if(F.col("completion_flag")).alias("modules_completed"),
        F.sum(q).alias("_q_sum"),
        F.count(q).alias("_q_n"),
        F.sum(F.when(credit, q)).alias("_c_sum"),
        F.count(F.when(credit, q)).alias("_c_n"),
        F.sum("time_spent_seconds").alias("_secs"),
        F.max("session_date").alias("last_session_date"),
        F.sum(tenths).alias("_tenths"),
        *(aggregate.alias(name) for name, aggregate in (also or {}).items()),
    )
    return agg.select(
        "user_id",
        "total_engagements",
        "modules_attempted",
        "modules_completed",
        ratio_half_up(F.col("_q_sum"), F.col("_q_n"), 2).alias("avg_quiz_score"),
        ratio_half_up(F.col("_c_sum"), F.col("_c_n"), 2).alias("credit_topic_avg_score"),
        ratio_half_up(F.col("_secs"), F.lit(3600), 2).alias("total_hours_spent"),
        "last_session_date",
        ratio_half_up(F.col("_tenths"), F.col("total_engagements") * 10, 3).alias("performance_index"),
        *(also or {}),
    )


def segment_risk_profile(profiles: DataFrame) -> DataFrame:
    """Per-segment risk profile of clean borrowers (NULL segment is its own group)."""
    agg = profiles.groupBy("segment").agg(
        F.count(F.lit(1)).alias("user_count"),
        mean_half_up(F.col("monthly_income_actual"), 0).alias("avg_income"),
        mean_half_up(F.col("default_probability"), 4).alias("avg_default_prob"),
        F.count_if(F.col("default_flag")).alias("default_count"),
        mean_half_up(F.col("kyc_completeness"), 3).alias("avg_kyc_completeness"),
        mean_half_up(F.col("bank_account_vintage_months"), 1).alias("avg_bank_vintage"),
        mean_half_up(F.col("address_stability_years"), 1).alias("avg_address_stability"),
    )
    return agg.withColumn(
        "default_rate", ratio_half_up(F.col("default_count"), F.col("user_count"), 4)
    )
