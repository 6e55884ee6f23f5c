"""Portfolio and evaluation reports over a scores table.

Every report is a single aggregate (grouped or global) over the one-row-
per-borrower scores table; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config
from altcredit.functions.columns import mean_half_up, ratio_half_up

POINT_COLUMNS = [f"{c}_score" for c in config.COMPONENTS]


def _band_count(name: str) -> Column:
    return F.count_if(F.col("score_band") == name)


def band_distribution(scores: DataFrame) -> DataFrame:
    """Borrowers per score band with mean (1 dp), minimum and maximum score."""
    return (
        scores.groupBy("score_band")
        .agg(
            F.count(F.lit(1)).alias("users"),
            mean_half_up(F.col("score"), 1).alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .orderBy("avg_score")
    )


def segment_band_crosstab(scores: DataFrame) -> DataFrame:
    """Borrowers per (segment, band) pair, long form; NULL segment kept."""
    return scores.groupBy("segment", "score_band").agg(F.count(F.lit(1)).alias("users"))


def confidence_distribution(scores: DataFrame) -> DataFrame:
    """Borrowers per confidence level with their mean score (1 dp)."""
    return scores.groupBy("confidence").agg(
        F.count(F.lit(1)).alias("users"), mean_half_up(F.col("score"), 1).alias("avg_score")
    )


def score_statistics(scores: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation of all scores."""
    return scores.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp(F.col("score").cast("double")).alias("std_score"),
    )


def default_rate_by_band(scores: DataFrame) -> DataFrame:
    """Observed default rate per band (4 dp), lowest rate first."""
    return (
        scores.filter(F.col("default_flag").isNotNull())
        .groupBy("score_band")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("default_flag")).alias("defaults"))
        .withColumn("default_rate", ratio_half_up(F.col("defaults"), F.col("total"), 4))
        .orderBy("default_rate")
    )


def component_averages(scores: DataFrame) -> DataFrame:
    """Mean of each component's points (1 dp)."""
    return scores.agg(*[mean_half_up(F.col(c), 1).alias(f"avg_{c}") for c in POINT_COLUMNS])


def component_separation(scores: DataFrame) -> DataFrame:
    """Mean points of non-defaulters and defaulters per component, and the gap."""
    known = scores.filter(F.col("default_flag").isNotNull())
    aggs = []
    for c in POINT_COLUMNS:
        aggs += [
            mean_half_up(F.when(~F.col("default_flag"), F.col(c)), 1).alias(f"{c}__nd"),
            mean_half_up(F.when(F.col("default_flag"), F.col(c)), 1).alias(f"{c}__d"),
        ]
    wide = known.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nd`, `{c}__d`" for c in POINT_COLUMNS)
    long = wide.selectExpr(f"stack({len(POINT_COLUMNS)}, {stack}) as (component, avg_non_default, avg_default)")
    sep = F.round(
        F.col("avg_non_default").cast("decimal(20,1)") - F.col("avg_default").cast("decimal(20,1)"), 1
    ).cast("double")
    return long.withColumn("separation", sep)


THRESHOLDS = sorted(set(range(300, 776, 25)) | set(range(400, 751, 50)))


def threshold_tradeoff(scores: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Approval trade-off at each score cut-off.

    Each borrower is counted once, in the bucket of the highest cut-off it
    reaches (an equi-grouping, not a range join); running sums over the
    handful of cut-offs then give the approvals at each one.  Borrowers
    below every cut-off land in a sentinel bucket that only feeds the
    overall totals.
    """
    ts = sorted(set(int(t) for t in thresholds))
    below = min(ts) - 1
    known = scores.filter(F.col("default_flag").isNotNull())
    bucket = None
    for t in reversed(ts):
        bucket = F.when(F.col("score") >= t, t) if bucket is None else bucket.when(F.col("score") >= t, t)
    bucket = bucket.otherwise(below)
    per_bucket = known.groupBy(bucket.alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("default_flag")).alias("_d")
    )
    grid = scores.sparkSession.createDataFrame([(t,) for t in [below, *ts]], "threshold int")
    joined = grid.join(per_bucket, "threshold", "left").fillna(0, ["_n", "_d"])
    # These windows run over the cut-off grid only (a few dozen rows).
    down = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum = joined.select(
        "threshold",
        F.sum("_n").over(down).alias("approved"),
        F.sum("_d").over(down).alias("_appr_d"),
        F.sum("_n").over(whole).alias("_users"),
        F.sum("_d").over(whole).alias("_defaults"),
    ).filter(F.col("threshold") != below)
    approval = ratio_half_up(F.col("approved") * 100, F.col("_users"), 2)
    default_pct = F.when(F.col("approved") == 0, F.lit(0.0)).otherwise(
        ratio_half_up(F.col("_appr_d") * 100, F.col("approved"), 2)
    )
    # gap = 100 (appr_d / approved - defaults / users), rounded once, exactly.
    gap_num = (F.col("_appr_d") * F.col("_users") - F.col("_defaults") * F.col("approved")) * 100
    gap = F.when(F.col("approved") == 0, -ratio_half_up(F.col("_defaults") * 100, F.col("_users"), 2)).otherwise(
        ratio_half_up(gap_num, F.col("approved") * F.col("_users"), 2)
    )
    return cum.select(
        F.col("threshold").cast("int"),
        F.col("approved").cast("long"),
        approval.alias("approval_pct"),
        default_pct.alias("default_pct"),
        gap.alias("gap_to_overall"),
    )


def portfolio_kpis(scores: DataFrame) -> DataFrame:
    """Headline figures: borrowers, mean score, share >= 500, default and high-confidence shares."""
    n = F.count(F.lit(1))
    return scores.agg(
        n.alias("users"),
        mean_half_up(F.col("score"), 1).alias("avg_score"),
        ratio_half_up(F.count_if(F.col("score") >= config.APPROVAL_CUTOFF) * 100, n, 1).alias("pct_score_500_plus"),
        ratio_half_up(F.count_if(F.col("default_flag")) * 100, F.count("default_flag"), 1).alias("default_pct"),
        ratio_half_up(F.count_if(F.col("confidence") == "High") * 100, n, 1).alias("high_confidence_pct"),
    )


def segment_performance(scores: DataFrame) -> DataFrame:
    """Per segment: borrowers, mean score (3 dp), default percentage (1 dp)."""
    return scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        mean_half_up(F.col("score"), 3).alias("avg_score"),
        ratio_half_up(F.count_if(F.col("default_flag")) * 100, F.count("default_flag"), 1).alias("default_pct"),
    )


def portfolio_analytics(scores: DataFrame) -> DataFrame:
    """Per-segment portfolio: size, score mean and range, band counts, approvals at 500."""
    n = F.count(F.lit(1))
    return scores.groupBy("segment").agg(
        n.alias("users"),
        mean_half_up(F.col("score"), 1).alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        _band_count("Excellent").alias("excellent_count"),
        _band_count("Good").alias("good_count"),
        _band_count("Fair").alias("fair_count"),
        _band_count("Needs Improvement").alias("needs_improvement_count"),
        _band_count("Insufficient Data").alias("insufficient_data_count"),
        F.count_if(F.col("confidence") == "High").alias("high_confidence_count"),
        ratio_half_up(F.count_if(F.col("score") >= config.APPROVAL_CUTOFF), n, 3).alias("approval_rate_at_500"),
    )


# A score histogram: users per (segment, score, band, confidence).  It is at
# most segments x 901 scores x bands x levels rows whatever the number of
# users, and it can be updated from the changed users alone.
HISTOGRAM_KEYS = ["segment", "score", "score_band", "confidence"]


def score_histogram(scores: DataFrame, sign: int = 1) -> DataFrame:
    """Users per histogram cell; ``sign=-1`` gives the counts to subtract."""
    return scores.groupBy(*HISTOGRAM_KEYS).agg((F.count(F.lit(1)) * sign).alias("users"))


def update_histogram(histogram: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Histogram after replacing the ``removed`` score rows with the ``added`` ones."""
    parts = histogram.select(*HISTOGRAM_KEYS, "users").unionByName(score_histogram(removed, -1)).unionByName(
        score_histogram(added)
    )
    return parts.groupBy(*HISTOGRAM_KEYS).agg(F.sum("users").alias("users")).filter(F.col("users") != 0)


def portfolio_from_histogram(histogram: DataFrame) -> DataFrame:
    """:func:`portfolio_analytics` computed from a score histogram, exactly."""
    n = F.col("users")
    scored = F.col("score").isNotNull()

    def users_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    total = F.sum(n).cast("long")
    return histogram.groupBy("segment").agg(
        total.alias("users"),
        ratio_half_up(F.sum(F.when(scored, F.col("score").cast("long") * n)), users_where(scored), 1).alias(
            "avg_score"
        ),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *[users_where(F.col("score_band") == b).alias(f"{b.lower().replace(' ', '_')}_count")
          for b in config.BAND_NAMES],
        users_where(F.col("confidence") == "High").alias("high_confidence_count"),
        ratio_half_up(users_where(F.col("score") >= config.APPROVAL_CUTOFF), total, 3).alias("approval_rate_at_500"),
    )


def list_scores(scores: DataFrame, profiles: DataFrame, n: int = 20, user_id: str | None = None) -> DataFrame:
    """The first ``n`` scored borrowers by id (a top-n report), or one named borrower."""
    joined = scores.select("user_id", "score", "score_band", "confidence", "default_flag").join(
        profiles.select("user_id", "name"), "user_id", "left"
    )
    cols = ["user_id", "name", "score", "score_band", "confidence", "default_flag"]
    if user_id is not None:
        return joined.filter(F.col("user_id") == user_id).select(*cols)
    return joined.orderBy(F.col("user_id").cast("binary")).limit(n).select(*cols)


def component_breakdown(scores: DataFrame) -> DataFrame:
    """Per (user, component): points, maximum, percent of maximum and a tier."""
    stack = ", ".join(
        f"'{c}_score', `{c}_score`, {config.COMPONENT_MAX[c]}" for c in config.COMPONENTS
    )
    long = scores.selectExpr("user_id", f"stack({len(config.COMPONENTS)}, {stack}) as (component, points, max_points)")
    hundred_x = F.col("points").cast("long") * 100
    maxp = F.col("max_points").cast("long")
    return long.select(
        "user_id",
        "component",
        F.col("points").cast("int"),
        F.col("max_points").cast("int"),
        ratio_half_up(hundred_x, maxp, 1).alias("pct_of_max"),
        F.when(hundred_x > maxp * 70, "green").when(hundred_x > maxp * 40, "amber").otherwise("red").alias("tier"),
    )


def approval_fairness(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Approval rate of every gender, state and language group, against the best-placed group of its attribute.

    ``approval_ratio`` is null where nobody of the attribute is approved,
    ``good_approval_rate`` (among borrowers who repaid) where nobody repaid.
    """
    attributes = ("gender", "state", "language_pref")
    groups = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes)))
    rows = scores.select("user_id", (F.col("score") >= config.APPROVAL_CUTOFF).alias("approved")).join(
        profiles.select("user_id", "default_flag", groups.alias("g")), "user_id")
    good = ~F.col("default_flag")
    counted = rows.groupBy("g.attribute", "g.group_value").agg(
        F.count(F.lit(1)).alias("users"),
        (F.count_if("approved") / F.count(F.lit(1))).alias("approval_rate"),
        F.count_if(good).alias("good_users"),
        F.try_divide(F.count_if(good & F.col("approved")).cast("double"), F.count_if(good).cast("double")).alias("good_approval_rate"),
    )
    best = F.max("approval_rate").over(Window.partitionBy("attribute"))  # one row per group: few
    return counted.select("attribute", "group_value", "users", "approval_rate",
                          F.try_divide("approval_rate", best).alias("approval_ratio"), "good_users", "good_approval_rate")
