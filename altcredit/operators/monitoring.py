"""Watching the model from outside: how its inputs shift, and whether lessons go with fewer defaults."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit.functions.columns import parse_day
from altcredit.operators.cleaning import CLEANERS
from altcredit.operators.features import MODEL_INPUTS

# Share that stands for an empty bin, where the index would be infinite.
EMPTY_SHARE = 0.0001


def clean_each(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: CLEANERS[name](table) for name, table in raw.items()}


def clean_period(
    raw: dict[str, DataFrame], start: date, end: date, cleaned: Callable[[dict], dict[str, DataFrame]] = clean_each
) -> dict[str, DataFrame]:
    """The clean tables from what happened from ``start`` to before ``end`` (00:00 UTC).

    Payments and lessons count by arrival, sessions by their own time and
    bills by due date, unpaid if the payment came later; rows without that
    date are left out.  Profiles and land records count in full.  ``cleaned``
    turns the period's raw tables into clean ones.
    """
    first, last = (F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc)) for d in (start, end))
    raw = dict(raw)
    for name in ("upi_transactions", "literacy_engagement"):
        raw[name] = raw[name].filter((F.col("received_at") >= first) & (F.col("received_at") < last))
    due = parse_day("due_date")
    raw["bill_payments"] = raw["bill_payments"].filter((due >= F.lit(start)) & (due < F.lit(end))).withColumn(
        "payment_date", F.when(parse_day("payment_date") < F.lit(end), F.col("payment_date")))
    clean = cleaned(raw)
    clean["device_logs"] = clean["device_logs"].filter((F.col("log_ts") >= first) & (F.col("log_ts") < last))
    return clean


def input_drift(baseline: DataFrame, current: DataFrame, inputs: list[str] = MODEL_INPUTS, bins: int = 10) -> DataFrame:
    """Population stability index of each input between two feature tables, with both means.

    The limits are the baseline's quantiles; equal ones count once, and
    missing values fall into the last bin.
    """
    def values(features: DataFrame, is_current: int) -> DataFrame:
        return features.unpivot([], inputs, "input", "value").withColumn("_current", F.lit(is_current))

    # Inputs are rounded, so the windows below see far fewer rows than there are users.
    counts = values(baseline, 0).unionByName(values(current, 1)).groupBy("input", "value").agg(
        F.count_if(F.col("_current") == 0).alias("b"), F.count_if(F.col("_current") == 1).alias("c"))
    whole = Window.partitionBy("input")
    upwards = whole.orderBy(F.asc_nulls_last("value"))
    below = F.coalesce(F.sum("b").over(upwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = counts.select("*", F.sum("b").over(whole).alias("b_all"), F.sum("c").over(whole).alias("c_all"), below.alias("_below"))

    def quantiles(users):  # how many of the limits lie at or below a value that so many users reach
        return F.least(F.floor(users * bins / F.col("b_all")), F.lit(bins - 1))

    is_limit = F.col("value").isNotNull() & (quantiles(F.col("_below") + F.col("b")) > quantiles(F.col("_below")))
    binned = reached.withColumn("_limit", F.coalesce(is_limit, F.lit(False)).cast("int")).withColumn(
        "_bin", F.coalesce(F.sum("_limit").over(upwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_bin = binned.groupBy("input", "_bin", "b_all", "c_all").agg(
        F.sum("b").alias("b"), F.sum("c").alias("c"),
        F.sum(F.col("value") * F.col("b")).alias("b_sum"), F.sum(F.col("value") * F.col("c")).alias("c_sum"))

    def share(part: str):
        found = F.try_divide(F.col(part), F.col(f"{part}_all"))
        return F.when(found > 0, found).otherwise(EMPTY_SHARE)

    b, c = share("b"), share("c")
    return per_bin.groupBy("input").agg(
        F.sum((c - b) * F.ln(c / b)).alias("psi"),
        F.try_divide(F.sum("b_sum"), F.first("b_all")).alias("baseline_mean"),
        F.try_divide(F.sum("c_sum"), F.first("c_all")).alias("current_mean"))


def literacy_effect(profiles: DataFrame, lessons: DataFrame) -> DataFrame:
    """Default rates of borrowers who completed a lesson against similar ones who didn't, per segment and over all.

    Similar are borrowers of one segment, income bucket and twentieth of
    prior risk.  They are counted per such cell, so nobody is paired up.
    """
    learners = lessons.filter("completion_flag").select("user_id").distinct().withColumn("_learner", F.lit(True))
    learner, default = F.coalesce("_learner", F.lit(False)), F.coalesce("default_flag", F.lit(False))
    cells = profiles.join(learners, "user_id", "left").groupBy(
        "segment", "income_bucket", F.floor(20 * F.col("default_probability")).alias("risk")
    ).agg(
        F.count_if(learner).alias("l"), F.count_if(~learner).alias("n"),
        F.count_if(learner & default).alias("l_bad"), F.count_if(~learner & default).alias("n_bad"))
    matched = F.col("l") > 0
    sums = cells.rollup("segment").agg(
        F.when(F.grouping("segment") == 1, "all").otherwise("segment").alias("level"),
        *(F.sum(name).alias(name) for name in ("l", "n", "l_bad", "n_bad")),
        F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("m"),
        F.sum(F.when(matched, F.col("n_bad")).otherwise(0)).alias("m_bad"),
        F.sum(F.when(matched, F.col("n") * F.col("l_bad") / F.col("l"))).alias("similar"))
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return sums.select(
        "level", "segment", F.col("l").alias("learners"), F.col("n").alias("non_learners"), F.col("m").alias("matched_non_learners"),
        rate("l_bad", "l").alias("learner_default_rate"), rate("n_bad", "n").alias("non_learner_default_rate"),
        rate("m_bad", "m").alias("matched_default_rate"), rate("similar", "m").alias("similar_learner_default_rate"),
        F.try_divide(rate("similar", "m"), rate("m_bad", "m")).alias("default_ratio"))
