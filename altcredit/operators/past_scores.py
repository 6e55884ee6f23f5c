"""Scores as they would have stood at earlier dates, from only what was known then.

Each event is summed once, under the first cut-off that knows it; every cut-off
then adds up the sums before it.  So the events are read and shuffled once for
any number of cut-offs.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit.functions.columns import ratio_half_up, round_half_up, stability
from altcredit.operators.features import best_land_record, payment_measures
from altcredit.operators.scoring import weighted_scores


def known_totals(rows: DataFrame, known: str, cutoffs: list[date], keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """``totals`` (sums) per ``keys`` and ``as_of``, over the rows whose ``known`` date or time lies before that cut-off.

    Rows without one are left out.
    """
    timed = dict(rows.dtypes)[known] != "date"
    limits = [datetime(c.year, c.month, c.day, tzinfo=timezone.utc) if timed else c for c in cutoffs]
    missed = sum((F.col(known) >= F.lit(limit)).cast("int") for limit in limits)
    first = rows.filter(F.col(known) < F.lit(max(limits))).groupBy(*keys, missed.alias("_missed")).agg(
        *(F.sum(total).alias(name) for name, total in totals.items()))
    later = F.explode(F.slice(F.array(*map(F.lit, sorted(cutoffs))), F.col("_missed") + 1, len(cutoffs)))
    return first.withColumn("as_of", later).groupBy(*keys, "as_of").agg(*(F.sum(name).alias(name) for name in totals))


def past_scores(clean: dict[str, DataFrame], cutoffs: list[date]) -> DataFrame:
    """The weighted score of every clean borrower at each cut-off (00:00 UTC), with or without activity.

    A bill counts from its due date and as paid from its payment date, a
    session from its own time, payments and lessons from their arrival.
    Profiles and land records count in full.
    """
    one, user = F.lit(1), ["user_id"]
    bill = lambda known, bills, on_time, paid: F.struct(
        known.alias("known"), F.lit(bills).alias("bills"), on_time.cast("int").alias("on_time"), F.lit(paid).alias("paid"))
    events = F.array(
        bill(F.col("due_date"), 1, F.coalesce("is_on_time", F.lit(False)), 0),
        bill(F.when(F.col("is_paid") & F.col("due_date").isNotNull(), F.greatest("due_date", "payment_date")), 0, F.lit(0), 1))
    bills = known_totals(clean["bill_payments"].select("user_id", F.explode(events).alias("e")).select("user_id", "e.*"), "known", cutoffs, user,
                         {name: F.col(name) for name in ("bills", "on_time", "paid")})

    payments = payment_measures(clean["upi_transactions"], "received_at").filter(F.col("year").isNotNull())
    months = known_totals(payments, "received_at", cutoffs, ["user_id", "year", "month"], {"inflow": F.col("inflow")})
    income = months.groupBy("user_id", "as_of").agg(round_half_up(stability(F.col("inflow").cast("double")), 4).alias("income_stability_cv"))

    sessions = known_totals(clean["device_logs"], "log_ts", cutoffs, user, {
        "sessions": one, "same_device": (~F.coalesce("device_change_flag", F.lit(True))).cast("int")})
    lessons = known_totals(clean["literacy_engagement"], "received_at", cutoffs, user, {"quiz_total": F.col("quiz_score"), "quizzes": one})
    land = best_land_record(clean["land_records"]).select("user_id", "ownership_score", F.lit(True).alias("has_land"))

    everyone = clean["user_profiles"].select("user_id", "segment", "default_flag", F.explode(F.array(*map(F.lit, cutoffs))).alias("as_of"))
    for part in (bills, income, sessions, lessons):
        everyone = everyone.join(part, ["user_id", "as_of"], "left")
    has = [F.col("bills") > 0, F.col("paid") > 0, F.col("has_land"), F.col("sessions") > 0, F.col("quizzes") > 0]
    filled = lambda value: F.coalesce(value, F.lit(0.0))
    features = everyone.join(land, "user_id", "left").select(
        "user_id", "as_of", "segment", "default_flag",
        filled(ratio_half_up(F.col("on_time"), F.col("bills"), 4)).alias("bill_payment_timeliness_score"),
        filled(F.col("income_stability_cv")).alias("income_stability_cv"), filled(F.col("ownership_score")).alias("ownership_score"),
        filled(ratio_half_up(F.col("same_device"), F.col("sessions"), 4)).alias("device_consistency_score"),
        filled(ratio_half_up(F.col("quiz_total"), F.col("quizzes"), 2)).alias("overall_literacy_score"),
        (sum(F.coalesce(h, F.lit(False)).cast("int") for h in has) / F.lit(5.0)).alias("data_completeness"))
    return weighted_scores(features, also=("as_of",))
