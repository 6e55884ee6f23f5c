"""Lending decisions with their reasons, and what each borrower could do for a better score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config
from altcredit.functions.columns import ratio_half_up


def lending_decisions(scores: DataFrame, attributions: DataFrame, reasons: int = config.DECISION_REASONS) -> DataFrame:
    """Each scored applicant's decision by score band, and the model inputs that speak against them.

    ``reasons`` holds the inputs with a negative attribution, the strongest
    first, ties by name; it is empty where nothing counts against someone.
    """
    # A user has one attribution per model input, so the lists are short.
    against = attributions.filter("attribution < 0").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("attribution", "feature"))).alias("_against"))
    decision = F.create_map(*(F.lit(text) for pair in config.BAND_DECISIONS.items() for text in pair))
    return scores.join(against, "user_id", "left").select(
        "user_id", "score", "score_band", "confidence", decision[F.col("score_band")].alias("decision"),
        F.coalesce(F.slice("_against", 1, reasons)["feature"], F.array().cast("array<string>")).alias("reasons"))


def with_actions(features: DataFrame, bills: DataFrame) -> DataFrame:
    """Every feature row as it is (``action`` null), and once more per action open to the borrower, as if taken.

    An action changes one input from ``old_value`` to ``new_value``.
    """
    on_time = F.coalesce("is_on_time", F.lit(False))
    counts = bills.groupBy("user_id").agg(F.count(F.lit(1)).alias("_bills"), F.count_if(on_time).alias("_on_time"))
    more = F.lit(config.ADVISED_BILLS)
    timeliness = ratio_half_up(F.coalesce("_on_time", F.lit(0)) + more, F.coalesce("_bills", F.lit(0)) + more, 4)
    savings = F.lit(config.ADVISED_SAVINGS_RATIO)
    # action: (input, its new value, whether the action is open)
    actions = {
        "link_pan": ("pan_verified_flag", F.lit(1.0), F.col("pan_verified_flag") == 0),
        "link_aadhaar": ("aadhaar_linked_flag", F.lit(1.0), F.col("aadhaar_linked_flag") == 0),
        "raise_savings": ("savings_ratio", savings, F.col("savings_ratio") < savings),
        "pay_six_bills": ("bill_payment_timeliness_score", timeliness, timeliness > F.col("bill_payment_timeliness_score")),
        "complete_three_modules": (
            "modules_completed_count", F.col("modules_completed_count") + config.ADVISED_MODULES, F.lit(True)),
    }

    def step(action, old, new):
        return F.struct(F.lit(action).cast("string").alias("action"), old.cast("double").alias("old_value"),
                        new.cast("double").alias("new_value"))

    steps = [F.when(is_open, step(name, F.col(changed), new)) for name, (changed, new, is_open) in actions.items()]
    as_is = step(None, F.lit(None), F.lit(None))
    rows = features.join(counts, "user_id", "left").withColumn("_step", F.explode(F.array_compact(F.array(as_is, *steps))))
    rows = rows.select(*features.columns, "_step.*")
    return rows.withColumns({
        changed: F.when(F.col("action") == name, F.col("new_value")).otherwise(F.col(changed))
        for name, (changed, _, _) in actions.items()})


def action_gains(scored: DataFrame) -> DataFrame:
    """What each action of :func:`with_actions` would add to the borrower's ``score``, the best first."""
    user = Window.partitionBy("user_id")  # a row per action
    current = F.max(F.when(F.col("action").isNull(), F.col("score"))).over(user)
    gains = scored.withColumn("current_score", current).filter("action IS NOT NULL").withColumn(
        "gain", F.col("score") - F.col("current_score"))
    return gains.select(
        "user_id", "action", "old_value", "new_value", "current_score", F.col("score").alias("new_score"), "gain",
        F.row_number().over(user.orderBy(F.desc("gain"), "action")).alias("action_rank"))
