"""Lending decisions and advice on hand-worked rows, and the laws of both jobs on the small tables."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from altcredit.operators import decisions
from altcredit.operators.features import MODEL_INPUTS
from altcredit.plans import decisions as jobs
from altcredit.plans import models
from altcredit.sources.tables import read_table


def test_reasons_are_the_strongest_inputs_against_the_applicant(spark):
    scores = spark.createDataFrame(
        [("a", 800, "Excellent", "High"), ("b", 100, "Insufficient Data", "Low"), ("c", 510, "Fair", "Low")],
        "user_id string, score int, score_band string, confidence string")
    parts = [("a", "x", 0.5), ("a", "y", 0.0)]
    parts += [("b", name, value) for name, value in [("v", -0.1), ("u", -0.3), ("t", -0.3), ("s", -0.2), ("r", -0.05), ("q", 0.9)]]
    found = decisions.lending_decisions(scores, spark.createDataFrame(parts, "user_id string, feature string, attribution double"))
    assert {r.user_id: (r.decision, r.reasons) for r in found.collect()} == {
        "a": ("approve", []), "b": ("too_little_data", ["t", "u", "s", "v"]), "c": ("with_conditions", [])}


def _features(spark, **inputs):
    rows = [(user, *(float(values.get(name, 1.0)) for name in MODEL_INPUTS)) for user, values in inputs.items()]
    return spark.createDataFrame(rows, ["user_id", *MODEL_INPUTS])


def test_only_open_actions_are_tried(spark):
    features = _features(
        spark,
        keen={"savings_ratio": 0.2, "modules_completed_count": 2},
        new={"pan_verified_flag": 0, "aadhaar_linked_flag": 0, "savings_ratio": -3, "bill_payment_timeliness_score": 0},
        late={"bill_payment_timeliness_score": 0.3333})
    bills = spark.createDataFrame(
        [("late", True), ("late", False), ("late", None), ("keen", True)], "user_id string, is_on_time boolean")
    rows = decisions.with_actions(features, bills).collect()
    tried = {(r.user_id, r.action): (r.old_value, r.new_value) for r in rows}
    assert tried == {
        **{(user, None): (None, None) for user in ("keen", "new", "late")},
        ("keen", "complete_three_modules"): (2.0, 5.0), ("late", "complete_three_modules"): (1.0, 4.0),
        ("new", "complete_three_modules"): (1.0, 4.0), ("new", "link_pan"): (0.0, 1.0), ("new", "link_aadhaar"): (0.0, 1.0),
        ("new", "raise_savings"): (-3.0, 0.15), ("new", "pay_six_bills"): (0.0, 1.0), ("late", "pay_six_bills"): (0.3333, 0.7778)}
    pan = next(r for r in rows if (r.user_id, r.action) == ("new", "link_pan"))
    assert (pan.pan_verified_flag, pan.aadhaar_linked_flag, pan.savings_ratio) == (1.0, 0.0, -3.0)


def test_actions_are_ranked_by_gain(spark):
    scored = spark.createDataFrame(
        [("a", None, 500), ("a", "z", 520), ("a", "y", 490), ("a", "x", 490), ("b", None, 100), ("b", "z", 100)],
        "user_id string, action string, score int").selectExpr("*", "0D AS old_value", "1D AS new_value")
    found = {(r.user_id, r.action): (r.current_score, r.new_score, r.gain, r.action_rank) for r in decisions.action_gains(scored).collect()}
    assert found == {("a", "z"): (500, 520, 20, 1), ("a", "x"): (500, 490, -10, 2), ("a", "y"): (500, 490, -10, 3), ("b", "z"): (100, 100, 0, 1)}


def test_a_repeated_run_replaces_only_its_own_decisions(spark, tiny):
    first_run = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
    first = {r.user_id: r for r in jobs.lending_decisions(spark, tiny, first_run).collect()}
    second = jobs.lending_decisions(spark, tiny)
    again = {r.user_id: r for r in jobs.lending_decisions(spark, tiny, first_run).collect()}
    register = read_table(spark, jobs.decision_register(spark, tiny))
    assert first == again and len(first) == second.count() == models.model_features(spark, tiny).count()
    assert {r["count"] for r in register.groupBy("decided_at").count().collect()} == {len(first)}
    assert register.select("decided_at").distinct().count() == 2
    against = {(r.user_id, r.feature) for r in models.explain_scores(spark, tiny).filter("attribution < 0").collect()}
    assert all((r.user_id, reason) in against for r in first.values() for reason in r.reasons)


def test_current_scores_of_the_advice_are_the_final_scores(spark, tiny):
    advice = jobs.improvement_actions(spark, tiny)
    final = {r.user_id: r.score for r in models.blend_score(spark, tiny).collect()}
    rows = advice.collect()
    assert {r.user_id: r.current_score for r in rows} == final
    assert all(r.gain == r.new_score - r.current_score for r in rows)
    assert advice.filter(F.col("action_rank") == 1).count() == len(final)
