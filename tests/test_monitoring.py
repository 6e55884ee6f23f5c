"""Input drift, the effect of lessons, detector quality and tree tuning against plain recomputation."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from altcredit.operators import monitoring, tuning
from altcredit.operators.attribution import read_tree_nodes
from altcredit.plans import reports, tuning as tuning_jobs


def _psi(baseline, current):
    ordered = sorted(baseline)
    limits = sorted({next(v for v in ordered if sum(x <= v for x in ordered) * 10 >= i * len(ordered)) for i in range(1, 10)})
    place = lambda v: next((i for i, limit in enumerate(limits) if v <= limit), len(limits))
    total = 0.0
    for i in range(len(limits) + 1):
        b, c = (sum(place(v) == i for v in values) / len(values) or 0.0001 for values in (baseline, current))
        total += (c - b) * math.log(c / b)
    return total


@pytest.mark.parametrize("baseline,current", [
    ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11], [3, 3, 3, 12, 13, 0, 4]),
    ([0, 0, 0, 0, 0, 0, 0, 5], [0, 5, 6, 6]),
    ([2, 2, 2], [1, 3, 2, 9]),
])
def test_drift_equals_plain_bins(spark, baseline, current):
    frames = [spark.createDataFrame([(float(v), 1.0) for v in values], ["x", "same"]) for values in (baseline, current)]
    found = {r.input: r for r in monitoring.input_drift(*frames, ["x", "same"]).collect()}
    assert found["x"].psi == pytest.approx(_psi(baseline, current))
    assert found["x"].baseline_mean == pytest.approx(np.mean(baseline)) and found["x"].current_mean == pytest.approx(np.mean(current))
    assert found["same"].psi == 0.0


def test_profile_and_land_inputs_never_drift(spark, tiny):
    found = {r.input: r.psi for r in reports.input_drift(spark, tiny).collect()}
    assert len(found) == 30 and all(psi >= 0 for psi in found.values())
    fixed = ("pan_verified_flag", "aadhaar_linked_flag", "bank_account_vintage_months", "address_stability_years",
             "account_age_months", "land_ownership_flag", "property_value_score", "ownership_score")
    assert all(found[name] == 0.0 for name in fixed)
    assert found["savings_ratio"] > 0


def test_lesson_effect_compares_similar_borrowers(spark):
    people = [  # user, segment, income bucket, prior risk, defaulted
        ("a", "x", "low", 0.10, True), ("b", "x", "low", 0.12, False), ("c", "x", "low", 0.14, True), ("d", "x", "low", 0.15, False),
        ("e", None, "low", 0.10, False), ("f", None, "low", 0.10, True), ("g", "y", "low", 0.10, True)]
    profiles = spark.createDataFrame(people, "user_id string, segment string, income_bucket string, default_probability double, default_flag boolean")
    lessons = spark.createDataFrame(
        [("a", True), ("a", True), ("b", True), ("c", False), ("e", True), ("stranger", True), ("d", None)], "user_id string, completion_flag boolean")
    found = {(r.level, r.segment): tuple(r)[2:] for r in monitoring.literacy_effect(profiles, lessons).collect()}
    assert found == {
        # c has two similar learners, one of whom defaulted; d has a higher prior risk than both
        ("segment", "x"): (2, 2, 1, 0.5, 0.5, 1.0, 0.5, 0.5),
        ("segment", None): (1, 1, 1, 0.0, 1.0, 1.0, 0.0, 0.0),
        ("segment", "y"): (0, 1, 0, None, 1.0, None, None, None),
        ("all", None): (3, 4, 2, pytest.approx(1 / 3), 0.75, 1.0, 0.25, 0.25)}


def test_first_trees_are_the_shorter_model(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    rows = spark.createDataFrame([(float(a), float(b), float(a * b > 0)) for a, b in x], ["a", "b", "label"])
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(rows).repartition(2).persist()
    fit = lambda k: GBTClassifier(featuresCol="v", maxIter=k, maxDepth=3, seed=1).fit(rows)
    model = fit(6)
    model.write().save(str(tmp_path / "model"))
    staged = tuning.margins_by_rounds(rows, model, read_tree_nodes(spark, str(tmp_path / "model")), (2, 6))
    for k in (2, 6):
        gap = F.abs(vector_to_array("rawPrediction")[1] - F.col(f"margin_{k}"))
        assert fit(k).transform(staged).agg(F.max(gap)).first()[0] < 1e-9


def test_tuning_chooses_one_setting_by_validation(spark, data_dir):
    rows = tuning_jobs.tune_meta_model(spark, data_dir("sf0.01"), depths=(2, 3), rounds=(2, 4)).collect()
    assert {(r.max_depth, r.rounds) for r in rows} == {(2, 2), (2, 4), (3, 2), (3, 4)}
    chosen, = [r for r in rows if r.chosen]
    assert chosen.validation_auc == max(r.validation_auc for r in rows)
    assert chosen.test_auc is not None and all(r.test_auc is None for r in rows if r is not chosen)
