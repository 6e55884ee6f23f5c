"""Jobs that replace a table leave it behind, and running them again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from altcredit.functions.columns import ratio_half_up
from altcredit.operators.changes import score_drift
from altcredit.operators.reports import approval_fairness
from altcredit.plans import changes, clean_layer, reports
from altcredit.plans.store import stored_features
from altcredit.sources.tables import read_table, workspace

TABLES = {
    "rescored": changes.rescore, "updated_components": changes.update_matched, "recommendations": changes.recommend_modules,
    "portfolio": reports.portfolio_analytics, "quarantine": clean_layer.rejected_rows, "validation_report": clean_layer.validate_raw_tables,
}


@pytest.mark.parametrize("name", TABLES)
def test_table_is_written_and_stays_the_same(spark, tiny, name):
    first = TABLES[name](spark, tiny)
    columns = [c for c, kind in first.dtypes if kind != "timestamp"]
    rows = sorted(map(str, first.select(columns).collect()))
    stored = read_table(spark, f"{workspace(spark, tiny)}/{name}")
    assert sorted(map(str, stored.select(columns).collect())) == rows
    assert sorted(map(str, TABLES[name](spark, tiny).select(columns).collect())) == rows


def test_address_years_keep_their_fraction(spark, tiny):
    profiles = clean_layer.clean_profiles(spark, tiny).select("user_id", F.col("address_stability_years").alias("years"))
    both = stored_features(spark, tiny).join(profiles, "user_id")
    assert both.filter("years != floor(years)").count() > 0
    assert both.filter("NOT (address_stability_years <=> CAST(years AS DOUBLE))").count() == 0


def test_ratios_of_three_billion_borrowers(spark):
    n = 3_000_000_000
    row = spark.range(1).select(ratio_half_up(F.lit(n) * F.lit(n - 1), F.lit(n) * F.lit(n), 4), ratio_half_up(F.lit(-1), F.lit(3), 3)).first()
    assert tuple(row) == (1.0, -0.333)


def test_drift_counts_users_that_were_not_rescored(spark):
    rows = [("a", "s", 800, "Excellent", 0), ("b", "s", 600, "Fair", 0), ("b", "s", 700, "Good", 1), ("c", None, 100, "Insufficient Data", 0)]
    found = score_drift(spark.createDataFrame(rows, "user_id string, segment string, score int, score_band string, version long"))
    got = {(r.version, r.segment): (r.users, r.avg_score, r.excellent_share, r.good_share, r.fair_share, r.insufficient_data_share) for r in found.collect()}
    assert got == {(0, "s"): (2, 700.0, 0.5, 0.0, 0.5, 0.0), (1, "s"): (2, 750.0, 0.5, 0.5, 0.0, 0.0),
                   (0, None): (1, 100.0, 0.0, 0.0, 0.0, 1.0), (1, None): (1, 100.0, 0.0, 0.0, 0.0, 1.0)}


def test_approval_is_compared_with_the_best_placed_group(spark):
    scores = spark.createDataFrame([("a", 500), ("b", 499), ("c", 900), ("d", 0)], "user_id string, score int")
    profiles = spark.createDataFrame(
        [("a", "F", "X", None, False), ("b", "F", "X", None, True), ("c", "M", "X", None, False), ("d", None, "X", None, None)],
        "user_id string, gender string, state string, language_pref string, default_flag boolean")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in approval_fairness(scores, profiles).collect()}
    assert got == {
        ("gender", "F"): (2, 0.5, 0.5, 1, 1.0), ("gender", "M"): (1, 1.0, 1.0, 1, 1.0), ("gender", None): (1, 0.0, 0.0, 0, None),
        ("state", "X"): (4, 0.5, 1.0, 2, 1.0), ("language_pref", None): (4, 0.5, 1.0, 2, 1.0)}
