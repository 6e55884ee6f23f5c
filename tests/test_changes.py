"""Snapshot diff, update-only merge and history lookups on built rows."""

import pytest
from pyspark.sql import functions as F

from altcredit.operators import changes

SCHEMA = "user_id string, a int, b string"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_table_changes_round_trip(spark):
    # Made-up snapshots with an insert, a delete, an update and NULL values.
    old = spark.createDataFrame(
        [("u1", 1, "x"), ("u2", 2, None), ("u3", 3, "z"), ("u4", None, None)], SCHEMA
    )
    new = spark.createDataFrame(
        [("u1", 1, "x"), ("u2", 2, "y"), ("u4", None, None), ("u5", 5, "n")], SCHEMA
    )
    diff = changes.table_changes(old, new, ["user_id"])
    kinds = {(r.user_id, r._change_type) for r in diff.collect()}
    assert kinds == {("u2", "update_preimage"), ("u2", "update_postimage"), ("u3", "delete"), ("u5", "insert")}
    assert _sorted(changes.apply_changes(old, diff, ["user_id"])) == _sorted(new)
    assert {r.user_id for r in changes.changed_users(diff).collect()} == {"u2", "u5"}


def test_update_matched_never_inserts(spark):
    target = spark.createDataFrame([("u1", 10), ("u2", 20)], "user_id string, s int")
    source = spark.createDataFrame([("u2", None), ("u9", 99)], "user_id string, s int")
    out = changes.update_matched(target, source, "user_id", {"s": "s"})
    assert _sorted(out) == [("u1", 10, False), ("u2", None, True)]


def test_update_matched_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("u1", 10)], "user_id string, s int")
    source = spark.createDataFrame([("u1", 1), ("u1", 2)], "user_id string, s int")
    with pytest.raises(changes.DuplicateSourceKeys):
        changes.update_matched(target, source, "user_id", {"s": "s"})


def test_scores_as_of_and_change_history(spark):
    cols = changes.SCORE_COLUMNS
    base = {c: None for c in cols}

    def row(uid, score, version, kind="upsert"):
        r = dict(base, user_id=uid, score=score, score_method="weighted")
        return tuple(r[c] for c in cols) + ("seg", version, None, kind)

    schema = (
        "user_id string, score int, score_band string, confidence string, payment_discipline_score int, "
        "financial_stability_score int, asset_verification_score int, digital_trust_score int, "
        "financial_awareness_score int, score_method string, segment string, version long, "
        "committed_at timestamp, _change_type string"
    )
    history = spark.createDataFrame(
        [row("u1", 500, 0), row("u2", 600, 0), row("u1", 550, 1), row("u3", 700, 2)], schema
    )
    at1 = {r.user_id: r.score for r in changes.scores_as_of(history, 1).collect()}
    assert at1 == {"u1": 550, "u2": 600}
    lines = {r.version: (r.rows_inserted, r.rows_updated) for r in changes.change_history(history).collect()}
    assert lines == {0: (2, 0), 1: (0, 1), 2: (1, 0)}
    journey = {(r.user_id, r.version): r.score_change for r in changes.score_journey(history).collect()}
    assert journey[("u1", 1)] == 50 and journey[("u1", 0)] is None


def test_histogram_portfolio_equals_direct_portfolio(spark):
    from altcredit.operators import reports

    rows = [
        ("u1", "gig", 900, "Excellent", "High"), ("u2", "gig", 499, "Needs Improvement", "Low"),
        ("u3", "gig", 500, "Fair", "High"), ("u4", None, 120, "Insufficient Data", "Medium"),
        ("u5", "farm", None, "Insufficient Data", "Low"), ("u6", "farm", 651, "Good", "High"),
        ("u7", "farm", 652, "Good", "Low"),
    ]
    scores = spark.createDataFrame(rows, "user_id string, segment string, score int, score_band string, confidence string")
    want = _sorted(reports.portfolio_analytics(scores))
    assert _sorted(reports.portfolio_from_histogram(reports.score_histogram(scores))) == want
    # Replace two users' rows through a delta and compare with the direct result again.
    new_rows = spark.createDataFrame(
        [("u2", "gig", 777, "Excellent", "Low"), ("u5", "farm", 300, "Needs Improvement", "Low")],
        "user_id string, segment string, score int, score_band string, confidence string",
    )
    removed = scores.filter(F.col("user_id").isin("u2", "u5"))
    after = scores.filter(~F.col("user_id").isin("u2", "u5")).unionByName(new_rows)
    hist = reports.update_histogram(reports.score_histogram(scores), removed, new_rows)
    assert _sorted(reports.portfolio_from_histogram(hist)) == _sorted(reports.portfolio_analytics(after))
