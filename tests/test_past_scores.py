"""Scores of earlier dates against the whole job over only the rows known then."""

from datetime import date, datetime

from pyspark.sql import functions as F

from altcredit.functions.columns import parse_day
from altcredit.operators import features, scoring
from altcredit.operators.cleaning import CLEANERS
from altcredit.plans import reports
from altcredit.plans.features import features_from_clean
from altcredit.sources.schemas import CLEANED_TABLES
from altcredit.sources.tables import read_raw, read_table


def test_equal_to_the_whole_job_over_what_was_known(spark, tiny, tmp_path):
    path, cutoffs = str(tmp_path / "scores"), [date(2025, 9, 1), date(2025, 12, 1)]
    found = [r.asDict() for r in reports.monthly_scores(spark, tiny, cutoffs, path).collect()]
    before = {}
    for cutoff in cutoffs:
        at, day = F.lit(datetime(cutoff.year, cutoff.month, 1)), F.lit(cutoff)
        raw = {name: read_raw(spark, tiny, name) for name in CLEANED_TABLES}
        for name in ("upi_transactions", "literacy_engagement"):
            raw[name] = raw[name].filter(F.col("received_at") < at)
        raw["bill_payments"] = raw["bill_payments"].filter(parse_day("due_date") < day).withColumn(
            "payment_date", F.when(parse_day("payment_date") < day, F.col("payment_date")))
        known = {name: CLEANERS[name](table) for name, table in raw.items()}
        known["device_logs"] = known["device_logs"].filter(F.col("log_ts") < at)
        known["upi_transactions"] = features.payment_measures(known["upi_transactions"])
        want = {r.user_id: r for r in scoring.weighted_scores(features_from_clean(known)).collect()}
        rows = {r["user_id"]: r for r in found if r["as_of"] == cutoff}
        assert rows.keys() == want.keys()
        for user, row in rows.items():
            assert row["score_change"] == (row["score"] - before[user] if before else None)
            assert all(row[c] == want[user][c] for c in ("score", "score_band", "confidence", *scoring.POINT_COLUMNS))
        before = {user: row["score"] for user, row in rows.items()}
    reports.monthly_scores(spark, tiny, cutoffs[:1], path)  # replaces its own part only
    assert read_table(spark, path).count() == len(found)
