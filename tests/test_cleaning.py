"""Cleaning invariants on the odd tables and on built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from altcredit.operators import cleaning
from altcredit.plans.batch import clean_tables
from altcredit.sources.schemas import CLEANED_TABLES
from altcredit.sources.tables import read_raw, replaced


def test_kept_plus_rejected_is_every_raw_row(spark, odd):
    raw = {n: read_raw(spark, odd, n) for n in CLEANED_TABLES}
    rejected = {r.table_name: r["count"] for r in cleaning.rejected_rows(raw).groupBy("table_name").count().collect()}
    for name, key in CLEANED_TABLES.items():
        cleaned = cleaning.CLEANERS[name](raw[name])
        kept = cleaned.count()
        assert kept == cleaned.select(key).distinct().count(), name
        assert cleaned.filter(F.col(key).isNull()).count() == 0, name
        assert kept + rejected.get(name, 0) == raw[name].count(), name


def test_transactions_keep_earliest_delivery(spark):
    schema = (
        "txn_id string, user_id string, amount double, merchant_name string, merchant_category string, "
        "txn_type string, timestamp string, is_p2p boolean, received_at timestamp"
    )
    # Made-up payments, including deliberately broken ids, amounts and times.
    rows = [
        (" T1 ", "U1", 50.0, "m", "food", "Credit", "2025-07-01 10:00:00", False, datetime(2025, 7, 2)),
        ("T1", "U1", 50.0, "m", "food", "credit", "2025-07-01 10:00:00", False, datetime(2025, 7, 1)),
        ("T2", "U1", -5.0, "m", "food", "debit", "01/07/2025 03:30", False, datetime(2025, 7, 1)),
        ("T3", " ", 5.0, "m", "food", "debit", "01/07/2025 03:30", False, datetime(2025, 7, 1)),
        ("T4", "U2", 150.0, "m", "food", None, "not a time", True, datetime(2025, 7, 1)),
    ]
    out = {r.txn_id: r for r in cleaning.clean_transactions(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"T1", "T4"}
    assert out["T1"].received_at == datetime(2025, 7, 1) and out["T1"].is_credit is True
    assert out["T1"].hour_of_day == 10 and out["T1"].day_of_week == 3 and out["T1"].amount_bucket == "micro"
    assert out["T4"].txn_ts is None and out["T4"].is_credit is None and out["T4"].amount_bucket == "small"


def test_conflicting_profiles_are_dropped(spark, odd):
    raw = read_raw(spark, odd, "user_profiles")
    cleaned = cleaning.clean_profiles(raw)
    trimmed = raw.withColumn("user_id", F.trim("user_id")).filter(
        F.col("user_id").isNotNull() & (F.col("user_id") != "") & (F.col("monthly_income_actual") > 0)
    )
    distinct_rows = trimmed.drop("segment").distinct().groupBy("user_id").count()
    ambiguous = {r.user_id for r in distinct_rows.filter("count > 1").collect()}
    kept = {r.user_id for r in cleaned.collect()}
    assert not (ambiguous & kept)


def test_rows_without_repeats_are_not_shuffled(spark, odd, tmp_path):
    raw, rule = read_raw(spark, odd, "upi_transactions"), cleaning.TRANSACTIONS
    marks = replaced(rule.repeated(raw), f"{tmp_path}/marks")
    kept = rule.kept(raw, marks, replaced(rule.settle(raw, marks), f"{tmp_path}/settled"))
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    ids, expected = kept.select("txn_id", "received_at"), rule.kept(raw).select("txn_id", "received_at")
    assert ids.exceptAll(expected).isEmpty() and expected.exceptAll(ids).isEmpty()


def test_single_rows_survive_being_taken_for_repeats(spark):
    # Made-up payments; the second one never got a time of arrival.
    raw = spark.createDataFrame(
        [("T1", "U1", 50.0, datetime(2025, 7, 1)), ("T2", "U1", 60.0, None)],
        "txn_id string, user_id string, amount double, received_at timestamp",
    ).selectExpr("*", *(f"'x' AS {c}" for c in ("merchant_name", "merchant_category", "txn_type", "timestamp")), "false AS is_p2p")
    rule = cleaning.TRANSACTIONS
    everything = rule.usable(raw).select(rule._mark().alias("mark"))
    assert {(r.txn_id, r.amount) for r in rule.kept(raw, everything).collect()} == {("T1", 50.0), ("T2", 60.0)}
    assert rule.rejected(raw, rule.settle(raw, everything)).isEmpty()


def test_stored_repeats_spare_every_table_a_shuffle(spark, odd, tmp_path):
    raw = {n: read_raw(spark, odd, n) for n in ("bill_payments", "device_logs")}
    clean, _ = clean_tables(spark, raw, str(tmp_path))
    for name, table in clean.items():
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString(), name
        assert table.count() == cleaning.CLEANERS[name](raw[name]).count(), name


def test_few_repeats_are_sent_to_every_task_whatever_spark_takes_for_small(spark, odd, tmp_path):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        clean, _ = clean_tables(spark, {"device_logs": read_raw(spark, odd, "device_logs")}, str(tmp_path))
        plan = clean["device_logs"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
