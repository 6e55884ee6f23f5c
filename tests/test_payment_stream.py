"""The payment stream on a few made-up payments, delivered again with other values and out of batch."""

from datetime import datetime

from pyspark.sql import functions as F

from altcredit.operators.features import FLAGS, MODEL_INPUTS, PAYMENT_MEASURES
from altcredit.sources.schemas import RAW_SCHEMAS
from altcredit.sources.tables import read_table
from altcredit.streaming import payments


def _payment(txn, user, amount, kind, at, received):
    return (txn, user, amount, "shop", "food", kind, at, kind == "debit", datetime(2025, 8, received, 12))


def test_first_delivery_counts_once(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    features = spark.createDataFrame([("a",), ("b",)], "user_id string").select(
        "user_id", F.lit("gig_worker").alias("segment"), F.lit(False).alias("default_flag"), F.lit(1.0).alias("data_completeness"),
        *(F.lit(9.0).alias(name) for name in MODEL_INPUTS), *(F.lit(int(flag != "has_digital_data")).alias(flag) for flag in FLAGS))
    payments.write_starting_features(features, work)
    batches = [
        [_payment("t1", "a", 100.0, "credit", "2025-07-01 10:00:00", 1), _payment("t1", "a", 100.0, "credit", "", 3),
         _payment("t2", "a", None, "debit", "2025-07-02 10:00:00", 2), _payment("t3", "stranger", 5.0, "debit", "2025-07-02 10:00:00", 2)],
        [_payment(None, "a", 5.0, "debit", "2025-07-02 10:00:00", 4)],
        [_payment("t1", "a", 100.0, "credit", "2025-07-01 10:00:00", 9), _payment("t2", "a", 40.0, "debit", "2025-07-02 01:00:00", 9)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS["upi_transactions"]).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RAW_SCHEMAS["upi_transactions"]).parquet(landing)
        payments.start_payments(stream, work).awaitTermination()
    found = {r.user_id: r for r in payments.payment_scores(spark, work).collect()}
    assert found.keys() == {"a", "b"}
    a, b = found["a"], found["b"]
    assert (a.savings_ratio, a.expense_to_income_ratio, a.income_diversification, a.p2p_vs_merchant_ratio) == (0.6, 0.4, 1.0, 1.0)
    assert a.nighttime_txn_ratio == 0.0  # counts only for users with app sessions
    assert (b.savings_ratio, b.income_diversification, b.financial_stability_score) == (0.0, 0.0, 0)
    stored = read_table(spark, payments.paths(work)["payment_sums"]).filter("user_id = 'a'")
    assert [tuple(r) for r in stored.groupBy("version").agg(F.sum("payments")).sort("version").collect()] == [(1, 1), (3, 1)]
