"""Keep payment-based model inputs and scores current as payments arrive.

Spark's state store holds the ids of all payments, so a payment delivered
again counts once however late it comes.  What a micro-batch's new payments add
per borrower, month, category and payer becomes version ``batch_id + 1`` of a
history partitioned by user bucket.  For the borrowers it touched, all that was
added is summed once and stored, and their inputs are computed again from it.
Their scores become the same version of the scores table.

The ids are kept on disk (RocksDB), since those of all payments outgrow the
executors' memory.

A retried batch writes the same versions again, so a restart neither loses nor
repeats a payment.  Payments must arrive in order of ``received_at``: of
several deliveries the first one counts, also where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from altcredit.operators import features as feat
from altcredit.operators import scoring
from altcredit.operators.cleaning import TRANSACTIONS, finish_transactions
from altcredit.sources.history import latest_rows, newest_version, standing_rows, write_version
from altcredit.sources.tables import read_table, replaced, write_table
from altcredit.streaming.rescoring import bucketed, user_bucket

SCORES = ["user_id", *feat.PAYMENT_BASED_INPUTS, "financial_stability_score", "score", "score_band"]
BUCKET = ("user_bucket",)
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # saves a lookup per payment
}


def paths(work_dir: str) -> dict[str, str]:
    root = work_dir.rstrip("/")
    return {name: f"{root}/{name}" for name in ("features", "payment_sums", "touched_sums", "payment_scores", "_payment_checkpoint")}


def _scored(features: DataFrame) -> DataFrame:
    scored = scoring.weighted_scores(features, also=tuple(feat.PAYMENT_BASED_INPUTS))
    return bucketed(scored.select(*SCORES))


def write_starting_features(features: DataFrame, work_dir: str) -> None:
    """Everybody's features and scores before the first payment; payment inputs in ``features`` are ignored."""
    p = paths(work_dir)
    before = bucketed(features.withColumns({name: F.lit(0.0) for name in feat.PAYMENT_BASED_INPUTS}))
    write_table(before.repartition("user_bucket"), p["features"], partition_by=["user_bucket"])
    write_version(_scored(read_table(features.sparkSession, p["features"])), p["payment_scores"], 0, BUCKET)


def first_deliveries(payments: DataFrame) -> DataFrame:
    """Each payment's first delivery within a micro-batch.

    Streams can't be sorted, and dropping repeats keeps any row of a batch.
    So all rows of an id are brought to one task, which holds its share of
    the batch.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows).sort_by("received_at")
            places = pa.table({"txn_id": table["txn_id"], "place": pa.array(range(len(table)), pa.int64())})
            kept = places.group_by("txn_id").aggregate([("place", "min")])["place_min"]
            yield from table.take(kept).to_batches()

    return payments.repartition("txn_id").mapInArrow(first, payments.schema)


def summed(history: DataFrame, version: int) -> DataFrame:
    """All that the versions up to ``version`` added, one row per ``PAYMENT_KEYS``."""
    rows = standing_rows(history, version)
    return rows.groupBy(*feat.PAYMENT_KEYS, *BUCKET).agg(
        *(F.sum(m).cast(rows.schema[m].dataType).alias(m) for m in feat.PAYMENT_MEASURES))


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that is started meanwhile; it keeps them."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_payments(stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream over raw ``upi_transactions`` rows; :func:`write_starting_features` comes first."""
    p = paths(work_dir)

    def refresh(payments: DataFrame, batch_id: int) -> None:
        spark, version = payments.sparkSession, batch_id + 1
        added = bucketed(feat.payment_activity(payments)).persist()
        touched = [r.user_bucket for r in added.select("user_bucket").distinct().collect()]  # a few small numbers
        if touched:
            write_version(added, p["payment_sums"], version, BUCKET, state=summed)
            history = read_table(spark, p["payment_sums"]).filter(F.col("user_bucket").isin(*touched))
            users = history.filter((F.col("version") == version) & (F.col("whole") == 0)).select("user_id").distinct()
            sums = replaced(summed(history.join(users, "user_id", "left_semi"), version), p["touched_sums"])
            features = read_table(spark, p["features"]).filter(F.col("user_bucket").isin(*touched))
            current = feat.with_payment_inputs(features.join(users, "user_id", "left_semi"), sums)
            write_version(_scored(current), p["payment_scores"], version, BUCKET)
        added.unpersist()

    payments = feat.payment_measures(finish_transactions(TRANSACTIONS.usable(stream)), "txn_id", "received_at")
    new = first_deliveries(payments).dropDuplicates(["txn_id"])
    writer = new.writeStream.foreachBatch(refresh).option("checkpointLocation", p["_payment_checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _settings(stream.sparkSession, STATE_ON_DISK):
        return writer.start()


def payment_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every borrower's payment-based inputs and score as of the last batch; readable between batches."""
    history = read_table(spark, paths(work_dir)["payment_scores"])
    return latest_rows(history, newest_version(history)).select(*SCORES)
