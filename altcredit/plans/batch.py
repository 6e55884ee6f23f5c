"""Whole-layer batch jobs: bronze ingest, clean-layer refresh, feature table.

Each job writes its tables under the workspace of the source folder
(``<spark.checkpoint.dir>/altcredit/<source key>/...``) with overwrite
semantics, so a rerun or a restart after a failure replaces every output
and never appends twice.  Later layers read the written tables, which cuts
lineage and lets a lost executor recompute from files, not from the raw
scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.operators import cleaning, features, quality, summaries
from altcredit.plans.features import features_from_clean
from altcredit.sources.schemas import CLEANED_TABLES, RAW_TABLES
from altcredit.sources.tables import read_raw, read_table, replaced, workspace, write_table, write_tables


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _counts(spark: SparkSession, counts: list[tuple[str, int]], schema: str) -> DataFrame:
    return spark.createDataFrame(counts, schema)


def ingest_raw_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every raw table, unchanged and with its declared schema, to bronze.

    Every row gets the same ``ingested_at`` (the run's start).  Tables are
    replaced, so counts never grow on a rerun.
    """
    root = out_dir or f"{workspace(spark, source_dir)}/bronze"
    run_time = _now()
    write_tables([
        (read_raw(spark, source_dir, name).withColumn("ingested_at", F.lit(run_time)), f"{root}/{name}")
        for name in RAW_TABLES
    ])
    counts = [(name, read_table(spark, f"{root}/{name}").count()) for name in RAW_TABLES]
    return _counts(spark, counts, "table_name string, rows_loaded bigint")


def clean_layer_paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    root = f"{workspace(spark, source_dir)}/clean"
    names = list(CLEANED_TABLES) + [
        "running_on_time", "rejected_rows", "user_dimension", "engagement_metrics", "segment_risk_profile",
        "validation_report", "expectation_report",
    ]
    return {n: f"{root}/{n}" for n in names}


#: So many marks of repeated ids are sent to every task; more are joined like any table.
SENT_MARKS = 5_000_000


def _stored_marks(spark: SparkSession, path: str) -> DataFrame:
    """Stored marks, for every task if they are few: else a table a little over Spark's limit has all its rows shuffled."""
    marks = read_table(spark, path)
    return F.broadcast(marks) if marks.count() <= SENT_MARKS else marks


def clean_tables(
    spark: SparkSession, raw: dict[str, DataFrame], repeats: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The clean tables, and the rows settled among repeated ids.

    Repeated ids and the rows kept of them are stored under ``repeats``, small
    enough that all other rows pass unshuffled.
    """
    rules = {n: cleaning.CLEAN_RULES[n] for n in raw}
    write_tables([(rule.repeated(raw[n]), f"{repeats}/marks/{n}") for n, rule in rules.items()])
    marks = {n: _stored_marks(spark, f"{repeats}/marks/{n}") for n in raw}
    write_tables([(rule.settle(raw[n], marks[n]), f"{repeats}/settled/{n}") for n, rule in rules.items()])
    settled = {n: read_table(spark, f"{repeats}/settled/{n}") for n in raw}
    return {n: cleaning.FINISHERS[n](rule.kept(raw[n], marks[n], settled[n])) for n, rule in rules.items()}, settled


def write_clean_layer(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Validate, clean, quarantine and summarise; every table is replaced."""
    paths = clean_layer_paths(spark, source_dir)
    raw = {n: read_raw(spark, source_dir, n) for n in CLEANED_TABLES}
    # Stage 1: repeated ids.  Stage 2: reports, clean tables and quarantine.
    clean, settled = clean_tables(spark, raw, f"{workspace(spark, source_dir)}/repeats")
    write_tables([
        (quality.validate_raw_tables(raw), paths["validation_report"]),
        (quality.expectation_report(raw), paths["expectation_report"]),
        *[(clean[n], paths[n]) for n in CLEANED_TABLES],
        (cleaning.rejected_rows(raw, settled), paths["rejected_rows"]),
    ])
    # Stage 3: tables derived from the written clean tables.
    profiles = read_table(spark, paths["user_profiles"])
    write_tables([
        (cleaning.running_on_time(read_table(spark, paths["bill_payments"])), paths["running_on_time"]),
        (cleaning.user_dimension(profiles), paths["user_dimension"]),
        (summaries.segment_risk_profile(profiles), paths["segment_risk_profile"]),
        (summaries.engagement_metrics(read_table(spark, paths["literacy_engagement"])), paths["engagement_metrics"]),
    ])
    return paths


def refresh_clean_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean layer and report rows in, kept and rejected per table."""
    paths = write_clean_layer(spark, source_dir)
    rejected = read_table(spark, paths["rejected_rows"]).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )
    counts = [
        (name, read_raw(spark, source_dir, name).count(), read_table(spark, paths[name]).count())
        for name in CLEANED_TABLES
    ]
    kept = _counts(spark, counts, "table_name string, rows_in bigint, rows_kept bigint")
    return kept.join(rejected, "table_name", "left").select(
        "table_name", "rows_in", "rows_kept", F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected")
    )


def feature_path(spark: SparkSession, source_dir: str) -> str:
    return f"{workspace(spark, source_dir)}/features"


def write_feature_table(spark: SparkSession, source_dir: str) -> str:
    """Refresh the clean layer, build the feature table from it and replace the stored one."""
    paths = write_clean_layer(spark, source_dir)
    clean = {n: read_table(spark, paths[n]) for n in CLEANED_TABLES}
    payments = features.payment_activity(features.payment_measures(clean["upi_transactions"]))
    clean["upi_transactions"] = replaced(payments, f"{workspace(spark, source_dir)}/payment_activity")
    path = feature_path(spark, source_dir)
    write_table(features_from_clean(clean), path)
    return path


def feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature table, rebuilt from the raw tables."""
    return read_table(spark, write_feature_table(spark, source_dir))
