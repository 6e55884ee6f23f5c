"""Scoring and portfolio report jobs over a folder of raw tables.

The reports read the segment-weighted scores table, built here from the
stored feature table (written once per session, see
:mod:`altcredit.plans.store`) with the single-feature stand-in component
points.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit.operators import features, monitoring, reports, scoring
from altcredit.operators.past_scores import past_scores
from altcredit.plans.batch import clean_tables
from altcredit.plans.features import features_from_clean
from altcredit.plans.inputs import clean
from altcredit.plans.store import stored_features
from altcredit.sources.schemas import CLEANED_TABLES
from altcredit.sources.tables import read_raw_tables, read_table, replaced, workspace, write_table, write_tables


def weighted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.weighted_scores(stored_features(spark, source_dir))


def completeness_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.completeness_distribution(stored_features(spark, source_dir))


def band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.band_distribution(weighted_scores(spark, source_dir))


def segment_band_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_band_crosstab(weighted_scores(spark, source_dir))


def confidence_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.confidence_distribution(weighted_scores(spark, source_dir))


def score_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.score_statistics(weighted_scores(spark, source_dir))


def default_rate_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.default_rate_by_band(weighted_scores(spark, source_dir))


def component_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.component_averages(weighted_scores(spark, source_dir))


def component_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.component_separation(weighted_scores(spark, source_dir))


def threshold_tradeoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.threshold_tradeoff(weighted_scores(spark, source_dir))


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_kpis(weighted_scores(spark, source_dir))


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_performance(weighted_scores(spark, source_dir))


def portfolio_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the portfolio table and return it."""
    found = reports.portfolio_analytics(weighted_scores(spark, source_dir))
    return replaced(found, f"{workspace(spark, source_dir)}/portfolio")


def list_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.list_scores(weighted_scores(spark, source_dir), clean(spark, source_dir, "user_profiles"))


def component_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.component_breakdown(weighted_scores(spark, source_dir))


def approval_fairness(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approval_fairness(weighted_scores(spark, source_dir), clean(spark, source_dir, "user_profiles"))


def literacy_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether borrowers who complete lessons default less than similar ones who don't."""
    return monitoring.literacy_effect(clean(spark, source_dir, "user_profiles"), clean(spark, source_dir, "literacy_engagement"))


#: The quarter that the models are held against, the next one, and its end.
QUARTERS = (date(2025, 7, 1), date(2025, 10, 1), date(2026, 1, 1))


def input_drift(spark: SparkSession, source_dir: str, quarters: tuple[date, date, date] = QUARTERS) -> DataFrame:
    """How far each model input shifted from one period to the next.

    Each period's summed payments and features are stored, so its payments are cleaned once.
    """
    raw = read_raw_tables(spark, source_dir, CLEANED_TABLES)
    paths = [f"{workspace(spark, source_dir)}/period_features/{start}" for start in quarters[:2]]
    tables = []
    for start, end in zip(quarters, quarters[1:]):
        parts = f"{workspace(spark, source_dir)}/period_parts/{start}"
        known = monitoring.clean_period(raw, start, end, lambda tables: clean_tables(spark, tables, f"{parts}/repeats")[0])
        payments = features.payment_activity(features.payment_measures(known["upi_transactions"]))
        known["upi_transactions"] = replaced(payments, f"{parts}/payment_activity")
        tables.append(features_from_clean(known))
    write_tables(list(zip(tables, paths)))
    return monitoring.input_drift(*(read_table(spark, path) for path in paths))


#: The months whose scores the journey shows by default.
MONTHS = [date(2025, m, 1) for m in range(8, 13)] + [date(2026, 1, 1)]


def monthly_scores(spark: SparkSession, source_dir: str, cutoffs: list[date] | None = None, path: str | None = None) -> DataFrame:
    """Every borrower's score at each cut-off, from what was known then, and its change since the one before.

    The scores are kept in a table with one part per cut-off; a rerun replaces
    only the parts of its own cut-offs.
    """
    cutoffs, path = cutoffs or MONTHS, path or f"{workspace(spark, source_dir)}/monthly_scores"
    tables = {name: clean(spark, source_dir, name) for name in CLEANED_TABLES}
    scores = past_scores(tables, cutoffs).select("user_id", "score", "score_band", "confidence", *scoring.POINT_COLUMNS, "as_of")
    write_table(scores, path, partition_by=["as_of"])
    before = F.lag("score").over(Window.partitionBy("user_id").orderBy("as_of"))  # one row per cut-off
    return read_table(spark, path).filter(F.col("as_of").isin(*cutoffs)).select(
        "user_id", "as_of", "score", "score_band", "confidence", *scoring.POINT_COLUMNS, (F.col("score") - before).alias("score_change"))
