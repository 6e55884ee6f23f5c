"""Feature jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.operators import features as feat
from altcredit.plans.clean_layer import (
    CLEAN_LAND_SQL,
    CLEAN_LESSON_ROWS_SQL,
    CLEAN_PROFILES_SQL,
    ratio_half_up_sql,
    time_parts_sql,
    valid_time_sql,
)
from altcredit.plans.inputs import clean


def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.payment_measures(clean(spark, source_dir, "upi_transactions"))


def features_from_clean(c: dict[str, DataFrame], feature_time=None) -> DataFrame:
    """The feature table from the six clean tables; ``upi_transactions`` as payment measures, summed or not."""
    payments = c["upi_transactions"]
    return feat.feature_store(
        c["user_profiles"],
        feat.payment_features(c["bill_payments"], payments),
        feat.stability_features(payments),
        feat.asset_features(c["land_records"], c["user_profiles"]),
        feat.digital_features(c["device_logs"], payments, c["user_profiles"]),
        feat.awareness_features(c["literacy_engagement"]),
        feature_time,
    )


def payment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.payment_features(clean(spark, source_dir, "bill_payments"), _payments(spark, source_dir))


def monthly_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.monthly_cashflow_table(_payments(spark, source_dir))


def stability_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.stability_features(_payments(spark, source_dir))


def asset_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.asset_features(clean(spark, source_dir, "land_records"), clean(spark, source_dir, "user_profiles"))


def digital_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.digital_features(
        clean(spark, source_dir, "device_logs"),
        _payments(spark, source_dir),
        clean(spark, source_dir, "user_profiles"),
    )


def awareness_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.awareness_features(clean(spark, source_dir, "literacy_engagement"))


# Reference SQL (DuckDB dialect, raw tables as views by name): money in, out
# and net per borrower and calendar month from clean payments.
MONTHLY_CASHFLOW_SQL = f"""
WITH r AS (
  SELECT CASE WHEN trim(txn_id) = '' THEN NULL ELSE trim(txn_id) END AS txn_id,
         CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
         amount, lower(trim(txn_type)) AS txn_type, "timestamp" AS t, received_at
  FROM upi_transactions
), one AS (
  SELECT * FROM r
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at) = 1
), parts AS (
  SELECT *, {time_parts_sql('t')} AS p FROM one
), timed AS (
  SELECT user_id, CAST(p[1] AS INTEGER) AS year, CAST(p[2] AS INTEGER) AS month, txn_type,
         CAST(amount AS DECIMAL(18, 2)) AS amt
  FROM parts WHERE {valid_time_sql('p')}
)
SELECT user_id, year, month,
       CAST(sum(CASE WHEN txn_type = 'credit' THEN amt ELSE 0 END) AS DOUBLE) AS monthly_inflow,
       CAST(sum(CASE WHEN txn_type IS NOT NULL AND txn_type <> 'credit' THEN amt ELSE 0 END) AS DOUBLE)
         AS monthly_outflow,
       CAST(sum(CASE WHEN txn_type = 'credit' THEN amt ELSE 0 END)
            - sum(CASE WHEN txn_type IS NOT NULL AND txn_type <> 'credit' THEN amt ELSE 0 END) AS DOUBLE) AS monthly_net
FROM timed
GROUP BY user_id, year, month
"""

# Financial-awareness features per borrower from clean lesson sessions.
AWARENESS_FEATURES_SQL = f"""
SELECT user_id,
       {ratio_half_up_sql('sum(quiz_score)', 'count(quiz_score)', 2)} AS overall_literacy_score,
       {ratio_half_up_sql("sum(quiz_score) FILTER (WHERE topic_category IN ('credit', 'loans', 'interest_rates'))",
                          "count(quiz_score) FILTER (WHERE topic_category IN ('credit', 'loans', 'interest_rates'))",
                          2)} AS credit_topic_mastery,
       count(*) FILTER (WHERE completion_flag) AS modules_completed_count,
       {ratio_half_up_sql('sum(time_spent_seconds)', '3600', 2)} AS time_investment_hours,
       {ratio_half_up_sql('sum(attempts)', 'count(attempts)', 2)} AS avg_attempts,
       CAST(max(quiz_score) - min(quiz_score) AS INTEGER) AS score_range,
       CASE WHEN max(quiz_score) - min(quiz_score) > 20 THEN 1.0 WHEN max(quiz_score) - min(quiz_score) > 10 THEN 0.5
            ELSE 0.0 END::DOUBLE AS improvement_trajectory
FROM ({CLEAN_LESSON_ROWS_SQL})
GROUP BY user_id
"""

# Asset and verification features from each borrower's most valuable land record and the profile.
ASSET_FEATURES_SQL = f"""
WITH best AS (
  SELECT * FROM ({CLEAN_LAND_SQL})
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY estimated_value_inr DESC NULLS LAST, record_id) = 1
)
SELECT b.user_id,
       CASE WHEN b.has_property THEN 1 ELSE 0 END AS land_ownership_flag,
       b.value_bucket,
       CAST(CASE b.value_bucket WHEN '50L+' THEN 1.0 WHEN '15-50L' THEN 0.75 WHEN '5-15L' THEN 0.5
                                WHEN '0-5L' THEN 0.25 ELSE 0.0 END AS DOUBLE) AS property_value_score,
       b.ownership_score, b.property_age_years, b.encumbrance_flag,
       CAST(p.aadhaar_linked AS INTEGER) AS aadhaar_linked_flag, CAST(p.pan_linked AS INTEGER) AS pan_verified_flag,
       p.bank_account_vintage_months, p.address_stability_years
FROM best b LEFT JOIN ({CLEAN_PROFILES_SQL}) p USING (user_id)
"""
