"""Cleaning, quality and summary jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.operators import cleaning, quality, summaries
from altcredit.plans.inputs import clean, raw, raw_many
from altcredit.sources.schemas import CLEANED_TABLES, RAW_TABLES
from altcredit.sources.tables import replaced, workspace


def clean_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "user_profiles")


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "upi_transactions")


def clean_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "bill_payments")


def running_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.running_on_time(clean(spark, source_dir, "bill_payments"))


def clean_land(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "land_records")


def clean_device_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "device_logs")


def clean_literacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(spark, source_dir, "literacy_engagement")


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.user_dimension(clean(spark, source_dir, "user_profiles"))


def engagement_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.engagement_metrics(clean(spark, source_dir, "literacy_engagement"))


def segment_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.segment_risk_profile(clean(spark, source_dir, "user_profiles"))


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.expectation_report(raw_many(spark, source_dir, CLEANED_TABLES))


def validate_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the validation report and return it."""
    found = quality.validate_raw_tables(raw_many(spark, source_dir, CLEANED_TABLES))
    return replaced(found, f"{workspace(spark, source_dir)}/validation_report")


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dataset_summary(raw_many(spark, source_dir, CLEANED_TABLES))


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_stats(raw_many(spark, source_dir, RAW_TABLES))


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the quarantine table and return it."""
    found = cleaning.rejected_rows(raw_many(spark, source_dir, CLEANED_TABLES))
    return replaced(found, f"{workspace(spark, source_dir)}/quarantine")


# Reference SQL (DuckDB dialect, raw tables as views by name).

# Clean borrower profiles: one row per unambiguous user.
CLEAN_PROFILES_SQL = """
WITH p AS (
  SELECT DISTINCT
    CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
    name, age, gender, state, district, language_pref, occupation, lower(trim(segment)) AS segment,
    monthly_income_range, monthly_income_actual, education, aadhaar_linked, pan_linked,
    bank_account_vintage_months, address_stability_years, shg_member, gig_platform, has_smartphone,
    primary_device_os, savings_ratio, bill_payment_timeliness, income_cv, nighttime_txn_ratio,
    default_flag, default_probability
  FROM user_profiles
), ok AS (
  SELECT * FROM p WHERE user_id IS NOT NULL AND monthly_income_actual > 0
), single AS (
  SELECT user_id FROM ok GROUP BY user_id HAVING count(*) = 1
)
SELECT ok.*,
  CASE WHEN monthly_income_actual < 10000 THEN 'low' WHEN monthly_income_actual < 25000 THEN 'medium'
       WHEN monthly_income_actual < 50000 THEN 'high' ELSE 'very_high' END AS income_bucket,
  (CAST(aadhaar_linked AS INTEGER) + CAST(pan_linked AS INTEGER)) / 2.0 AS kyc_completeness
FROM ok JOIN single USING (user_id)
"""

# Borrower dimension: clean profiles without the self-declared behaviour columns.
USER_DIMENSION_SQL = """
SELECT * EXCLUDE (savings_ratio, bill_payment_timeliness, income_cv, nighttime_txn_ratio)
FROM (""" + CLEAN_PROFILES_SQL + """)
"""


def _mean_half_up_sql(column: str, digits: int) -> str:
    """Exact mean of ``column`` rounded half up, from a sum scaled to integers."""
    s = f"CAST(sum(CAST({column} AS DECIMAL(38, 6))) * 1000000 AS HUGEINT)"
    n = f"count({column})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((abs({s}) * {2 * 10 ** digits} + {n} * 1000000)"
        f" // ({n} * 2000000)) AS DOUBLE) / {10 ** digits} END"
    )


# Per-segment risk profile of clean borrowers.
SEGMENT_RISK_SQL = f"""
SELECT segment,
       count(*) AS user_count,
       {_mean_half_up_sql('monthly_income_actual', 0)} AS avg_income,
       {_mean_half_up_sql('default_probability', 4)} AS avg_default_prob,
       count(*) FILTER (WHERE default_flag) AS default_count,
       {_mean_half_up_sql('kyc_completeness', 3)} AS avg_kyc_completeness,
       {_mean_half_up_sql('bank_account_vintage_months', 1)} AS avg_bank_vintage,
       {_mean_half_up_sql('address_stability_years', 1)} AS avg_address_stability,
       CAST((count(*) FILTER (WHERE default_flag) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS default_rate
FROM ({CLEAN_PROFILES_SQL})
GROUP BY segment
"""


def ratio_half_up_sql(num: str, den: str, digits: int) -> str:
    """num / den rounded half up to ``digits`` places, exactly (integer operands)."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE CAST(sign({n}) * sign({d})"
        f" * ((abs({n}) * {2 * 10 ** digits} + abs({d})) // (abs({d}) * 2)) AS DOUBLE) / {10 ** digits} END"
    )


# Clean lesson sessions (the columns the engagement summary reads), one row
# per engagement id: the smallest of its usable rows, NULLs first.
_ISO_SQL = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)Z?$"
_DMY_SQL = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
def time_parts_sql(col: str) -> str:
    """[year, month, day, hour, minute, seconds] text of a time in either accepted layout, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO_SQL}') THEN [substr({col}, 1, 4), substr({col}, 6, 2), "
        f"substr({col}, 9, 2), substr({col}, 12, 2), substr({col}, 15, 2), rtrim(substr({col}, 18), 'Z')] "
        f"WHEN regexp_full_match({col}, '{_DMY_SQL}') THEN [substr({col}, 7, 4), substr({col}, 4, 2), "
        f"substr({col}, 1, 2), substr({col}, 12, 2), substr({col}, 15, 2), '0'] END"
    )


def valid_time_sql(parts: str) -> str:
    """True when the parts name a real UTC time (seconds up to 60, as the parser allows)."""
    return (
        f"{parts} IS NOT NULL AND CAST({parts}[1] AS INTEGER) >= 1 "
        f"AND CAST({parts}[6] AS DECIMAL(16, 6)) <= 60 "
        f"AND try_strptime({parts}[1] || '-' || {parts}[2] || '-' || {parts}[3] || ' ' || {parts}[4] || ':' "
        f"|| {parts}[5] || ':00', '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    )


CLEAN_LESSON_ROWS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN trim(engagement_id) = '' THEN NULL ELSE trim(engagement_id) END AS engagement_id,
         CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
         module_id, lower(trim(topic_category)) AS topic_category, quiz_score, completion_flag,
         time_spent_seconds, attempts, difficulty_level, session_timestamp, language_used, received_at
  FROM literacy_engagement
), one AS (
  SELECT * FROM r
  WHERE engagement_id IS NOT NULL AND user_id IS NOT NULL AND quiz_score BETWEEN 0 AND 100
  QUALIFY row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY user_id NULLS FIRST, module_id NULLS FIRST, topic_category NULLS FIRST, quiz_score NULLS FIRST,
             completion_flag NULLS FIRST, time_spent_seconds NULLS FIRST, attempts NULLS FIRST,
             difficulty_level NULLS FIRST, session_timestamp NULLS FIRST, language_used NULLS FIRST,
             received_at NULLS FIRST) = 1
), parts AS (
  SELECT *, {time_parts_sql('session_timestamp')} AS p FROM one
)
SELECT *,
  CASE WHEN {valid_time_sql('p')}
       THEN make_date(CAST(p[1] AS INTEGER), CAST(p[2] AS INTEGER), CAST(p[3] AS INTEGER)) END AS session_date,
  CASE WHEN quiz_score >= 80 THEN 10 WHEN quiz_score >= 60 THEN 7 WHEN quiz_score >= 40 THEN 4 ELSE 1 END AS tenths
FROM parts
"""

# Per-borrower lesson engagement summary.
ENGAGEMENT_METRICS_SQL = f"""
SELECT user_id,
       count(*) AS total_engagements,
       count(DISTINCT module_id) AS modules_attempted,
       count(*) FILTER (WHERE completion_flag) AS modules_completed,
       {ratio_half_up_sql('sum(quiz_score)', 'count(quiz_score)', 2)} AS avg_quiz_score,
       {ratio_half_up_sql("sum(quiz_score) FILTER (WHERE topic_category IN ('credit', 'loans', 'interest_rates'))",
                           "count(quiz_score) FILTER (WHERE topic_category IN ('credit', 'loans', 'interest_rates'))",
                           2)} AS credit_topic_avg_score,
       {ratio_half_up_sql('sum(time_spent_seconds)', '3600', 2)} AS total_hours_spent,
       max(session_date) AS last_session_date,
       {ratio_half_up_sql('sum(tenths)', 'count(*) * 10', 3)} AS performance_index
FROM ({CLEAN_LESSON_ROWS_SQL})
GROUP BY user_id
"""



def _fails(predicate: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({predicate}, false))"


_SEGMENTS_SQL = "('salaried_urban', 'gig_worker', 'rural_farmer', 'shg_woman', 'small_vendor')"

# Pass and fail counts of the thirteen warn-only expectations over raw rows.
EXPECTATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, '{rule}' AS rule_name, CAST(count(*) - {_fails(pred)} AS BIGINT) AS passed, "
    f"CAST({_fails(pred)} AS BIGINT) AS failed FROM {table}"
    for table, rule, pred in [
        ("user_profiles", "valid_user_id", "user_id IS NOT NULL"),
        ("user_profiles", "valid_segment", f"segment IN {_SEGMENTS_SQL}"),
        ("user_profiles", "valid_age", "age BETWEEN 18 AND 70"),
        ("user_profiles", "valid_income", "monthly_income_actual > 0"),
        ("upi_transactions", "valid_txn_id", "txn_id IS NOT NULL"),
        ("upi_transactions", "valid_amount", "amount > 0"),
        ("upi_transactions", "valid_type", "txn_type IN ('credit', 'debit')"),
        ("bill_payments", "valid_bill_id", "bill_id IS NOT NULL"),
        ("bill_payments", "valid_amount", "bill_amount > 0"),
        ("land_records", "valid_record_id", "record_id IS NOT NULL"),
        ("device_logs", "valid_log_id", "log_id IS NOT NULL"),
        ("literacy_engagement", "valid_engagement_id", "engagement_id IS NOT NULL"),
        ("literacy_engagement", "valid_quiz_score", "quiz_score BETWEEN 0 AND 100"),
    ]
)

# The fourteen hard checks over raw rows.
VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, '{check}' AS check_name, CAST({failing} AS BIGINT) AS failing_rows, "
    f"({failing}) = 0 AS passed FROM {table}"
    for table, check, failing in [
        ("user_profiles", "unique_user_id", "count(*) - count(DISTINCT user_id)"),
        ("user_profiles", "not_null_user_id", "count(*) FILTER (WHERE user_id IS NULL)"),
        ("user_profiles", "valid_segment", _fails(f"segment IN {_SEGMENTS_SQL}")),
        ("user_profiles", "valid_income", _fails("monthly_income_actual > 0")),
        ("user_profiles", "valid_age", _fails("age BETWEEN 18 AND 70")),
        ("upi_transactions", "unique_txn_id", "count(*) - count(DISTINCT txn_id)"),
        ("upi_transactions", "valid_amount", _fails("amount > 0")),
        ("upi_transactions", "valid_type", _fails("txn_type IN ('credit', 'debit')")),
        ("bill_payments", "unique_bill_id", "count(*) - count(DISTINCT bill_id)"),
        ("bill_payments", "valid_amount", _fails("bill_amount > 0")),
        ("land_records", "unique_record_id", "count(*) - count(DISTINCT record_id)"),
        ("device_logs", "unique_log_id", "count(*) - count(DISTINCT log_id)"),
        ("literacy_engagement", "unique_engagement_id", "count(*) - count(DISTINCT engagement_id)"),
        ("literacy_engagement", "valid_quiz_score", _fails("quiz_score BETWEEN 0 AND 100")),
    ]
)

# Rows, distinct users and domain metrics per raw dataset, long form.
DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, '{metric}' AS metric, CAST({value} AS DOUBLE) AS value FROM {table}"
    for table, metric, value in [
        *[(t, m, v) for t in ("user_profiles", "upi_transactions", "bill_payments", "land_records", "device_logs",
                              "literacy_engagement")
          for m, v in (("rows", "count(*)"), ("distinct_users", "count(DISTINCT user_id)"))],
        ("user_profiles", "distinct_segments", "count(DISTINCT segment)"),
        ("user_profiles", "default_rate",
         "CASE WHEN count(default_flag) = 0 THEN NULL "
         "ELSE count(*) FILTER (WHERE default_flag) / count(default_flag) END"),
        ("bill_payments", "distinct_bill_types", "count(DISTINCT bill_type)"),
        ("land_records", "property_share",
         "CASE WHEN count(*) = 0 THEN NULL "
         "ELSE count(*) FILTER (WHERE property_type IS NOT NULL AND property_type <> 'none') / count(*) END"),
    ]
)

# Clean land records: one row per record id (the smallest usable row, NULLs first).
CLEAN_LAND_SQL = """
WITH r AS (
  SELECT CASE WHEN trim(record_id) = '' THEN NULL ELSE trim(record_id) END AS record_id,
         CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
         lower(trim(property_type)) AS property_type, lower(trim(ownership_status)) AS ownership_status,
         estimated_value_inr, location_district, registration_year, area_sqft_or_acres, encumbrance_flag
  FROM land_records
), one AS (
  SELECT * FROM r
  WHERE record_id IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY user_id NULLS FIRST, property_type NULLS FIRST, ownership_status NULLS FIRST,
             estimated_value_inr NULLS FIRST, location_district NULLS FIRST, registration_year NULLS FIRST,
             area_sqft_or_acres NULLS FIRST, encumbrance_flag NULLS FIRST) = 1
)
SELECT record_id, user_id, property_type, ownership_status, estimated_value_inr, location_district,
       CAST(trunc(registration_year) AS INTEGER) AS registration_year, area_sqft_or_acres, encumbrance_flag,
       property_type <> 'none' AS has_property,
       CASE WHEN estimated_value_inr = 0 THEN 'none' WHEN estimated_value_inr < 500000 THEN '0-5L'
            WHEN estimated_value_inr < 1500000 THEN '5-15L' WHEN estimated_value_inr < 5000000 THEN '15-50L'
            ELSE '50L+' END AS value_bucket,
       CAST(CASE ownership_status WHEN 'owned' THEN 1.0 WHEN 'joint' THEN 0.7 WHEN 'family' THEN 0.4
                                  WHEN 'leased' THEN 0.2 ELSE 0.0 END AS DOUBLE) AS ownership_score,
       coalesce(2025 - CAST(trunc(registration_year) AS INTEGER), 0) AS property_age_years
FROM one
"""


def _day_sql(col: str) -> str:
    """A yyyy-MM-dd or dd-MM-yyyy text as a date; other text gives NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END"
    )


# Clean bill payments: one row per bill id (the smallest usable row, NULLs first).
CLEAN_BILLS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN trim(bill_id) = '' THEN NULL ELSE trim(bill_id) END AS bill_id,
         CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
         lower(trim(bill_type)) AS bill_type, bill_amount, due_date, payment_date, payment_mode,
         days_before_after_due, is_on_time, month, year
  FROM bill_payments
), one AS (
  SELECT * FROM r
  WHERE bill_id IS NOT NULL AND user_id IS NOT NULL AND bill_amount > 0
  QUALIFY row_number() OVER (
    PARTITION BY bill_id
    ORDER BY user_id NULLS FIRST, bill_type NULLS FIRST, bill_amount NULLS FIRST, due_date NULLS FIRST,
             payment_date NULLS FIRST, payment_mode NULLS FIRST, days_before_after_due NULLS FIRST,
             is_on_time NULLS FIRST, month NULLS FIRST, year NULLS FIRST) = 1
), days AS (
  SELECT *, {_day_sql('due_date')} AS due, {_day_sql('payment_date')} AS paid FROM one
)
SELECT bill_id, user_id, bill_type, bill_amount, due AS due_date, paid AS payment_date, payment_mode,
       days_before_after_due, is_on_time, month, year,
       paid IS NOT NULL AS is_paid,
       CASE WHEN paid IS NULL THEN 999 ELSE CAST(paid - due AS INTEGER) END AS days_late,
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN days_before_after_due <= -3 THEN 'early'
            WHEN days_before_after_due <= 0 THEN 'on_time' WHEN days_before_after_due <= 7 THEN 'slightly_late'
            ELSE 'very_late' END AS payment_category
FROM days
"""

# Running count of on-time bills per borrower and bill type, month by month.
RUNNING_ON_TIME_SQL = f"""
SELECT bill_id, user_id, bill_type, year, month, is_on_time,
       CAST(sum(CASE WHEN is_on_time THEN 1 ELSE 0 END) OVER (
         PARTITION BY user_id, bill_type ORDER BY year * 12 + month NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_time_cumsum
FROM ({CLEAN_BILLS_SQL})
"""
