"""Declared schemas of the raw source tables.

Inputs are read with these schemas, never inferred, so a source system that
changes a type fails the load instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, B, TS = StringType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "user_profiles": _schema(
        ("user_id", S), ("name", S), ("age", I), ("gender", S), ("state", S), ("district", S),
        ("language_pref", S), ("occupation", S), ("segment", S), ("monthly_income_range", S),
        ("monthly_income_actual", D), ("education", S), ("aadhaar_linked", B), ("pan_linked", B),
        ("bank_account_vintage_months", I), ("address_stability_years", D), ("shg_member", B),
        ("gig_platform", S), ("has_smartphone", B), ("primary_device_os", S), ("savings_ratio", D),
        ("bill_payment_timeliness", D), ("income_cv", D), ("nighttime_txn_ratio", D),
        ("default_flag", B), ("default_probability", D),
    ),
    "upi_transactions": _schema(
        ("txn_id", S), ("user_id", S), ("amount", D), ("merchant_name", S), ("merchant_category", S),
        ("txn_type", S), ("timestamp", S), ("is_p2p", B), ("received_at", TS),
    ),
    "bill_payments": _schema(
        ("bill_id", S), ("user_id", S), ("bill_type", S), ("bill_amount", D), ("due_date", S),
        ("payment_date", S), ("payment_mode", S), ("days_before_after_due", D), ("is_on_time", B),
        ("month", I), ("year", I),
    ),
    "land_records": _schema(
        ("record_id", S), ("user_id", S), ("property_type", S), ("ownership_status", S),
        ("estimated_value_inr", D), ("location_district", S), ("registration_year", D),
        ("area_sqft_or_acres", D), ("encumbrance_flag", B),
    ),
    "device_logs": _schema(
        ("log_id", S), ("user_id", S), ("timestamp", S), ("device_id", S), ("device_change_flag", B),
        ("location_lat", D), ("location_lon", D), ("session_duration_seconds", I), ("platform_section", S),
    ),
    "literacy_engagement": _schema(
        ("engagement_id", S), ("user_id", S), ("module_id", S), ("topic_category", S), ("quiz_score", I),
        ("completion_flag", B), ("time_spent_seconds", I), ("attempts", I), ("difficulty_level", I),
        ("session_timestamp", S), ("language_used", S), ("received_at", TS),
    ),
    "lesson_modules": StructType([
        StructField("module_id", S), StructField("title", S), StructField("topic", S),
        StructField("difficulty", I), StructField("score_component", S),
        StructField("chunks", ArrayType(S)),
        StructField("quiz", ArrayType(StructType([
            StructField("question", S), StructField("options", ArrayType(S)), StructField("answer", I),
        ]))),
    ]),
    "lesson_vectors": _schema(("chunk_id", S), ("embedding", ArrayType(FloatType()))),
    "quiz_answers": _schema(
        ("user_id", S), ("quiz_id", S), ("attempt", I), ("answer_index", I), ("answered_at", TS),
    ),
    "user_messages": _schema(
        ("message_id", S), ("user_id", S), ("sent_at", TS), ("channel", S), ("text", S),
        ("lang_label", S), ("english_text", S), ("embedding", ArrayType(FloatType())),
    ),
    "language_samples": _schema(("sample_id", LongType()), ("text", S), ("lang_label", S)),
}

# The tables that the source systems deliver; language samples come from reviewers.
RAW_TABLES = tuple(name for name in RAW_SCHEMAS if name != "language_samples")

# The six raw tables that the cleaning layer reads, with each one's own row id.
CLEANED_TABLES = {
    "user_profiles": "user_id",
    "upi_transactions": "txn_id",
    "bill_payments": "bill_id",
    "land_records": "record_id",
    "device_logs": "log_id",
    "literacy_engagement": "engagement_id",
}
