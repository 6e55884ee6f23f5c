"""Cleaning layer: raw source rows to one trusted row per id.

Each cleaning job (1) normalises the text keys and labels, (2) drops rows
whose id, user or main value is unusable, and (3) settles repeats so each id
appears once.  Almost every id has one row.  So hashes of the ids alone are
counted first, and only the rows of repeated hashes are grouped; the others pass
unsorted.  A job that stores the repeated hashes before it goes on lets Spark see
how few they are and send them to every task, so the other rows aren't shuffled
either.  An id whose copies make up a third of the table is reduced inside each
input task before its rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config
from altcredit.functions.columns import (
    clean_key,
    clean_label,
    parse_day,
    parse_local_time,
    ratio_half_up,
)


@dataclass(frozen=True)
class CleanRule:
    """How one raw table is cleaned."""

    table: str
    id_col: str
    prepare: Callable[[DataFrame], DataFrame]
    bad_value: Callable[[], Column] | None = None
    earliest_by: str | None = None
    whole_row_conflicts: bool = False

    def reason(self) -> Column:
        """Row-level drop reason, or NULL for a usable row."""
        expr = F.when(F.col(self.id_col).isNull(), F.lit("missing_id"))
        expr = expr.when(F.col("user_id").isNull(), F.lit("missing_user"))
        if self.bad_value is not None:
            expr = expr.when(self.bad_value(), F.lit("bad_value"))
        return expr

    def usable(self, raw: DataFrame) -> DataFrame:
        return self.prepare(raw).filter(self.reason().isNull())

    def _mark(self) -> Column:
        """A small hash of the id, by which rows are told apart before they are grouped by the id itself."""
        return F.hash(F.xxhash64(self.id_col))

    def repeated(self, raw: DataFrame) -> DataFrame:
        """``mark`` of every id that several usable rows have, and of a few others by chance."""
        counted = self.usable(raw).groupBy(F.xxhash64(self.id_col).alias("h")).agg(F.count(F.lit(1)).alias("n"))
        return counted.filter("n > 1").select(F.hash("h").alias("mark")).distinct()

    def settle(self, raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
        """One row per id with a repeated mark: ``row`` (the kept row), ``n`` (usable copies), ``same``.

        ``same`` is false when the copies of an id are not all equal; only
        profiles treat that as a conflict.  ``repeated`` is the stored
        :meth:`repeated`, found anew where it isn't given.
        """
        df = self.usable(raw)
        marks = self.repeated(raw) if repeated is None else repeated
        row = F.struct(*[F.col(c) for c in df.columns])
        # A row without a time comes last; min_by alone would pass over it even where it is the only one.
        time = F.struct(F.col(self.earliest_by).isNull(), self.earliest_by) if self.earliest_by else None
        pick = F.min(row) if time is None else F.min_by(row, time)
        same = F.min(row).eqNullSafe(F.max(row)) if self.whole_row_conflicts else F.lit(True)
        copies = df.withColumn("mark", self._mark()).join(marks, "mark", "left_semi")
        return copies.groupBy(self.id_col).agg(pick.alias("row"), F.count(F.lit(1)).alias("n"), same.alias("same"))

    def kept(self, raw: DataFrame, repeated: DataFrame | None = None, settled: DataFrame | None = None) -> DataFrame:
        """The usable rows with each id once; ``repeated`` and ``settled`` may be given as stored tables."""
        df = self.usable(raw)
        marks = self.repeated(raw) if repeated is None else repeated
        settled = self.settle(raw, marks) if settled is None else settled
        once = df.withColumn("mark", self._mark()).join(marks, "mark", "left_anti").select(*df.columns)
        return once.unionByName(settled.filter("same").select("row.*"))

    def rejected(self, raw: DataFrame, settled: DataFrame) -> DataFrame:
        """One row per dropped raw row: table_name, row_id, reason."""
        prepared = self.prepare(raw)
        row_level = prepared.select(
            F.lit(self.table).alias("table_name"),
            F.col(self.id_col).alias("row_id"),
            self.reason().alias("reason"),
        ).filter(F.col("reason").isNotNull())
        # Repeats: every copy after the kept one; conflicting profiles: all copies.
        repeats = settled.filter("n > 1").select(
            F.lit(self.table).alias("table_name"),
            F.col(self.id_col).alias("row_id"),
            F.when(F.col("same"), F.lit("duplicate")).otherwise(F.lit("conflicting_profile")).alias("reason"),
            F.explode(
                F.when(F.col("same"), F.sequence(F.lit(2), F.col("n"))).otherwise(F.sequence(F.lit(1), F.col("n")))
            ).alias("_copy"),
        ).drop("_copy")
        return row_level.unionByName(repeats)


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = [
    "user_id", "name", "age", "gender", "state", "district", "language_pref", "occupation", "segment",
    "monthly_income_range", "monthly_income_actual", "education", "aadhaar_linked", "pan_linked",
    "bank_account_vintage_months", "address_stability_years", "shg_member", "gig_platform",
    "has_smartphone", "primary_device_os", "savings_ratio", "bill_payment_timeliness", "income_cv",
    "nighttime_txn_ratio", "default_flag", "default_probability",
]


def _prepare_profiles(raw: DataFrame) -> DataFrame:
    return raw.select(*PROFILE_COLUMNS).withColumns(
        {"user_id": clean_key("user_id"), "segment": clean_label("segment")}
    )


def _bad_income() -> Column:
    c = F.col("monthly_income_actual")
    return c.isNull() | (c <= 0)


PROFILES = CleanRule("user_profiles", "user_id", _prepare_profiles, _bad_income, whole_row_conflicts=True)


def income_bucket(income: Column) -> Column:
    return (
        F.when(income < 10000, "low")
        .when(income < 25000, "medium")
        .when(income < 50000, "high")
        .otherwise("very_high")
    )


def _finish_profiles(kept: DataFrame) -> DataFrame:
    kyc = (F.col("aadhaar_linked").cast("int") + F.col("pan_linked").cast("int")) / F.lit(2.0)
    return kept.withColumns(
        {"income_bucket": income_bucket(F.col("monthly_income_actual")), "kyc_completeness": kyc}
    )


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Borrower profiles, one row per user.

    Keys are trimmed and segments lower-cased; rows without a user or with a
    missing or non-positive income are dropped; exact repeats count once and
    a user with two different rows is ambiguous, so all its rows go.  Bad
    ages and unknown segments are kept (the expectation report counts them).
    Adds ``income_bucket`` and ``kyc_completeness`` (share of the two
    identity links, NULL if either is unknown).
    """
    return _finish_profiles(PROFILES.kept(raw))


def user_dimension(clean: DataFrame) -> DataFrame:
    """Borrower dimension: clean profiles without the self-declared behaviour columns."""
    return clean.select(
        "user_id", "name", "age", "gender", "state", "district", "language_pref", "occupation", "segment",
        "monthly_income_range", "monthly_income_actual", "education", "aadhaar_linked", "pan_linked",
        "bank_account_vintage_months", "address_stability_years", "shg_member", "gig_platform",
        "has_smartphone", "primary_device_os", "income_bucket", "kyc_completeness", "default_flag",
        "default_probability",
    )


# ------------------------------------------------------------ transactions

TXN_COLUMNS = ["txn_id", "user_id", "amount", "merchant_name", "merchant_category", "txn_type", "timestamp",
               "is_p2p", "received_at"]


def _prepare_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(*TXN_COLUMNS).withColumns(
        {"txn_id": clean_key("txn_id"), "user_id": clean_key("user_id"), "txn_type": clean_label("txn_type")}
    )


def _bad_amount(col: str) -> Callable[[], Column]:
    def rule() -> Column:
        c = F.col(col)
        return c.isNull() | (c <= 0)

    return rule


TRANSACTIONS = CleanRule(
    "upi_transactions", "txn_id", _prepare_transactions, _bad_amount("amount"), earliest_by="received_at"
)


def amount_bucket(amount: Column) -> Column:
    return (
        F.when(amount < 100, "micro")
        .when(amount < 500, "small")
        .when(amount < 2000, "medium")
        .when(amount < 10000, "large")
        .otherwise("very_large")
    )


def finish_transactions(kept: DataFrame) -> DataFrame:
    """Derived columns of clean payments (also used by the streaming job)."""
    t = parse_local_time(F.col("timestamp"))
    return kept.select(
        "txn_id", "user_id", "amount", "merchant_name", "merchant_category", "txn_type",
        t["ts"].alias("txn_ts"),
        t["date"].alias("txn_date"),
        t["hour"].alias("hour_of_day"),
        F.dayofweek(t["date"]).alias("day_of_week"),
        t["month"].alias("month"),
        (F.col("txn_type") == "credit").alias("is_credit"),
        t["hour"].between(0, 5).alias("is_nighttime"),
        amount_bucket(F.col("amount")).alias("amount_bucket"),
        "is_p2p", "received_at",
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Payments, one row per ``txn_id`` (the earliest delivery).

    Drops rows without a transaction id or user, or with a missing or
    non-positive amount.  Re-deliveries and copies of a payment collapse to
    the first one received.  The local time text is parsed as UTC and split
    into date, hour, weekday (Sunday 1) and month; ``is_credit`` is NULL for
    a missing type and false for anything but ``credit`` (a reversal is
    neither credit nor debit); night is hours 0-5.
    """
    return finish_transactions(TRANSACTIONS.kept(raw))


# ------------------------------------------------------------------- bills

BILL_COLUMNS = ["bill_id", "user_id", "bill_type", "bill_amount", "due_date", "payment_date", "payment_mode",
                "days_before_after_due", "is_on_time", "month", "year"]


def _prepare_bills(raw: DataFrame) -> DataFrame:
    return raw.select(*BILL_COLUMNS).withColumns(
        {"bill_id": clean_key("bill_id"), "user_id": clean_key("user_id"), "bill_type": clean_label("bill_type")}
    )


BILLS = CleanRule("bill_payments", "bill_id", _prepare_bills, _bad_amount("bill_amount"))


def payment_category(is_paid: Column, offset: Column) -> Column:
    return (
        F.when(~is_paid, "unpaid")
        .when(offset <= -3, "early")
        .when(offset <= 0, "on_time")
        .when(offset <= 7, "slightly_late")
        .otherwise("very_late")
    )


def _finish_bills(kept: DataFrame) -> DataFrame:
    due = parse_day(F.col("due_date"))
    paid = parse_day(F.col("payment_date"))
    is_paid = paid.isNotNull()
    return kept.select(
        "bill_id", "user_id", "bill_type", "bill_amount",
        due.alias("due_date"), paid.alias("payment_date"),
        "payment_mode", "days_before_after_due", "is_on_time", "month", "year",
        is_paid.alias("is_paid"),
        F.when(~is_paid, F.lit(999)).otherwise(F.datediff(paid, due)).alias("days_late"),
        payment_category(is_paid, F.col("days_before_after_due")).alias("payment_category"),
    )


def clean_bills(raw: DataFrame) -> DataFrame:
    """Bills, one row per ``bill_id``.

    Drops rows without a bill id or user, or with a missing or non-positive
    amount.  Dates are parsed from ``yyyy-MM-dd`` or ``dd-MM-yyyy``.
    ``days_late`` is 999 for an unpaid bill; ``payment_category`` comes from
    the stored day offset.  The stored ``is_on_time`` is kept even where it
    contradicts the dates.
    """
    return _finish_bills(BILLS.kept(raw))


def running_on_time(bills: DataFrame) -> DataFrame:
    """Running count of on-time bills per user and bill type, month by month.

    Bills of one month share a value, December precedes the next January,
    and the count never resets after a late bill.  The bills are first
    counted per (user, type, month) with a map-side partial aggregate, the
    running sum is a window over that month table (a partition holds one
    user's months of one type, however many bills they have), and the sums
    are joined back to the bills on the null-safe month key.
    """
    ym = (F.col("year") * 12 + F.col("month")).alias("_ym")
    keys = ["user_id", "bill_type", "_ym"]
    on_time = F.count_if(F.coalesce(F.col("is_on_time"), F.lit(False)))
    months = bills.select("user_id", "bill_type", ym, "is_on_time").groupBy(*keys).agg(on_time.alias("_n"))
    w = Window.partitionBy("user_id", "bill_type").orderBy("_ym").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = months.select(*[F.col(k).alias(f"_r{k}") for k in keys], F.sum("_n").over(w).alias("_sum"))
    cond = [bills[k].eqNullSafe(running[f"_r{k}"]) for k in ("user_id", "bill_type")]
    cond.append((bills["year"] * 12 + bills["month"]).eqNullSafe(running["_r_ym"]))
    return bills.join(running, cond, "left").select(
        "bill_id", "user_id", "bill_type", "year", "month", "is_on_time",
        F.col("_sum").cast("long").alias("on_time_cumsum"),
    )


# -------------------------------------------------------------------- land

LAND_COLUMNS = ["record_id", "user_id", "property_type", "ownership_status", "estimated_value_inr",
                "location_district", "registration_year", "area_sqft_or_acres", "encumbrance_flag"]


def _prepare_land(raw: DataFrame) -> DataFrame:
    return raw.select(*LAND_COLUMNS).withColumns(
        {
            "record_id": clean_key("record_id"),
            "user_id": clean_key("user_id"),
            "property_type": clean_label("property_type"),
            "ownership_status": clean_label("ownership_status"),
        }
    )


LAND = CleanRule("land_records", "record_id", _prepare_land)


def value_bucket(value: Column) -> Column:
    """Property value bucket; first match wins, so a NULL value is ``50L+``."""
    return (
        F.when(value == 0, "none")
        .when(value < 500000, "0-5L")
        .when(value < 1500000, "5-15L")
        .when(value < 5000000, "15-50L")
        .otherwise("50L+")
    )


def ownership_score(status: Column) -> Column:
    expr = None
    for name, score in config.OWNERSHIP_SCORES.items():
        expr = F.when(status == name, score) if expr is None else expr.when(status == name, score)
    return expr.otherwise(0.0)


def clean_land(raw: DataFrame, as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    """Land records, one row per ``record_id`` (a user may keep several).

    Adds ``has_property``, ``value_bucket``, ``ownership_score`` and
    ``property_age_years`` (``as_of_year`` minus the registration year, 0
    when unknown).
    """
    return _finish_land(LAND.kept(raw), as_of_year)


# ------------------------------------------------------------- device logs

LOG_COLUMNS = ["log_id", "user_id", "timestamp", "device_id", "device_change_flag", "location_lat",
               "location_lon", "session_duration_seconds", "platform_section"]


def _prepare_logs(raw: DataFrame) -> DataFrame:
    return raw.select(*LOG_COLUMNS).withColumns(
        {"log_id": clean_key("log_id"), "user_id": clean_key("user_id")}
    )


DEVICE_LOGS = CleanRule("device_logs", "log_id", _prepare_logs)


def clean_device_logs(raw: DataFrame) -> DataFrame:
    """App sessions, one row per ``log_id``, with the session time parsed as UTC.

    Zero or missing coordinates and out-of-range durations are kept.
    """
    return _finish_logs(DEVICE_LOGS.kept(raw))


# ------------------------------------------------------------ lesson events

LITERACY_COLUMNS = ["engagement_id", "user_id", "module_id", "topic_category", "quiz_score", "completion_flag",
                    "time_spent_seconds", "attempts", "difficulty_level", "session_timestamp", "language_used",
                    "received_at"]


def _prepare_literacy(raw: DataFrame) -> DataFrame:
    return raw.select(*LITERACY_COLUMNS).withColumns(
        {
            "engagement_id": clean_key("engagement_id"),
            "user_id": clean_key("user_id"),
            "topic_category": clean_label("topic_category"),
        }
    )


def _bad_quiz() -> Column:
    q = F.col("quiz_score")
    return q.isNull() | ~q.between(0, 100)


LITERACY = CleanRule("literacy_engagement", "engagement_id", _prepare_literacy, _bad_quiz)


def score_category(score: Column) -> Column:
    return (
        F.when(score >= 80, "excellent")
        .when(score >= 60, "good")
        .when(score >= 40, "fair")
        .otherwise("needs_improvement")
    )


def finish_literacy(kept: DataFrame) -> DataFrame:
    """Derived columns of clean lesson events (also used by the streaming job)."""
    t = parse_local_time(F.col("session_timestamp"))
    return kept.select(
        "engagement_id", "user_id", "module_id", "topic_category", "quiz_score", "completion_flag",
        "time_spent_seconds", "attempts", "difficulty_level",
        t["ts"].alias("session_ts"), t["date"].alias("session_date"),
        "language_used", "received_at",
        score_category(F.col("quiz_score")).alias("score_category"),
        ratio_half_up(F.col("time_spent_seconds"), F.lit(60), 1).alias("time_spent_minutes"),
    )


def clean_literacy(raw: DataFrame) -> DataFrame:
    """Lesson sessions, one row per ``engagement_id``.

    Drops rows without ids or with a quiz score outside 0-100.  Unknown
    module ids are kept.  Adds the session time and date, a score category
    and the minutes spent (rounded half up to one decimal).
    """
    return finish_literacy(LITERACY.kept(raw))


CLEAN_RULES = {r.table: r for r in (PROFILES, TRANSACTIONS, BILLS, LAND, DEVICE_LOGS, LITERACY)}

CLEANERS = {
    "user_profiles": clean_profiles,
    "upi_transactions": clean_transactions,
    "bill_payments": clean_bills,
    "land_records": clean_land,
    "device_logs": clean_device_logs,
    "literacy_engagement": clean_literacy,
}

def _finish_land(kept: DataFrame, as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    reg = F.col("registration_year").cast("int")
    return kept.select(
        "record_id", "user_id", "property_type", "ownership_status", "estimated_value_inr",
        "location_district", reg.alias("registration_year"), "area_sqft_or_acres", "encumbrance_flag",
        (F.col("property_type") != "none").alias("has_property"),
        value_bucket(F.col("estimated_value_inr")).alias("value_bucket"),
        ownership_score(F.col("ownership_status")).alias("ownership_score"),
        F.coalesce(F.lit(as_of_year) - reg, F.lit(0)).alias("property_age_years"),
    )


def _finish_logs(kept: DataFrame) -> DataFrame:
    t = parse_local_time(F.col("timestamp"))
    return kept.select(
        "log_id", "user_id", t["ts"].alias("log_ts"), "device_id", "device_change_flag", "location_lat",
        "location_lon", "session_duration_seconds", "platform_section",
    )


# Derived columns of each clean table, from the rows that its rule keeps.
FINISHERS = {
    "user_profiles": _finish_profiles,
    "upi_transactions": finish_transactions,
    "bill_payments": _finish_bills,
    "land_records": _finish_land,
    "device_logs": _finish_logs,
    "literacy_engagement": finish_literacy,
}


def rejected_rows(raw_tables: dict[str, DataFrame], settled: dict[str, DataFrame] | None = None) -> DataFrame:
    """Quarantine: one row per raw row that cleaning drops, with the reason.

    Reasons, first that applies: ``missing_id``, ``missing_user``,
    ``bad_value``, ``conflicting_profile`` (all rows of a user with two
    different profiles), ``duplicate`` (further copies of a kept id).  For
    every table, kept rows plus quarantined rows equal the raw rows.
    ``settled`` may give each table's stored :meth:`CleanRule.settle`.
    """
    parts = []
    for name, rule in CLEAN_RULES.items():
        raw = raw_tables[name]
        parts.append(rule.rejected(raw, settled[name] if settled else rule.settle(raw)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
