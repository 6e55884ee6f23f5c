"""Per-borrower feature groups and the feature table.

Every group is a two-level aggregation: a first ``groupBy`` at a fine grain
(user and month, or user and category) that Spark pre-aggregates on the map
side, then a user-level ``groupBy`` over the much smaller result.  Hot
accounts (one shop may hold a tenth of all payments) are therefore reduced
before any shuffle.  Money is summed as exact decimals so results do not
depend on partitioning; ratios of counts are rounded exactly half up.

``stab(x) = 1 - least(sample std(x) / greatest(mean(x), 1), 1)`` is 0 for a
single observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config
from altcredit.functions.columns import confidence_level, ratio_half_up, round_half_up, stability

MONEY = "decimal(18,2)"


def _stab_from_moments(n: Column, total: Column, squares: Column) -> Column:
    """stab() from count, sum and sum of squares held as exact decimals."""
    mean = (total / n).cast("double")
    var = ((n.cast("decimal(20,0)") * squares - total * total).cast("double")) / (n * (n - 1)).cast("double")
    std = F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return F.when(n > 0, F.lit(1.0) - F.least(std / F.greatest(mean, F.lit(1.0)), F.lit(1.0)))


# ----------------------------------------------------------------- payments


def bill_features(bills: DataFrame) -> DataFrame:
    """Bill-based payment features, one row per user with a clean bill.

    * ``bill_payment_timeliness_score``: on-time bills / all bills (unpaid count).
    * ``upi_bill_regularity``: stab of monthly totals of paid bills, by (year, month).
    * ``rent_payment_consistency``: on-time share of rent bills x stab(rent amounts).
    * ``utility_payment_streak``: highest running on-time count over the utility
      bills.  The running count never resets, so its highest value is the
      number of on-time bills of that type; the job needs no window.
    """
    amount = F.col("bill_amount").cast(MONEY)
    on_time = F.coalesce(F.col("is_on_time"), F.lit(False))
    rent = F.col("bill_type") == "rent"
    utility_aggs = []
    for t in config.UTILITY_BILLS:
        utility_aggs += [
            F.count_if(F.col("bill_type") == t).alias(f"_{t}_n"),
            F.count_if((F.col("bill_type") == t) & on_time).alias(f"_{t}_on"),
        ]
    monthly = bills.groupBy("user_id", "year", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(on_time).alias("_on"),
        F.sum(F.when(F.col("is_paid"), amount)).alias("_paid"),
        F.count_if(rent).alias("_rent_n"),
        F.count_if(rent & on_time).alias("_rent_on"),
        F.sum(F.when(rent, amount)).alias("_rent_sum"),
        F.sum(F.when(rent, amount * amount)).alias("_rent_sq"),
        *utility_aggs,
    )
    paid = F.col("_paid").cast("double")
    utility_sums = []
    for t in config.UTILITY_BILLS:
        utility_sums += [F.sum(f"_{t}_n").alias(f"_{t}_n"), F.sum(f"_{t}_on").alias(f"_{t}_on")]
    user = monthly.groupBy("user_id").agg(
        F.sum("_n").alias("_n"),
        F.sum("_on").alias("_on"),
        stability(paid).alias("_regularity"),
        F.sum("_rent_n").alias("_rent_n"),
        F.sum("_rent_on").alias("_rent_on"),
        F.sum("_rent_sum").alias("_rent_sum"),
        F.sum("_rent_sq").alias("_rent_sq"),
        *utility_sums,
    )
    rent_n = F.col("_rent_n")
    rent_stab = _stab_from_moments(rent_n, F.col("_rent_sum"), F.col("_rent_sq"))
    rent_share = F.col("_rent_on") / F.when(rent_n > 0, rent_n).cast("double")
    streak = F.greatest(*[F.when(F.col(f"_{t}_n") > 0, F.col(f"_{t}_on")) for t in config.UTILITY_BILLS])
    return user.select(
        "user_id",
        ratio_half_up(F.col("_on"), F.col("_n"), 4).alias("bill_payment_timeliness_score"),
        round_half_up(F.col("_regularity"), 4).alias("upi_bill_regularity"),
        round_half_up(rent_share * rent_stab, 4).alias("rent_payment_consistency"),
        streak.cast("long").alias("utility_payment_streak"),
    )


# What payments add to the features, and the grain below which no feature looks.
PAYMENT_KEYS = ["user_id", "year", "month", "merchant_category", "payer"]
PAYMENT_MEASURES = ["payments", "debits", "p2p_debits", "night_payments", "inflow", "outflow"]


def payment_measures(txns: DataFrame, *also: str) -> DataFrame:
    """Each clean payment as ``PAYMENT_KEYS`` and ``PAYMENT_MEASURES``, from which all payment features are summed.

    Credits are inflow; every other known type (reversals included) is
    outflow; a missing type counts in neither.  ``payer`` is set for credits,
    and the month only where the payment's time is readable.  ``also`` names
    further columns to keep.
    """
    credit, debit = F.col("txn_type") == "credit", F.col("txn_type") == "debit"
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    amount = lambda condition: F.when(condition, F.col("amount").cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    return txns.select(
        "user_id", F.year("txn_date").alias("year"), "month", "merchant_category", F.when(credit, F.col("merchant_name")).alias("payer"),
        F.lit(1).cast("long").alias("payments"), one(debit).alias("debits"), one(debit & F.col("is_p2p")).alias("p2p_debits"),
        one(F.col("is_nighttime")).alias("night_payments"), amount(credit).alias("inflow"), amount(~credit).alias("outflow"), *also,
    )


def payment_activity(measures: DataFrame) -> DataFrame:
    """:func:`payment_measures` summed to its keys: the one table that several features then read instead of the payments."""
    return measures.groupBy(*PAYMENT_KEYS).agg(*(F.sum(m).alias(m) for m in PAYMENT_MEASURES))


def debit_features(payments: DataFrame) -> DataFrame:
    """Debit-based payment features, one row per user with a clean debit.

    * ``merchant_diversity_index``: Shannon entropy (natural log) of debit
      counts per merchant category, as ``ln N - sum(n ln n) / N`` so no
      second pass over the user's rows is needed; one category gives 0.0.
    * ``p2p_vs_merchant_ratio``: person-to-person debits / all debits.
    """
    per_cat = payments.filter("debits > 0").groupBy("user_id", "merchant_category").agg(
        F.sum("debits").alias("_n"), F.sum("p2p_debits").alias("_p2p")
    )
    n = F.col("_n").cast("double")
    user = per_cat.groupBy("user_id").agg(
        F.sum("_n").alias("_total"),
        F.sum(n * F.ln(n)).alias("_nlogn"),
        F.count(F.lit(1)).alias("_cats"),
        F.sum("_p2p").alias("_p2p"),
    )
    total = F.col("_total").cast("double")
    entropy = F.when(F.col("_cats") == 1, F.lit(0.0)).otherwise(F.ln(total) - F.col("_nlogn") / total)
    return user.select(
        "user_id",
        round_half_up(entropy, 4).alias("merchant_diversity_index"),
        ratio_half_up(F.col("_p2p"), F.col("_total"), 4).alias("p2p_vs_merchant_ratio"),
    )


def payment_features(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Six payment-discipline features for every user with a clean bill."""
    return bill_features(bills).join(debit_features(payments), "user_id", "left")


# ---------------------------------------------------------------- cash flow


def monthly_cashflow(payments: DataFrame) -> DataFrame:
    """Money in, out and net per user and calendar month.

    Only payments with a readable time count.  Sums are exact to the cent.
    """
    agg = payments.filter(F.col("year").isNotNull()).groupBy("user_id", "year", "month").agg(
        F.sum("inflow").alias("_in"), F.sum("outflow").alias("_out"))
    return agg.select(
        "user_id",
        "year",
        "month",
        F.col("_in").cast("double").alias("monthly_inflow"),
        F.col("_out").cast("double").alias("monthly_outflow"),
        (F.col("_in") - F.col("_out")).cast("double").alias("monthly_net"),
        F.col("_in").alias("_in_exact"),
        F.col("_out").alias("_out_exact"),
    )


def monthly_cashflow_table(payments: DataFrame) -> DataFrame:
    """The public shape of :func:`monthly_cashflow`."""
    return monthly_cashflow(payments).drop("_in_exact", "_out_exact")


def income_diversification(payments: DataFrame) -> DataFrame:
    """Distinct non-NULL payer names among each user's credits, for users with any."""
    payers = payments.filter(F.col("payer").isNotNull())
    return payers.groupBy("user_id").agg(F.countDistinct("payer").alias("income_diversification"))


def stability_features(payments: DataFrame) -> DataFrame:
    """Seven financial-stability features, one row per user with cash-flow months.

    The month rank (for the least-squares trend) and the quarter totals are
    windows over the user-month table; both windows and the final user
    aggregate share one hash partitioning by user, so the month table is
    shuffled once.
    """
    monthly = monthly_cashflow(payments).withColumn("_q", F.ceil(F.col("month") / 3))
    by_user = Window.partitionBy("user_id").orderBy("year", "month")
    by_quarter = Window.partitionBy("user_id", "year", "_q")
    ranked = monthly.select(
        "*",
        F.row_number().over(by_user).alias("_rank"),
        F.sum("_in_exact").over(by_quarter).alias("_q_in"),
        F.row_number().over(by_quarter.orderBy("month")).alias("_q_first"),
    )
    user = ranked.groupBy("user_id").agg(
        stability(F.col("monthly_inflow")).alias("_income_stab"),
        F.sum("_in_exact").alias("_tin"),
        F.sum("_out_exact").alias("_tout"),
        F.regr_slope(F.col("monthly_net"), F.col("_rank").cast("double")).alias("_slope"),
        F.avg("_in_exact").alias("_ain"),
        F.avg("_out_exact").alias("_aout"),
        stability(F.when(F.col("_q_first") == 1, F.col("_q_in").cast("double"))).alias("_seasonal"),
    )
    tin = F.col("_tin").cast("double")
    one = F.lit(1.0)
    out = user.select(
        "user_id",
        round_half_up(F.col("_income_stab"), 4).alias("income_stability_cv"),
        round_half_up((F.col("_tin") - F.col("_tout")).cast("double") / F.greatest(tin, one), 4).alias(
            "savings_ratio"
        ),
        round_half_up(F.coalesce(F.col("_slope"), F.lit(0.0)), 2).alias("cashflow_trend"),
        round_half_up(
            F.col("_aout").cast("double") / F.greatest(F.col("_ain").cast("double"), one), 4
        ).alias("expense_to_income_ratio"),
        round_half_up(
            F.greatest((F.col("_tin") - F.col("_tout")).cast("double"), F.lit(0.0))
            / F.greatest(F.col("_aout").cast("double"), one),
            2,
        ).alias("emergency_buffer_months"),
        round_half_up(F.col("_seasonal"), 4).alias("seasonal_stability"),
    )
    out = out.join(income_diversification(payments), "user_id", "left").withColumn(
        "income_diversification", F.coalesce(F.col("income_diversification"), F.lit(0).cast("long"))
    )
    return out.select(
        "user_id", "income_stability_cv", "savings_ratio", "cashflow_trend", "expense_to_income_ratio",
        "income_diversification", "emergency_buffer_months", "seasonal_stability",
    )


# ------------------------------------------------------------------- assets


def property_value_score(bucket: Column) -> Column:
    expr = None
    for name, score in config.VALUE_BUCKET_SCORES.items():
        expr = F.when(bucket == name, score) if expr is None else expr.when(bucket == name, score)
    return expr.otherwise(0.0)


def best_land_record(land: DataFrame) -> DataFrame:
    """Each user's most valuable record (NULL value lowest, ties to the smallest id).

    ``min_by`` with an ordering struct is a mergeable aggregate, so users
    with many records are reduced map-side.
    """
    rec = F.struct(*[F.col(c) for c in land.columns if c != "user_id"])
    key = F.struct(
        F.col("estimated_value_inr").isNull(), -F.col("estimated_value_inr"), F.col("record_id")
    )
    return land.groupBy("user_id").agg(F.min_by(rec, key).alias("r")).select("user_id", "r.*")


def asset_features(land: DataFrame, profiles: DataFrame) -> DataFrame:
    """Asset and verification features for every user with a clean land record."""
    best = best_land_record(land)
    prof = profiles.select(
        "user_id",
        F.col("aadhaar_linked").cast("int").alias("aadhaar_linked_flag"),
        F.col("pan_linked").cast("int").alias("pan_verified_flag"),
        "bank_account_vintage_months",
        "address_stability_years",
    )
    return best.join(prof, "user_id", "left").select(
        "user_id",
        F.when(F.col("has_property"), 1).otherwise(0).alias("land_ownership_flag"),
        "value_bucket",
        property_value_score(F.col("value_bucket")).alias("property_value_score"),
        "ownership_score",
        "property_age_years",
        "encumbrance_flag",
        "aadhaar_linked_flag",
        "pan_verified_flag",
        "bank_account_vintage_months",
        "address_stability_years",
    )


# ------------------------------------------------------------------ digital


def night_ratio(payments: DataFrame) -> DataFrame:
    """Share of each user's clean payments made at night (credits included)."""
    return payments.groupBy("user_id").agg(
        ratio_half_up(F.sum("night_payments"), F.sum("payments"), 4).alias("nighttime_txn_ratio")
    )


def digital_features(logs: DataFrame, payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Digital-trust features for every user with a clean app session."""
    both = F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull()
    user = logs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("device_change_flag") == F.lit(False)).alias("_same"),
        F.countDistinct("device_id").alias("unique_devices"),
        F.count_if(both).alias("_geo_n"),
        F.stddev_samp(F.when(both, F.col("location_lat"))).alias("_s_lat"),
        F.stddev_samp(F.when(both, F.col("location_lon"))).alias("_s_lon"),
        stability(F.col("session_duration_seconds").cast("double")).alias("_regularity"),
    )
    spread = F.lit(100.0) * F.sqrt(F.col("_s_lat") ** 2 + F.col("_s_lon") ** 2)
    location = F.when(F.col("_geo_n") < 2, F.lit(0.0)).otherwise(
        round_half_up(F.lit(1.0) - F.least(spread, F.lit(1.0)), 4)
    )
    prof = profiles.select("user_id", F.col("bank_account_vintage_months").alias("account_age_months"))
    return (
        user.select(
            "user_id",
            ratio_half_up(F.col("_same"), F.col("_n"), 4).alias("device_consistency_score"),
            "unique_devices",
            location.alias("location_stability_score"),
            round_half_up(F.col("_regularity"), 4).alias("app_engagement_regularity"),
        )
        .join(night_ratio(payments), "user_id", "left")
        .join(prof, "user_id", "left")
    )


# ---------------------------------------------------------------- awareness


def awareness_features(literacy: DataFrame) -> DataFrame:
    """Financial-awareness features for every user with a clean lesson session."""
    q = F.col("quiz_score")
    credit = F.col("topic_category").isin(*config.CREDIT_TOPICS)
    user = literacy.groupBy("user_id").agg(
        F.sum(q).alias("_q_sum"),
        F.count(q).alias("_q_n"),
        F.sum(F.when(credit, q)).alias("_c_sum"),
        F.count(F.when(credit, q)).alias("_c_n"),
        F.count_if(F.col("completion_flag")).alias("modules_completed_count"),
        F.sum("time_spent_seconds").alias("_secs"),
        F.sum("attempts").alias("_a_sum"),
        F.count("attempts").alias("_a_n"),
        (F.max(q) - F.min(q)).alias("score_range"),
    )
    rng = F.col("score_range")
    return user.select(
        "user_id",
        ratio_half_up(F.col("_q_sum"), F.col("_q_n"), 2).alias("overall_literacy_score"),
        ratio_half_up(F.col("_c_sum"), F.col("_c_n"), 2).alias("credit_topic_mastery"),
        "modules_completed_count",
        ratio_half_up(F.col("_secs"), F.lit(3600), 2).alias("time_investment_hours"),
        ratio_half_up(F.col("_a_sum"), F.col("_a_n"), 2).alias("avg_attempts"),
        rng.cast("int").alias("score_range"),
        F.when(rng > 20, 1.0).when(rng > 10, 0.5).otherwise(0.0).alias("improvement_trajectory"),
    )


# ------------------------------------------------------------ feature table

PAYMENT_INPUTS = [
    "bill_payment_timeliness_score", "upi_bill_regularity", "rent_payment_consistency",
    "utility_payment_streak", "merchant_diversity_index", "p2p_vs_merchant_ratio",
]
STABILITY_INPUTS = [
    "income_stability_cv", "savings_ratio", "cashflow_trend", "expense_to_income_ratio",
    "income_diversification", "emergency_buffer_months", "seasonal_stability",
]
ASSET_INPUTS = [
    "land_ownership_flag", "property_value_score", "ownership_score", "aadhaar_linked_flag",
    "pan_verified_flag", "bank_account_vintage_months", "address_stability_years",
]
DIGITAL_INPUTS = [
    "device_consistency_score", "location_stability_score", "app_engagement_regularity",
    "nighttime_txn_ratio", "account_age_months",
]
AWARENESS_INPUTS = [
    "overall_literacy_score", "credit_topic_mastery", "modules_completed_count",
    "time_investment_hours", "improvement_trajectory",
]
COMPONENT_INPUTS = {
    "payment_discipline": PAYMENT_INPUTS,
    "financial_stability": STABILITY_INPUTS,
    "asset_verification": ASSET_INPUTS,
    "digital_trust": DIGITAL_INPUTS,
    "financial_awareness": AWARENESS_INPUTS,
}
MODEL_INPUTS = PAYMENT_INPUTS + STABILITY_INPUTS + ASSET_INPUTS + DIGITAL_INPUTS + AWARENESS_INPUTS
# Inputs taken from the profile itself: input name -> profile column.
PROFILE_INPUTS = {
    "aadhaar_linked_flag": "aadhaar_linked",
    "pan_verified_flag": "pan_linked",
    "bank_account_vintage_months": "bank_account_vintage_months",
    "address_stability_years": "address_stability_years",
    "account_age_months": "bank_account_vintage_months",
}
FLAGS = {
    "has_upi_data": "bill_payment_timeliness_score",
    "has_bill_data": "upi_bill_regularity",
    "has_land_data": "land_ownership_flag",
    "has_digital_data": "device_consistency_score",
    "has_literacy_data": "overall_literacy_score",
}


def feature_store(
    profiles: DataFrame,
    payment: DataFrame,
    stability_df: DataFrame,
    asset: DataFrame,
    digital: DataFrame,
    awareness: DataFrame,
    feature_time: Column | None = None,
) -> DataFrame:
    """One wide row per clean borrower: thirty inputs, five presence flags, labels.

    Each feature group is already one row per user, so the joins are
    one-to-one on ``user_id`` and never multiply rows.  Presence flags are
    taken before filling (``has_upi_data`` means any bill, ``has_bill_data``
    a paid bill, ``has_land_data`` any land record); ``data_completeness``
    is their mean.  The five profile-derived inputs come from the profile
    itself, so a user without land or device rows is still scored; every
    other missing input becomes 0.0.
    """
    base = profiles.select(
        "user_id", "segment", "default_flag", "default_probability", "aadhaar_linked", "pan_linked",
        "bank_account_vintage_months", "address_stability_years",
    )
    groups = [
        payment.select("user_id", *PAYMENT_INPUTS),
        stability_df.select("user_id", *STABILITY_INPUTS),
        asset.select("user_id", "land_ownership_flag", "property_value_score", "ownership_score"),
        digital.select("user_id", "device_consistency_score", "location_stability_score",
                       "app_engagement_regularity", "nighttime_txn_ratio"),
        awareness.select("user_id", *AWARENESS_INPUTS),
    ]
    wide = base.withColumnsRenamed(
        {"bank_account_vintage_months": "_vintage", "address_stability_years": "_address"}
    )
    for g in groups:
        wide = wide.join(g, "user_id", "left")
    flags = {name: F.col(src).isNotNull().cast("int").alias(name) for name, src in FLAGS.items()}
    completeness = sum(F.col(src).isNotNull().cast("int") for src in FLAGS.values()) / F.lit(5.0)
    inputs = []
    for name in MODEL_INPUTS:
        if name in PROFILE_INPUTS:
            src = {"bank_account_vintage_months": "_vintage", "address_stability_years": "_address"}.get(
                PROFILE_INPUTS[name], PROFILE_INPUTS[name]
            )
            inputs.append(F.col(src).cast("double").alias(name))
        else:
            inputs.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
    cols = [
        "user_id", "segment", "default_flag", "default_probability", *inputs, *flags.values(),
        completeness.alias("data_completeness"),
    ]
    if feature_time is not None:
        cols.append(feature_time.alias("feature_timestamp"))
    return wide.select(*cols)


# Inputs that payments change, and the presence flag without which an input stays 0.
PAYMENT_BASED_INPUTS = ["merchant_diversity_index", "p2p_vs_merchant_ratio", *STABILITY_INPUTS, "nighttime_txn_ratio"]
NEEDED_FLAGS = {
    "merchant_diversity_index": "has_upi_data", "p2p_vs_merchant_ratio": "has_upi_data", "nighttime_txn_ratio": "has_digital_data",
}


def with_payment_inputs(features: DataFrame, payments: DataFrame) -> DataFrame:
    """Feature rows with all inputs that depend on payments taken anew from ``payments``."""
    wide = features.drop(*PAYMENT_BASED_INPUTS)
    for group in (debit_features(payments), stability_features(payments), night_ratio(payments)):
        wide = wide.join(group, "user_id", "left")
    found = {name: F.col(name).cast("double") for name in PAYMENT_BASED_INPUTS}
    found |= {name: F.when(F.col(flag) == 1, found[name]) for name, flag in NEEDED_FLAGS.items()}
    return wide.withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in found.items()})


def completeness_distribution(features: DataFrame) -> DataFrame:
    """Users per data-confidence level of the feature table."""
    return features.groupBy(confidence_level(F.col("data_completeness")).alias("confidence")).agg(
        F.count(F.lit(1)).alias("user_count")
    )
