"""Data-quality reports over raw tables.

Reports keep every row: they count, they never filter.  Each report is one
aggregate per table (a single scan) followed by an unpivot to long form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit import config
from altcredit.sources.schemas import RAW_SCHEMAS

_SEGMENT_LIST = ", ".join(f"'{s}'" for s in config.SEGMENTS)

# Warn-only expectations: dataset -> [(rule name, SQL predicate)].  Values
# are compared as stored; a NULL operand fails.
EXPECTATIONS: dict[str, list[tuple[str, str]]] = {
    "user_profiles": [
        ("valid_user_id", "user_id IS NOT NULL"),
        ("valid_segment", f"segment IN ({_SEGMENT_LIST})"),
        ("valid_age", "age BETWEEN 18 AND 70"),
        ("valid_income", "monthly_income_actual > 0"),
    ],
    "upi_transactions": [
        ("valid_txn_id", "txn_id IS NOT NULL"),
        ("valid_amount", "amount > 0"),
        ("valid_type", "txn_type IN ('credit', 'debit')"),
    ],
    "bill_payments": [
        ("valid_bill_id", "bill_id IS NOT NULL"),
        ("valid_amount", "bill_amount > 0"),
    ],
    "land_records": [("valid_record_id", "record_id IS NOT NULL")],
    "device_logs": [("valid_log_id", "log_id IS NOT NULL")],
    "literacy_engagement": [
        ("valid_engagement_id", "engagement_id IS NOT NULL"),
        ("valid_quiz_score", "quiz_score BETWEEN 0 AND 100"),
    ],
}

# Hard checks: dataset -> unique key, then domain predicates.
UNIQUE_KEYS = {
    "user_profiles": "user_id",
    "upi_transactions": "txn_id",
    "bill_payments": "bill_id",
    "land_records": "record_id",
    "device_logs": "log_id",
    "literacy_engagement": "engagement_id",
}
DOMAIN_CHECKS: dict[str, list[tuple[str, str]]] = {
    "user_profiles": [
        ("valid_segment", f"segment IN ({_SEGMENT_LIST})"),
        ("valid_income", "monthly_income_actual > 0"),
        ("valid_age", "age BETWEEN 18 AND 70"),
    ],
    "upi_transactions": [
        ("valid_amount", "amount > 0"),
        ("valid_type", "txn_type IN ('credit', 'debit')"),
    ],
    "bill_payments": [("valid_amount", "bill_amount > 0")],
    "literacy_engagement": [("valid_quiz_score", "quiz_score BETWEEN 0 AND 100")],
}


def _fails(pred: str) -> Column:
    return F.count_if(~F.coalesce(F.expr(pred), F.lit(False)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expectation_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Pass and fail counts of each warn-only expectation; no row is dropped."""
    parts = []
    for dataset, rules in EXPECTATIONS.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [_fails(p).alias(name) for name, p in rules]
        wide = raw_tables[dataset].agg(*aggs)
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
        long = wide.selectExpr("_rows", f"stack({len(rules)}, {stack}) as (rule_name, failed)")
        parts.append(
            long.select(
                F.lit(dataset).alias("dataset"),
                "rule_name",
                (F.col("_rows") - F.col("failed")).alias("passed"),
                F.col("failed").cast("long").alias("failed"),
            )
        )
    return _union(parts)


def validate_raw_tables(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """All fourteen hard checks, every failure reported (not only the first).

    Uniqueness fails by rows minus distinct non-NULL keys, so both repeats and
    NULL keys count.  ``passed`` is true when no row fails; a caller may
    stop a run on any false.
    """
    parts = []
    for dataset, key in UNIQUE_KEYS.items():
        df = raw_tables[dataset]
        checks = [("unique_" + key, F.count(F.lit(1)) - F.countDistinct(F.col(key)))]
        if dataset == "user_profiles":
            checks.append(("not_null_user_id", F.count_if(F.col("user_id").isNull())))
        checks += [(name, _fails(p)) for name, p in DOMAIN_CHECKS.get(dataset, [])]
        wide = df.agg(*[expr.alias(name) for name, expr in checks])
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
        long = wide.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failing_rows)")
        parts.append(
            long.select(
                F.lit(dataset).alias("dataset"),
                "check_name",
                F.col("failing_rows").cast("long").alias("failing_rows"),
                (F.col("failing_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def dataset_summary(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw dataset: rows, distinct users and a few domain metrics, long form."""
    extra = {
        "user_profiles": [
            ("distinct_segments", F.countDistinct("segment").cast("double")),
            (
                "default_rate",
                F.try_divide(F.count_if(F.col("default_flag")), F.count(F.col("default_flag"))),
            ),
        ],
        "bill_payments": [("distinct_bill_types", F.countDistinct("bill_type").cast("double"))],
        "land_records": [
            (
                "property_share",
                F.try_divide(
                    F.count_if(F.coalesce(F.col("property_type") != "none", F.lit(False))), F.count(F.lit(1))
                ),
            )
        ],
    }
    parts = []
    for dataset in UNIQUE_KEYS:
        metrics = [
            ("rows", F.count(F.lit(1)).cast("double")),
            ("distinct_users", F.countDistinct("user_id").cast("double")),
        ] + extra.get(dataset, [])
        wide = raw_tables[dataset].agg(*[e.cast("double").alias(n) for n, e in metrics])
        stack = ", ".join(f"'{n}', `{n}`" for n, _ in metrics)
        long = wide.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)")
        parts.append(long.select(F.lit(dataset).alias("dataset"), "metric", "value"))
    return _union(parts)


def table_stats(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and declared top-level column count of each input table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(RAW_SCHEMAS[name].fields) if name in RAW_SCHEMAS else len(df.columns)).alias("column_count"),
        )
        for name, df in raw_tables.items()
    ]
    return _union(parts)
