"""Raw and clean inputs of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from altcredit.operators import cleaning
from altcredit.sources.tables import read_raw


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def raw_many(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, source_dir, n) for n in names}


def clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Clean table computed from the raw one (no intermediate write)."""
    return cleaning.CLEANERS[name](read_raw(spark, source_dir, name))
