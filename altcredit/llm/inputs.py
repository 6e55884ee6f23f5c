"""Reading corpus tables and cutting query plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from altcredit.sources.tables import checkpoint_root


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_corpus_table(spark, source_dir, "documents")


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored table.

    Several later reads then cost one computation, and a lost executor takes
    nothing with it.  Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
