"""Exact duplicates: of equal texts, one row stays.

Texts are equal when they hold the same characters once blanks are removed.
They are grouped by a 128-bit content hash together with the text itself, so
Spark compares the bytes inside each hash group and two texts that merely
share a hash stay apart.  The grouping combines copies inside every map task
first: a text that fills a third of the table reaches its reducer as one row
per task.

Defined cases: a null text counts as empty, and all empty texts are equal.  A
row without id is kept only if its whole group has none.  Rows that repeat
both id and text share one result row each.  An empty table gives an empty
result, and other columns of the input are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_documents

#: Characters that don't count when texts are compared.
BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")

#: Above every id, so that ``ID_TOP - id`` ranks small ids first.
ID_TOP = 2**63 - 1
ID_SPAN = 2**64


def _exact(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(20,0)")


def without_blanks(text: Column) -> Column:
    return reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def _preference(doc_id: Column, text: Column) -> Column:
    """One number that is largest for the longest text and, among those, the smallest id."""
    length = F.coalesce(F.char_length(text), F.lit(0)).cast("decimal(10,0)")
    from_top = _exact(ID_TOP) - doc_id.cast("decimal(19,0)")
    return (length * _exact(ID_SPAN) + from_top).cast("decimal(38,0)")


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``content_hash``, ``text_sha256``, ``keep_id``, ``group_size``."""
    body = without_blanks(F.col(text_col))
    rows = documents.select(
        _preference(F.col(id_col), F.col(text_col)).alias("preference"), body.alias("body")
    ).withColumn("content_hash", F.unhex(F.md5("body")))
    best = F.max("preference")
    return (
        rows.groupBy("content_hash", "body")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "content_hash",
            F.sha2("body", 256).alias("text_sha256"),
            (_exact(ID_TOP) - F.col("best") % _exact(ID_SPAN)).cast("long").alias("keep_id"),
            "group_size",
        )
    )


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its group's surviving id, the group's size and whether the row stays.

    Adaptive execution splits the join where one group holds most rows.
    """
    body = without_blanks(F.col(text_col))
    rows = documents.select(F.col(id_col).alias("doc_id"), body.alias("body")).select(
        "doc_id", F.unhex(F.md5("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")
    )
    return rows.join(copy_groups(documents, id_col, text_col), ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row per distinct text, columns unchanged."""
    columns = documents.columns
    survivors = copy_groups(documents, id_col, text_col).select(
        F.struct(F.col("keep_id").alias("id"), F.col("text_sha256").alias("sha")).alias("_survivor")
    )
    keyed = documents.withColumn(
        "_survivor", F.struct(F.col(id_col).cast("long").alias("id"),
                              F.sha2(without_blanks(F.col(text_col)), 256).alias("sha")))
    stay = keyed.join(survivors, keyed["_survivor"].eqNullSafe(survivors["_survivor"]), "left_semi")
    return stay.dropDuplicates(["_survivor"]).select(*columns)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id that stands for its text."""
    return find_copies(read_documents(spark, source_dir))
