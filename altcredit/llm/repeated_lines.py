"""Passages that repeat across a corpus, found as windows of three lines.

Every three consecutive lines of a text form a window, and windows overlap.
Windows are compared by a 128-bit hash over the whole corpus.  The first
occurrence (smallest id, then position) stays; lines covered by a later
occurrence go.  Lines that the first occurrence itself covers stay, so a line
repeated many times in a row keeps its first three copies.

Defined cases: a text of fewer than three lines has no window and stays as it
is, as does a null text.  Windows of blank lines don't count.  Rows that
repeat both id and text count as one document.  An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_documents

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart even where different texts share an id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def line_windows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per window: ``hash_a``, ``hash_b``, ``place`` (row key and first line, from 0)."""
    lines = F.col("lines")

    def window(start: Column) -> Column:
        content = [F.trim(F.get(lines, start + i)) for i in range(WINDOW_LINES)]
        return F.when(
            F.concat(*content) != "",
            F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *reversed(content)).alias("b"), start.alias("at")),
        )

    return (
        documents.select(_row_key(id_col, text_col).alias("row"), _lines(F.col(text_col)).alias("lines"))
        .filter(F.size("lines") >= WINDOW_LINES)
        .select("row", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES), window)).alias("w"))
        .filter(F.col("w").isNotNull())
        .select(F.col("w.a").alias("hash_a"), F.col("w.b").alias("hash_b"),
                F.struct(F.col("row"), F.col("w.at").alias("line")).alias("place"))
    )


def covered_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` and the sorted numbers of its ``covered`` lines, for rows that have any."""
    windows = line_windows(documents, id_col, text_col)
    repeated = (
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
        .filter("times > 1")
    )
    first_end = F.when(F.col("first.row") == F.col("place.row"), F.col("first.line") + WINDOW_LINES).otherwise(0)
    last = F.col("place.line") + (WINDOW_LINES - 1)
    return (
        windows.join(repeated, ["hash_a", "hash_b"])
        .filter(F.col("place") != F.col("first"))
        .select(F.col("place.row").alias("row"), F.greatest(F.col("place.line"), first_end).alias("from"), last.alias("to"))
        .filter(F.col("from") <= F.col("to"))
        .groupBy("row")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("from", "to"))))).alias("covered"))
    )


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without later occurrences of repeated passages.

    Adds ``removed_lines``, the number of lines taken out (an input column of
    that name is replaced).
    """
    lines, covered = _lines(F.col(text_col)), F.col("_gone.covered")
    # The lines between two neighbouring covered ones stay, as do those before the first and after the last.
    before = F.concat(F.array(F.lit(-1)), covered)
    after = F.concat(covered, F.array(F.size(lines)))
    runs = F.zip_with(before, after, lambda a, b: F.slice(F.col("_lines"), a + 2, b - a - 1))
    gone = covered_lines(documents, id_col, text_col).select(F.struct("row", "covered").alias("_gone"))
    keyed = documents.withColumn("_row", _row_key(id_col, text_col))
    joined = keyed.join(gone, keyed["_row"].eqNullSafe(F.col("_gone.row")), "left")
    shorter = F.array_join(F.flatten(runs), "\n")
    return (
        joined.withColumn("_lines", F.when(covered.isNotNull(), lines))
        .withColumns({
            text_col: F.when(covered.isNull(), F.col(text_col)).otherwise(shorter),
            "removed_lines": F.when(covered.isNull(), 0).otherwise(F.size(covered)),
        })
        .drop("_row", "_lines", "_gone")
    )


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or line already holds."""
    documents = read_documents(spark, source_dir).select("doc_id", "text")
    return remove_repeated_lines(documents)
