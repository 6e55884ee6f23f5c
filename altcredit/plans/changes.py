"""Change-driven rescoring jobs over a folder of raw tables.

The engagement metrics table is compared between two snapshots: lesson
events received before a cut-off (the previous refresh) and all events (the
current one).  Borrowers whose metrics changed are rescored, the scores
history gains a version, recommendations and the portfolio are refreshed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.operators import changes, reports, summaries
from altcredit.operators.scoring import POINT_COLUMNS
from altcredit.plans.inputs import clean
from altcredit.plans.reports import weighted_scores
from altcredit.plans.store import state
from altcredit.sources.history import changed_rows, latest_rows, newest_version, write_version
from altcredit.sources.tables import exists, read_table, replaced, workspace, write_table, write_tables

SNAPSHOT_CUTOFF = datetime(2025, 11, 1, tzinfo=timezone.utc)


def metrics_snapshots(spark: SparkSession, source_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF):
    """(old, new) engagement metrics: events received before ``cutoff``, and all events."""
    lit = clean(spark, source_dir, "literacy_engagement")
    old = summaries.engagement_metrics(lit.filter(F.col("received_at") < F.lit(cutoff)))
    new = summaries.engagement_metrics(lit)
    return old, new


def stored_snapshots(spark: SparkSession, source_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> list[DataFrame]:
    """:func:`metrics_snapshots`, written once per session and then read."""
    st = state(spark, source_dir)
    if cutoff not in st.snapshots:
        root = f"{workspace(spark, source_dir)}/engagement/{st.run_id}/{cutoff:%Y%m%dT%H%M%S}"
        paths = [f"{root}/before", f"{root}/after"]
        write_tables(list(zip(metrics_snapshots(spark, source_dir, cutoff), paths)))
        st.snapshots[cutoff] = paths
    return [read_table(spark, path) for path in st.snapshots[cutoff]]


def table_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    old, new = stored_snapshots(spark, source_dir)
    return changes.table_changes(old, new, ["user_id"])


def changed_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.changed_users(table_changes(spark, source_dir))


def _awareness(spark: SparkSession, source_dir: str) -> DataFrame:
    old, new = stored_snapshots(spark, source_dir)
    users = changes.changed_users(changes.table_changes(old, new, ["user_id"]))
    return changes.rescore_awareness(new, users)


def rescore_awareness(spark: SparkSession, source_dir: str) -> DataFrame:
    return _awareness(spark, source_dir)


def update_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the component table by one with the changed users' awareness, and return it."""
    target = weighted_scores(spark, source_dir).select("user_id", *POINT_COLUMNS)
    merged = changes.update_matched(
        target, _awareness(spark, source_dir), "user_id", {"financial_awareness_score": "financial_awareness_score"}
    )
    return replaced(merged, f"{workspace(spark, source_dir)}/updated_components")


def _rescored(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.rescore(weighted_scores(spark, source_dir), _awareness(spark, source_dir))


def history_path(spark: SparkSession, source_dir: str) -> str:
    """Where this session keeps its history, unless a caller names a lasting place."""
    return f"{workspace(spark, source_dir)}/score_history/{state(spark, source_dir).run_id}"


def start_history(scores: DataFrame, path: str, committed_at: Column) -> None:
    """Write ``scores`` as version 0, unless the history at ``path`` has one."""
    if not exists(scores.sparkSession, f"{path}/version=0"):
        write_version(changes.history_rows(scores.withColumn("score_method", F.lit("weighted")), committed_at), path, 0)


def append_changes(scores: DataFrame, path: str, committed_at: Column) -> None:
    """Append the rows of ``scores`` that differ from the history's latest ones as a new version, if there are any."""
    spark = scores.sparkSession
    history = read_table(spark, path)
    newest = newest_version(history)
    same = [*changes.SCORE_COLUMNS, "segment"]
    known = latest_rows(history, newest).select("user_id", F.struct(*same).alias("_known"))
    different = scores.join(known, "user_id", "left").filter(~F.struct(*same).eqNullSafe(F.col("_known"))).drop("_known")
    if not different.isEmpty():
        write_version(changes.history_rows(different, committed_at), path, newest + 1)


def rescore(spark: SparkSession, source_dir: str, history: str | None = None) -> DataFrame:
    """Merge new scores into the scores table, append what changed to the history, return the table.

    The history starts with the weighted scores.  A second run finds no
    change and appends nothing.
    """
    scores = replaced(_rescored(spark, source_dir), f"{workspace(spark, source_dir)}/rescored")
    path, now = history or history_path(spark, source_dir), F.lit(datetime.now(timezone.utc))
    start_history(weighted_scores(spark, source_dir), path, now)
    append_changes(scores, path, now)
    return scores.select(*changes.SCORE_COLUMNS)


def recommend_modules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the recommendations table and return it."""
    found = changes.recommend_modules(_rescored(spark, source_dir).filter("updated"))
    return replaced(found, f"{workspace(spark, source_dir)}/recommendations")


def score_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session's stored history; the first call writes it."""
    path = history_path(spark, source_dir)
    if not exists(spark, f"{path}/version=0"):
        rescore(spark, source_dir)
    return read_table(spark, path)


def scores_as_of(spark: SparkSession, source_dir: str, version: int = 0) -> DataFrame:
    return changes.scores_as_of(score_history(spark, source_dir), version)


def change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.change_history(changed_rows(score_history(spark, source_dir)))


def score_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.score_journey(changed_rows(score_history(spark, source_dir)))


def score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score and band shares per segment, as the scores stood at each history version."""
    return changes.score_drift(changed_rows(score_history(spark, source_dir)))


def engagement_rescore_cycle(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    version: int = 1,
) -> DataFrame:
    """Whole change job: diff, rescore, merge, history, recommendations, portfolio.

    Writes under ``out_dir`` (default: the source folder's workspace):
    ``score_history`` (partitioned by version; version 0 is written once
    from the weighted scores), ``scores`` (current state), ``engagement_changes``,
    ``recommendations`` and ``portfolio``.  The cycle rescores from the state
    *before* ``version`` and rewrites exactly that history partition, so a
    rerun after a failure reproduces the same tables instead of applying the
    change twice.  Returns the refreshed portfolio.
    """
    out = out_dir or workspace(spark, source_dir) + "/cycle"
    hist_path = f"{out}/score_history"
    run_time = F.lit(datetime.now(timezone.utc))
    start_history(weighted_scores(spark, source_dir), hist_path, run_time)

    old, new = metrics_snapshots(spark, source_dir, cutoff)
    delta = changes.table_changes(old, new, ["user_id"])
    write_table(delta.withColumn("version", F.lit(version).cast("long")), f"{out}/engagement_changes",
                partition_by=["version"])
    delta = read_table(spark, f"{out}/engagement_changes").filter(F.col("version") == version).drop("version")
    awareness = changes.rescore_awareness(new, changes.changed_users(delta))

    before = latest_rows(read_table(spark, hist_path), version - 1)
    rescored = changes.rescore(before, awareness).filter("updated")
    write_version(changes.history_rows(rescored, run_time), hist_path, version)

    history = read_table(spark, hist_path)
    write_table(latest_rows(history, version), f"{out}/scores")
    changed = changed_rows(history).filter(F.col("version") == version)
    write_table(changes.recommend_modules(changed, run_time), f"{out}/recommendations")
    write_table(reports.portfolio_analytics(read_table(spark, f"{out}/scores")), f"{out}/portfolio")
    return read_table(spark, f"{out}/portfolio")
