"""Change-driven rescoring over ordinary tables.

A table change is computed by diffing two snapshots on their key (a full
outer join), a merge is a left join with a match marker, and table history
is an append-only table with a ``version`` column from which any earlier
state is derived.  No storage engine is involved: every step is a join or
an aggregate on ``user_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit import config
from altcredit.functions.columns import score_band
from altcredit.operators.scoring import POINT_COLUMNS, global_weighted_score
from altcredit.sources.history import latest_rows

SCORE_COLUMNS = [
    "user_id", "score", "score_band", "confidence", *POINT_COLUMNS, "score_method",
]


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new``.

    A key only in ``new`` gives an ``insert`` row, only in ``old`` a
    ``delete`` row; a key in both whose other columns differ (NULL equal to
    NULL) gives ``update_preimage`` (old values) and ``update_postimage``
    (new values).  Unchanged keys give nothing.
    """
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("_o"), F.lit(True).alias("_in_o"))
    n = new.select(*keys, F.struct(*values).alias("_n"), F.lit(True).alias("_in_n"))
    j = o.join(n, keys, "full_outer")
    in_o = F.coalesce(F.col("_in_o"), F.lit(False))
    in_n = F.coalesce(F.col("_in_n"), F.lit(False))
    images = (
        F.when(in_n & ~in_o, F.array(F.struct(F.lit("insert").alias("t"), F.col("_n").alias("v"))))
        .when(in_o & ~in_n, F.array(F.struct(F.lit("delete").alias("t"), F.col("_o").alias("v"))))
        .when(
            ~F.col("_o").eqNullSafe(F.col("_n")),
            F.array(
                F.struct(F.lit("update_preimage").alias("t"), F.col("_o").alias("v")),
                F.struct(F.lit("update_postimage").alias("t"), F.col("_n").alias("v")),
            ),
        )
    )
    out = j.select(*keys, F.explode(images).alias("_c"))
    return out.select(*keys, *[F.col("_c.v")[c].alias(c) for c in values], F.col("_c.t").alias("_change_type"))


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Replay change rows onto ``old``: the inverse of :func:`table_changes`."""
    cols = old.columns
    touched = changes.select(*keys).distinct()
    kept = old.join(touched, keys, "left_anti")
    added = changes.filter(F.col("_change_type").isin("insert", "update_postimage")).select(*cols)
    return kept.unionByName(added)


def changed_users(changes: DataFrame) -> DataFrame:
    """Users with an insert or update post-image (deletes alone do not count)."""
    return changes.filter(F.col("_change_type").isin("insert", "update_postimage")).select("user_id").distinct()


def awareness_points(metrics: DataFrame) -> Column:
    """Hand-weighted awareness points (0-150) from an engagement-metrics row.

    150 x (0.25 quiz/100 + 0.25 credit-topic/100 + 0.20 least(modules/6, 1)
    + 0.15 least(hours/10, 1) + 0.15 performance index), computed in exact
    decimals and rounded half up.  Missing quiz, topic and index count as 0;
    ``least`` skips NULL, so a missing module count or hours earns the cap.
    """
    dec = "decimal(24,8)"

    def d(c: str) -> Column:
        return F.coalesce(F.col(c).cast(dec), F.lit(0).cast(dec))

    modules = F.least(F.col("modules_completed").cast(dec) * 5, F.lit(30).cast(dec))
    hours = F.least(F.col("total_hours_spent").cast(dec) * F.lit("2.25").cast(dec), F.lit("22.5").cast(dec))
    value = (
        d("avg_quiz_score") * F.lit("0.375").cast(dec)
        + d("credit_topic_avg_score") * F.lit("0.375").cast(dec)
        + modules
        + hours
        + d("performance_index") * F.lit("22.5").cast(dec)
    )
    return F.round(value, 0).cast("int")


def rescore_awareness(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Awareness points recomputed for ``users`` from their current metrics."""
    return metrics.join(users, "user_id", "left_semi").select(
        "user_id", awareness_points(metrics).alias("financial_awareness_score")
    )


class DuplicateSourceKeys(ValueError):
    """A merge source holds one key more than once."""


def update_matched(target: DataFrame, source: DataFrame, key: str, assignments: dict[str, str]) -> DataFrame:
    """Merge that only updates: matched target rows take the source values.

    ``assignments`` maps target columns to source columns.  Source keys
    absent from the target are not inserted; a NULL source value is written
    as NULL.  A key twice in the source raises :class:`DuplicateSourceKeys`
    before anything is produced.  Adds ``updated`` (true where matched).
    """
    dupes = source.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dupes:
        raise DuplicateSourceKeys(f"merge source holds repeated values of {key}")
    src = source.select(
        F.col(key), *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()], F.lit(True).alias("_matched")
    )
    j = target.join(src, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = [
        F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ]
    return j.select(*cols, matched.alias("updated"))


def rescore(scores: DataFrame, awareness: DataFrame) -> DataFrame:
    """Rescore borrowers whose awareness changed, with the global weights.

    ``scores`` is the current scores table (with segment); ``awareness`` the
    new awareness points of changed users.  Matched users get the global-
    weight score, its band and ``score_method = 'rescore'``; confidence is
    left as it was.  Everyone else keeps score, band and confidence, with
    ``score_method = 'weighted'`` unless the row already names a method.
    """
    merged = update_matched(
        scores, awareness, "user_id", {"financial_awareness_score": "financial_awareness_score"}
    )
    points = {c: F.col(f"{c}_score") for c in config.COMPONENTS}
    new_score = global_weighted_score(points)
    prior_method = F.col("score_method") if "score_method" in scores.columns else F.lit("weighted")
    upd = F.col("updated")
    return merged.select(
        "user_id",
        F.when(upd, new_score).otherwise(F.col("score")).cast("int").alias("score"),
        F.when(upd, score_band(new_score)).otherwise(F.col("score_band")).alias("score_band"),
        "confidence",
        *POINT_COLUMNS,
        F.when(upd, F.lit("rescore")).otherwise(prior_method).alias("score_method"),
        "segment",
        "updated",
    )


def recommend_modules(rescored: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """Three lesson modules for each rescored user whose awareness is below 60.

    ``rescored`` holds rescore rows (with ``segment``) of changed users,
    possibly several per user (one per history version); the latest one
    counts.  NULL or empty segments use the default segment's modules;
    unknown segments a general list.
    """
    latest_key = F.col("version") if "version" in rescored.columns else F.lit(0)
    latest = rescored.groupBy("user_id").agg(
        F.max_by(F.struct("segment", "financial_awareness_score"), latest_key).alias("r")
    ).select("user_id", "r.*")
    seg = F.col("segment")
    modules = F.when(seg.isNull() | (seg == ""), ",".join(config.SEGMENT_MODULES[config.DEFAULT_SEGMENT]))
    for name, mods in config.SEGMENT_MODULES.items():
        modules = modules.when(seg == name, ",".join(mods))
    modules = modules.otherwise(",".join(config.UNKNOWN_SEGMENT_MODULES))
    aw = F.col("financial_awareness_score")
    cols = [
        "user_id",
        "segment",
        aw.alias("current_awareness_score"),
        modules.alias("recommended_modules"),
        F.least(F.lit(config.MAX_IMPROVEMENT), F.lit(config.COMPONENT_MAX["financial_awareness"]) - aw)
        .cast("int")
        .alias("estimated_improvement"),
        F.when(aw < config.HIGH_PRIORITY_AWARENESS, "high").otherwise("medium").alias("priority"),
    ]
    if generated_at is not None:
        cols.append(generated_at.alias("generated_at"))
    return latest.filter(aw < config.LOW_AWARENESS).select(*cols)


# ------------------------------------------------------------------ history


def history_rows(scores: DataFrame, committed_at: Column) -> DataFrame:
    """Score rows stamped for the history table."""
    return scores.select(*SCORE_COLUMNS, "segment", committed_at.alias("committed_at"), F.lit("upsert").alias("_change_type"))


def scores_as_of(history: DataFrame, version: int) -> DataFrame:
    """Each user's row from the highest history version not above ``version``.

    Users first written later are absent; a user whose latest row is a
    delete marker is dropped.
    """
    return latest_rows(history, version).filter(F.col("_change_type") != "delete").select(*SCORE_COLUMNS)


def change_history(history: DataFrame) -> DataFrame:
    """One line per history version: operation and rows inserted, updated, deleted.

    A user's row counts as inserted at the first version that holds it and as
    updated at later ones.
    """
    first = history.groupBy("user_id").agg(F.min("version").alias("_first"))
    tagged = history.join(first, "user_id")
    is_delete = F.col("_change_type") == "delete"
    return tagged.groupBy("version").agg(
        F.when(F.col("version") == 0, "WRITE").otherwise("MERGE").alias("operation"),
        F.count_if((F.col("version") == F.col("_first")) & ~is_delete).alias("rows_inserted"),
        F.count_if((F.col("version") > F.col("_first")) & ~is_delete).alias("rows_updated"),
        F.count_if(is_delete).alias("rows_deleted"),
        F.max("committed_at").alias("committed_at"),
    ).select("version", "operation", "rows_inserted", "rows_updated", "rows_deleted", "committed_at")


def score_journey(history: DataFrame) -> DataFrame:
    """Score and awareness per user and version, with the step change.

    The window is partitioned by user; each partition holds one row per
    history version of that user, so its size is bounded by the number of
    versions, not by activity.
    """
    w = Window.partitionBy("user_id").orderBy("version")
    return history.filter(F.col("_change_type") != "delete").select(
        "user_id",
        "version",
        "score",
        "financial_awareness_score",
        (F.col("score") - F.lag("score").over(w)).cast("int").alias("score_change"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def score_drift(history: DataFrame) -> DataFrame:
    """Per history version and segment: users, mean score and the share of each band.

    A version's change is what its rows add, less the users' rows before them.
    The changes are summed per version and segment; running totals over the
    versions then give each version's state without listing its users.
    """
    before = F.lag(F.struct("segment", "score", "score_band")).over(Window.partitionBy("user_id").orderBy("version"))
    rows = history.select("version", F.struct("segment", "score", "score_band").alias("now"), before.alias("before"))
    part = lambda row, sign: F.struct(F.col(row).alias("row"), F.lit(sign).alias("sign"))
    moves = rows.select("version", F.explode(F.array(part("now", 1), part("before", -1))).alias("m")).filter("m.row IS NOT NULL")
    counts = {"users": F.lit(1), "_scored": F.col("m.row.score").isNotNull().cast("int"), "_total": F.coalesce("m.row.score", F.lit(0)),
              **{band: F.coalesce((F.col("m.row.score_band") == band).cast("int"), F.lit(0)) for band in config.BAND_NAMES}}
    changed = moves.groupBy("version", F.col("m.row.segment").alias("segment")).agg(
        *(F.sum(F.col("m.sign") * value.cast("long")).alias(name) for name, value in counts.items()))
    by_version = Window.partitionBy("segment").orderBy("version")
    last = history.agg(F.max("version")).first()[0]
    until = F.coalesce(F.lead("version").over(by_version) - 1, F.lit(last).cast("long"))
    totals = changed.select("segment", "version", until.alias("until"), *(F.sum(name).over(by_version).alias(name) for name in counts))
    standing = totals.withColumn("version", F.explode(F.sequence("version", "until"))).join(
        history.select("version").distinct(), "version", "left_semi")
    share = lambda band: (F.col(band) / F.col("users")).alias(f"{band.lower().replace(' ', '_')}_share")
    return standing.filter("users > 0").select(
        "version", "segment", "users", F.try_divide("_total", "_scored").alias("avg_score"), *(share(band) for band in config.BAND_NAMES))
