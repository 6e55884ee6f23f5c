"""Decision run over all borrowers, and the advice that goes with it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.operators import decisions
from altcredit.plans import models
from altcredit.plans.batch import clean_layer_paths
from altcredit.sources.tables import read_table, workspace, write_table


def decision_register(spark: SparkSession, source_dir: str) -> str:
    """Path of the table that keeps the decisions of every run, one part per run."""
    return f"{workspace(spark, source_dir)}/lending_decisions"


def lending_decisions(spark: SparkSession, source_dir: str, decided_at: datetime | None = None) -> DataFrame:
    """Score and decide every applicant, add the decisions to the register and return this run's.

    To repeat a failed run, pass its time again: its part is replaced, and
    those of other runs stay as they are.
    """
    decided_at = decided_at or datetime.now(timezone.utc)
    run, path = f"at-{decided_at.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}", decision_register(spark, source_dir)
    found = decisions.lending_decisions(models.score_users(spark, source_dir), models.explain_scores(spark, source_dir))
    write_table(found.select("*", F.lit(decided_at).alias("decided_at"), F.lit(run).alias("run")), path, partition_by=["run"])
    return read_table(spark, path).filter(F.col("run") == run).drop("run")


def improvement_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rescore every borrower as if they had taken each action open to them."""
    features = models.model_features(spark, source_dir)  # also writes the clean layer
    bills = read_table(spark, clean_layer_paths(spark, source_dir)["bill_payments"])
    tried = models.blended_scores(
        spark, source_dir, decisions.with_actions(features, bills), also=("action", "old_value", "new_value"))
    return decisions.action_gains(tried)
