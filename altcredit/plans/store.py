"""Per-session state of the jobs over one source folder.

The feature table is written once per session and source folder (clean
layer -> features, under the workspace) and then read by every report and
model job, so a session that runs many reports scans and shuffles the raw
tables once.  Fitted models are kept here too.  Pass ``rebuild=True`` to
:func:`stored_features` after the raw tables change.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from altcredit.plans.batch import write_feature_table
from altcredit.sources.tables import absolute, read_table


@dataclass
class SessionState:
    run_id: str
    run_time: datetime
    features: str | None = None
    components: dict | None = None
    component_metrics: DataFrame | None = None
    segment_index: object | None = None
    meta: dict = field(default_factory=dict)
    meta_metrics: DataFrame | None = None
    language_model: object | None = None
    clusters: str | None = None
    snapshots: dict[datetime, list[str]] = field(default_factory=dict)


_STATES: dict[tuple[str, str], SessionState] = {}


def state(spark: SparkSession, source_dir: str) -> SessionState:
    key = (spark.sparkContext.applicationId, absolute(source_dir))
    if key not in _STATES:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        _STATES[key] = SessionState(f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}", now)
    return _STATES[key]


def stored_features(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The feature table of ``source_dir``: built and written once per session, then read."""
    st = state(spark, source_dir)
    if rebuild:  # models and scores come from the old features
        _STATES.pop((spark.sparkContext.applicationId, absolute(source_dir)))
        st = state(spark, source_dir)
    if st.features is None:
        st.features = write_feature_table(spark, source_dir)
    return read_table(spark, st.features)
