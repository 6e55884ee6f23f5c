"""Whole-layer jobs: bronze ingest and clean-layer refresh on the odd tables."""

from altcredit.plans import batch
from altcredit.sources.schemas import RAW_TABLES
from altcredit.sources.tables import read_raw


def test_ingest_copies_every_row_and_reruns_replace(spark, odd):
    first = {r.table_name: r.rows_loaded for r in batch.ingest_raw_tables(spark, odd).collect()}
    again = {r.table_name: r.rows_loaded for r in batch.ingest_raw_tables(spark, odd).collect()}
    assert set(first) == set(RAW_TABLES)
    assert first == again
    for name in RAW_TABLES:
        assert first[name] == read_raw(spark, odd, name).count()


def test_refresh_reports_rows_in_kept_and_rejected(spark, odd):
    report = batch.refresh_clean_layer(spark, odd).collect()
    assert len(report) == 6
    for r in report:
        assert r.rows_in == r.rows_kept + r.rows_rejected, r.table_name
