"""Raw sources: Parquet and header CSV read with the declared schema."""

import os
import tempfile

from altcredit.sources.tables import read_raw


def test_csv_and_parquet_give_the_same_rows(spark, tiny):
    folder = tempfile.mkdtemp(prefix="csv-source-")
    pq = read_raw(spark, tiny, "bill_payments")
    pq.write.option("header", True).csv(os.path.join(folder, "bill_payments.csv"))
    csv = read_raw(spark, folder, "bill_payments", fmt="csv")
    assert csv.schema == pq.schema
    assert sorted(map(tuple, csv.collect()), key=str) == sorted(map(tuple, pq.collect()), key=str)
