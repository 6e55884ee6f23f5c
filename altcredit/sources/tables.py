"""Reading and writing tables.

Raw inputs are Parquet files named ``<table>.parquet`` in a source folder
and are read with their declared schema.  Layered outputs (bronze, clean,
features, scores, reports) are Parquet folders under a workspace.  The
workspace lives in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless a caller passes another one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from altcredit.sources.schemas import RAW_SCHEMAS


RAW_FORMATS = ("parquet", "csv")


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema (no inference).

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``,
    a file or folder of files with a header line; only the flat tables can
    be CSV).
    """
    if fmt not in RAW_FORMATS:
        raise ValueError(f"unknown raw format {fmt!r}")
    reader = spark.read.schema(RAW_SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(raw_path(source_dir, name, fmt))
    return reader.parquet(raw_path(source_dir, name, fmt))


def read_raw_tables(spark: SparkSession, source_dir: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: read_raw(spark, source_dir, n, fmt) for n in (names or RAW_SCHEMAS)}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored layer table."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (schema included) with ``df``.

    With ``partition_by`` only the partitions present in ``df`` are replaced,
    so a retried write of one version or batch rewrites exactly that part.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def replaced(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    write_table(df, path)
    return read_table(df.sparkSession, path)


def run_together(jobs: list[Callable[[], None]], concurrency: int = 4) -> None:
    """Run independent jobs side by side, as small ones leave most executors idle.

    Any failure is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(jobs)))) as pool:
        futures = [pool.submit(job) for job in jobs]
    for f in futures:
        f.result()


def write_tables(writes: list[tuple[DataFrame, str]], partition_by: list[str] | None = None,
                 concurrency: int = 4) -> None:
    """Replace several independent tables, submitting their jobs concurrently."""
    run_together([partial(write_table, df, path, partition_by) for df, path in writes], concurrency)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; when the session names none (a local run), a
    folder under the SQL warehouse is set and used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on any file system that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def absolute(path: str) -> str:
    """The same name for a folder from anywhere; an address with a scheme has one already."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for the layered tables built from one source folder."""
    key = hashlib.sha1(absolute(source_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/altcredit/{key}"
