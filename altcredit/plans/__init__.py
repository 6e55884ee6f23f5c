"""Jobs over a folder of raw tables.

Each public function takes ``(spark, source_dir)`` and returns a DataFrame;
the whole-layer jobs also write their tables under the workspace of that
source folder (see :func:`altcredit.sources.workspace`).
"""
