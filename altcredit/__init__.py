"""altcredit: alternative credit scoring on Spark.

Borrowers without a credit history are rated on a 0-900 scale from their
payments, bills, property records, device activity and financial-literacy
progress.  Every step is a DataFrame -> DataFrame function:

* ``altcredit.sources``    declared schemas, raw and layered table I/O
* ``altcredit.functions``  column expressions shared by the jobs (rounding,
  time parsing, bands, language and intent rules)
* ``altcredit.operators``  cleaning, quality checks, features, models,
  scoring, reports, change handling, retrieval, quizzes and messages
* ``altcredit.plans``      whole jobs over a folder of raw tables
* ``altcredit.streaming``  Structured Streaming versions of the rescoring and
  message-routing jobs
"""

__version__ = "0.1.0"
