"""Lesson library, retrieval and quiz jobs over a folder of raw tables.

The lesson library (``lesson_modules``) is a small dimension; the message
and answer tables grow with the borrowers.  Retrieval scores every message
vector against the lesson vectors (see :mod:`altcredit.operators.retrieval`
for how the corpus is shipped or split by its checked size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit import config
from altcredit.operators import lessons, retrieval
from altcredit.operators.messages import distinct_messages
from altcredit.functions.text import classify_intent
from altcredit.operators.summaries import engagement_metrics
from altcredit.plans.inputs import clean, raw
from altcredit.sources.tables import replaced, workspace


def flatten_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return lessons.flatten_corpus(raw(spark, source_dir, "lesson_modules"))


def flatten_quiz_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    return lessons.flatten_quiz_bank(raw(spark, source_dir, "lesson_modules"))


def embed_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexical tf-idf unit vector per lesson passage."""
    return retrieval.embed_text(flatten_corpus(spark, source_dir), "chunk_id", "text")


def _lesson_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw(spark, source_dir, "lesson_vectors").select(
        "chunk_id", F.col("embedding").cast("array<double>").alias("embedding")
    )


def build_lesson_index(spark: SparkSession, source_dir: str) -> DataFrame:
    cells, _ = retrieval.build_index(_lesson_vectors(spark, source_dir))
    return cells


def message_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct messages that carry a vector, as ``query_id, embedding``."""
    msgs = distinct_messages(raw(spark, source_dir, "user_messages").select("message_id", "embedding"))
    return msgs.filter(F.col("embedding").isNotNull()).select(
        F.col("message_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def _hits(df: DataFrame) -> DataFrame:
    return df.select(F.col("query_id").alias("message_id"), "rank", "chunk_id", "similarity")


def retrieve_lessons(spark: SparkSession, source_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Exact top-k lesson passages per message by cosine similarity."""
    return _hits(retrieval.retrieve(message_queries(spark, source_dir), _lesson_vectors(spark, source_dir), k))


def retrieve_lessons_probed(spark: SparkSession, source_dir: str, k: int = config.TOP_K,
                            nprobe: int = config.INDEX_PROBES) -> DataFrame:
    """Top-k searching only the ``nprobe`` index cells nearest each message."""
    vectors = _lesson_vectors(spark, source_dir)
    cells, centroids = retrieval.build_index(vectors)
    hits = retrieval.retrieve(message_queries(spark, source_dir), vectors, k, cells=cells, centroids=centroids,
                              nprobe=nprobe)
    return _hits(hits)


def build_prompts(spark: SparkSession, source_dir: str, reading_level: str = "medium") -> DataFrame:
    msgs = distinct_messages(raw(spark, source_dir, "user_messages").select("message_id", "text"))
    questions = msgs.select("message_id", F.trim(F.col("text")).alias("question"))
    return retrieval.build_prompts(questions, retrieve_lessons(spark, source_dir),
                                   flatten_corpus(spark, source_dir), reading_level)


def extractive_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = distinct_messages(raw(spark, source_dir, "user_messages").select("message_id"))
    answers = retrieval.extractive_answer(ids, retrieve_lessons(spark, source_dir), flatten_corpus(spark, source_dir))
    return answers.select("message_id", "answer", "tip")


def answer_user_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy questions end to end: intent, retrieval and the extractive answer."""
    msgs = distinct_messages(raw(spark, source_dir, "user_messages"))
    intents = msgs.select(
        "message_id", classify_intent(F.coalesce(F.col("english_text"), F.col("text"))).alias("intent"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).filter(F.col("intent").startswith("literacy_"))
    queries = intents.filter(F.col("embedding").isNotNull()).select(
        F.col("message_id").alias("query_id"), "embedding"
    )
    hits = _hits(retrieval.retrieve(queries, _lesson_vectors(spark, source_dir)))
    answers = retrieval.extractive_answer(intents.select("message_id"), hits, flatten_corpus(spark, source_dir))
    return intents.select("message_id", "intent").join(answers, "message_id").select(
        "message_id", "intent", "top_chunk_id", "answer", "tip"
    )


def grade_quizzes(spark: SparkSession, source_dir: str, engagement_path: str | None = None) -> DataFrame:
    """Grade quiz attempts and append them to the graded-engagement table.

    Rows are appended only for engagement ids not yet in the table, so a
    rerun or a retried write adds nothing twice.  The table defaults to the
    workspace of ``source_dir``.
    """
    graded = lessons.grade_quizzes(raw(spark, source_dir, "quiz_answers"), raw(spark, source_dir, "lesson_modules"))
    path = engagement_path or f"{workspace(spark, source_dir)}/graded_engagement"
    append_graded_rows(spark, graded, path)
    return graded


def append_graded_rows(spark: SparkSession, graded: DataFrame, path: str) -> None:
    rows = lessons.graded_engagement_rows(graded)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        seen = spark.read.parquet(path).select("engagement_id")
        rows = rows.join(seen, "engagement_id", "left_anti")
    rows.write.mode("append").parquet(path)


def quiz_engagement_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement metrics over lesson events and quiz attempts together; replaces the merged table."""
    graded = lessons.grade_quizzes(raw(spark, source_dir, "quiz_answers"), raw(spark, source_dir, "lesson_modules"))
    merged = lessons.with_quiz_attempts(clean(spark, source_dir, "literacy_engagement"), graded)
    return engagement_metrics(replaced(merged, f"{workspace(spark, source_dir)}/merged_engagement"))


def module_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    modules = raw(spark, source_dir, "lesson_modules")
    graded = lessons.grade_quizzes(raw(spark, source_dir, "quiz_answers"), modules)
    return lessons.module_progress(graded, modules)




# Reference SQL (DuckDB dialect, raw tables as views by name) for the jobs
# above whose result SQL states exactly.

# One row per lesson passage.
LESSON_PASSAGES_SQL = """
SELECT printf('%s_chunk_%02d', module_id, i - 1) AS chunk_id, module_id AS doc_id, title, topic,
       CAST(difficulty AS INTEGER) AS difficulty, chunks[i] AS text, CAST(i - 1 AS INTEGER) AS chunk_index
FROM (SELECT *, generate_subscripts(chunks, 1) AS i FROM lesson_modules)
"""

# One row per quiz question.
QUIZ_BANK_SQL = """
SELECT printf('%s_quiz_%02d', module_id, i - 1) AS quiz_id, module_id, quiz[i].question AS question,
       CAST(to_json(quiz[i].options) AS VARCHAR) AS options, CAST(quiz[i].answer AS INTEGER) AS correct_answer_index
FROM (SELECT *, generate_subscripts(quiz, 1) AS i FROM lesson_modules)
"""

# Graded quiz attempts.
GRADED_ATTEMPTS_SQL = """
WITH bank AS (
  SELECT printf('%s_quiz_%02d', module_id, i - 1) AS quiz_id, module_id, quiz[i].answer AS correct_answer_index
  FROM (SELECT *, generate_subscripts(quiz, 1) AS i FROM lesson_modules)
), questions AS (
  SELECT module_id, count(*) AS questions FROM bank GROUP BY module_id
), answers AS (
  SELECT DISTINCT user_id, quiz_id, attempt, answer_index, answered_at FROM quiz_answers
), graded AS (
  SELECT a.user_id, b.module_id, a.attempt,
         count(*) FILTER (WHERE a.answer_index = b.correct_answer_index) AS correct,
         max(a.answered_at) AS answered_at
  FROM answers a JOIN bank b USING (quiz_id)
  GROUP BY a.user_id, b.module_id, a.attempt
)
SELECT g.user_id, g.module_id, CAST(g.attempt AS INTEGER) AS attempt, CAST(q.questions AS INTEGER) AS questions,
       CAST(g.correct AS INTEGER) AS correct,
       CAST(floor(100 * g.correct / q.questions) AS INTEGER) AS quiz_score,
       floor(100 * g.correct / q.questions) >= 60 AS passed,
       m.topic AS topic_category, CAST(m.difficulty AS INTEGER) AS difficulty_level,
       floor(100 * g.correct / q.questions) >= 60 AS completion_flag, g.answered_at
FROM graded g JOIN questions q USING (module_id) JOIN lesson_modules m USING (module_id)
"""

# Learning progress per user with any graded attempt.
MODULE_PROGRESS_SQL = """
WITH graded AS (""" + GRADED_ATTEMPTS_SQL + """),
users AS (SELECT DISTINCT user_id FROM graded),
passed AS (SELECT DISTINCT user_id, module_id FROM graded WHERE passed),
total AS (SELECT count(*) AS n FROM lesson_modules)
SELECT u.user_id,
       CAST((SELECT count(*) FROM passed p WHERE p.user_id = u.user_id) AS BIGINT) AS modules_passed,
       CAST((SELECT n FROM total) AS BIGINT) AS total_modules,
       (SELECT count(*) FROM passed p WHERE p.user_id = u.user_id) / (SELECT n FROM total) AS progress,
       coalesce((SELECT list_sort(list(m.module_id)) FROM lesson_modules m
                 WHERE m.module_id NOT IN (SELECT p.module_id FROM passed p WHERE p.user_id = u.user_id)),
                CAST([] AS VARCHAR[])) AS open_modules
FROM users u
"""

# Exact top three passages per message vector by cosine similarity.
TOP_PASSAGES_SQL = """
WITH q AS (
  SELECT DISTINCT message_id, CAST(embedding AS DOUBLE[]) AS e FROM user_messages WHERE embedding IS NOT NULL
), s AS (
  SELECT q.message_id, v.chunk_id, list_cosine_similarity(q.e, CAST(v.embedding AS DOUBLE[])) AS similarity
  FROM q CROSS JOIN lesson_vectors v
)
SELECT message_id, CAST(rank AS INTEGER) AS rank, chunk_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY similarity DESC, chunk_id) AS rank FROM s)
WHERE rank <= 3
"""

# Extractive answer per distinct message.
EXTRACTIVE_ANSWER_SQL = """
WITH hits AS (""" + TOP_PASSAGES_SQL + """),
passages AS (""" + LESSON_PASSAGES_SQL + """),
per AS (
  SELECT h.message_id, arg_min(p.text, h.rank) AS best, arg_max(p.text, h.rank) AS last
  FROM hits h JOIN passages p USING (chunk_id) GROUP BY h.message_id
)
SELECT m.message_id,
       coalesce(per.best, 'Sorry, no lesson matches this question yet.') AS answer,
       CASE WHEN len(string_split(per.last, '.')) >= 2 THEN trim(string_split(per.last, '.')[-2]) END AS tip
FROM (SELECT DISTINCT message_id FROM user_messages) m LEFT JOIN per USING (message_id)
"""
