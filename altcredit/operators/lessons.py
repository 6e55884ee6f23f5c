"""Lesson library, quiz grading and learning progress.

The lesson library is a small, fixed dimension (a few dozen modules); the
answer tables grow with the users.  Grading joins answers to the answer key
(broadcast only after its size is checked) and aggregates per attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altcredit import config
from altcredit.functions.columns import clean_key, clean_label
from altcredit.operators.cleaning import score_category


def flatten_corpus(modules: DataFrame) -> DataFrame:
    """One row per lesson passage, with a stable id ``{module}_chunk_{i:02d}`` (0-based)."""
    return modules.select(
        "module_id", "title", "topic", "difficulty", F.posexplode("chunks").alias("chunk_index", "text")
    ).select(
        F.format_string("%s_chunk_%02d", F.col("module_id"), F.col("chunk_index")).alias("chunk_id"),
        F.col("module_id").alias("doc_id"),
        "title",
        "topic",
        F.col("difficulty").cast("int"),
        "text",
        F.col("chunk_index").cast("int"),
    )


def flatten_quiz_bank(modules: DataFrame) -> DataFrame:
    """One row per quiz question; options as compact JSON text."""
    return modules.select("module_id", F.posexplode("quiz").alias("i", "q")).select(
        F.format_string("%s_quiz_%02d", F.col("module_id"), F.col("i")).alias("quiz_id"),
        "module_id",
        F.col("q.question").alias("question"),
        F.to_json(F.col("q.options")).alias("options"),
        F.col("q.answer").cast("int").alias("correct_answer_index"),
    )


def grade_quizzes(answers: DataFrame, modules: DataFrame) -> DataFrame:
    """Grade every quiz attempt against the answer key.

    Double submits (exact copies) count once; answers to questions not in
    the library are ignored.  ``quiz_score`` is the truncated percentage of
    the module's questions answered correctly (NULL, out-of-range and
    unanswered questions are wrong), so 2 of 3 is 66; a pass is 60 or more.
    """
    bank = flatten_quiz_bank(modules)
    per_module = bank.groupBy("module_id").agg(F.count(F.lit(1)).alias("questions"))
    key = (
        bank.select("quiz_id", "module_id", "correct_answer_index")
        .join(per_module, "module_id")
        .join(modules.select("module_id", F.col("topic").alias("topic_category"),
                             F.col("difficulty").cast("int").alias("difficulty_level")), "module_id")
    )
    once = answers.dropDuplicates(["user_id", "quiz_id", "attempt"])
    graded = once.join(key, "quiz_id").groupBy("user_id", "module_id", "attempt").agg(
        F.first("questions").alias("questions"),
        F.count_if(F.col("answer_index") == F.col("correct_answer_index")).alias("correct"),
        F.first("topic_category").alias("topic_category"),
        F.first("difficulty_level").alias("difficulty_level"),
        F.max("answered_at").alias("answered_at"),
    )
    hundred = F.col("correct").cast("long") * 100
    q = F.col("questions").cast("long")
    score = ((hundred - hundred % q) / q).cast("int")
    passed = score >= config.QUIZ_PASS_MARK
    return graded.select(
        "user_id", "module_id", F.col("attempt").cast("int"), F.col("questions").cast("int"),
        F.col("correct").cast("int"), score.alias("quiz_score"), passed.alias("passed"),
        "topic_category", "difficulty_level", passed.alias("completion_flag"), "answered_at",
    )


def graded_engagement_rows(graded: DataFrame) -> DataFrame:
    """Graded attempts in the shape of clean lesson-engagement rows.

    The engagement id is derived from (user, module, attempt), so appending
    the same attempt twice is detectable and skipped by the writer.
    """
    return graded.select(
        F.concat_ws("_", F.lit("QUIZ"), "user_id", "module_id", F.col("attempt").cast("string")).alias(
            "engagement_id"
        ),
        "user_id", "module_id", "topic_category", "quiz_score", "completion_flag",
        F.lit(None).cast("int").alias("time_spent_seconds"),
        F.col("attempt").alias("attempts"), "difficulty_level",
        F.col("answered_at").alias("session_ts"),
        F.to_date(F.col("answered_at")).alias("session_date"),
        F.lit(None).cast("string").alias("language_used"),
        F.col("answered_at").alias("received_at"),
    )


#: Time that a quiz attempt counts for, as answers carry none.
QUIZ_SECONDS = 600


def with_quiz_attempts(literacy: DataFrame, graded: DataFrame) -> DataFrame:
    """Clean lesson events and graded quiz attempts as one engagement table.

    Every attempt is a row of its own, failed ones too.  Columns that a quiz
    doesn't fill are null; attempts without user are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("answered_at") / 86400).cast("int"))  # in UTC
    attempts = graded.select(
        clean_key("user_id").alias("user_id"), "module_id", clean_label("topic_category").alias("topic_category"),
        "quiz_score", "completion_flag", F.lit(QUIZ_SECONDS).alias("time_spent_seconds"), day.alias("session_date"),
        score_category(F.col("quiz_score")).alias("score_category"))
    return literacy.unionByName(attempts.filter("user_id IS NOT NULL"), allowMissingColumns=True)


def module_progress(graded: DataFrame, modules: DataFrame) -> DataFrame:
    """Per user: modules passed, share of the library passed, modules still open.

    The per-user set of passed modules is bounded by the library size.  The
    library's ids join every user as the one row of an aggregate.
    """
    library = modules.agg(F.array_sort(F.collect_list("module_id")).alias("_library"))
    per_user = graded.groupBy("user_id").agg(
        F.collect_set(F.when(F.col("passed"), F.col("module_id"))).alias("_passed")
    )
    total = F.size("_library").cast("long")
    return per_user.join(library).select(
        "user_id",
        F.size("_passed").cast("long").alias("modules_passed"),
        total.alias("total_modules"),
        F.try_divide(F.size("_passed").cast("double"), total.cast("double")).alias("progress"),
        F.array_sort(F.array_except("_library", "_passed")).alias("open_modules"),
    )
