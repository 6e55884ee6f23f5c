"""Quiz grading and progress on hand-made answers."""

from datetime import date, datetime

from altcredit.operators import lessons
from altcredit.operators.lessons import with_quiz_attempts
from altcredit.operators.summaries import engagement_metrics

MODULE_SCHEMA = (
    "module_id string, title string, topic string, difficulty int, score_component string, chunks array<string>, "
    "quiz array<struct<question:string, options:array<string>, answer:int>>"
)


def _question(answer):
    return ("q?", ["a", "b", "c"], answer)


def _modules(spark):
    # A made-up two-module library for this test.
    q = _question
    return spark.createDataFrame(
        [
            ("M1", "One", "credit", 1, "financial_awareness", ["First. Second.", "  spaced  "], [q(0), q(1), q(2)]),
            ("M2", "Two", "savings", 2, "financial_awareness", [], [q(1)]),
        ],
        MODULE_SCHEMA,
    )


def test_flatten(spark):
    m = _modules(spark)
    corpus = {r.chunk_id: r for r in lessons.flatten_corpus(m).collect()}
    assert set(corpus) == {"M1_chunk_00", "M1_chunk_01"}
    assert corpus["M1_chunk_01"].text == "  spaced  "
    bank = {r.quiz_id: r for r in lessons.flatten_quiz_bank(m).collect()}
    assert bank["M1_quiz_02"].options == '["a","b","c"]'
    assert bank["M2_quiz_00"].correct_answer_index == 1


def test_grade_quizzes_and_progress(spark):
    t = datetime(2025, 1, 1)
    # Made-up quiz answers, with a repeated row, a NULL answer and an unknown question.
    answers = spark.createDataFrame(
        [
            ("U1", "M1_quiz_00", 1, 0, t), ("U1", "M1_quiz_00", 1, 0, t),  # repeated row counts once
            ("U1", "M1_quiz_01", 1, 1, t), ("U1", "M1_quiz_02", 1, None, t),
            ("U2", "M1_quiz_00", 1, 7, t), ("U2", "M2_quiz_00", 1, 1, t),
            ("U3", "XX_quiz_00", 1, 0, t),  # unknown question is ignored
        ],
        "user_id string, quiz_id string, attempt int, answer_index int, answered_at timestamp",
    )
    graded = lessons.grade_quizzes(answers, _modules(spark))
    got = {(r.user_id, r.module_id): (r.correct, r.questions, r.quiz_score, r.passed) for r in graded.collect()}
    assert got == {("U1", "M1"): (2, 3, 66, True), ("U2", "M1"): (0, 3, 0, False), ("U2", "M2"): (1, 1, 100, True)}
    prog = {r.user_id: r for r in lessons.module_progress(graded, _modules(spark)).collect()}
    assert prog["U1"].modules_passed == 1 and prog["U1"].open_modules == ["M2"]
    assert prog["U2"].progress == 0.5 and prog["U2"].open_modules == ["M1"]


def test_quiz_attempts_count_as_engagement(spark):
    event = spark.createDataFrame(
        [("u", "LIT_001", "savings", 80, True, 1200, "excellent", date(2025, 8, 1))],
        "user_id string, module_id string, topic_category string, quiz_score int, completion_flag boolean, "
        "time_spent_seconds int, score_category string, session_date date")
    failed = spark.createDataFrame(
        [(" u", "LIT_002", "credit", 50, False, datetime(2025, 8, 2, 23, 59)), (None, "LIT_002", "credit", 50, False, None)],
        "user_id string, module_id string, topic_category string, quiz_score int, completion_flag boolean, answered_at timestamp")
    row = engagement_metrics(with_quiz_attempts(event, failed)).collect()
    assert [tuple(r) for r in row] == [("u", 2, 2, 1, 65.0, 50.0, 0.5, date(2025, 8, 2), 0.7)]
