"""The rescoring stream on made-up scores and lesson rows."""

from datetime import datetime

from altcredit.operators import changes, reports
from altcredit.sources.schemas import RAW_SCHEMAS
from altcredit.streaming import rescoring

SCORES = """user_id string, score int, score_band string, confidence string, payment_discipline_score int, financial_stability_score int,
    asset_verification_score int, digital_trust_score int, financial_awareness_score int, segment string"""


def _lesson(i, user, quiz, module="LIT_001"):
    at = datetime(2025, 9, 1 + i % 28)
    return (f"E{i}", user, module, "credit", quiz, True, 7200, 1, 1, "2025-09-01 10:00:00", "en", at)


def test_batches_without_usable_rows_and_repeats_across_batches(spark, tmp_path):
    run, landing = str(tmp_path / "run"), str(tmp_path / "landing")
    scores = spark.createDataFrame(
        [(u, 400, "Needs Improvement", "High", 145, 120, 30, 65, 70, "gig_worker") for u in ("a", "b", "c")], SCORES)
    rescoring.write_starting_scores(scores, run)
    batches = [
        [(None, "a", "LIT_001", "credit", 90, True, 1, 1, 1, None, "en", None), _lesson(1, "a", 101)],  # nothing usable
        [_lesson(2, "a", 20)],
        [_lesson(2, "a", 20), _lesson(3, "b", 100), _lesson(4, "nobody", 50)],  # the first was delivered before
        [_lesson(5, "a", 100, "LIT_002"), _lesson(6, "a", 100, "LIT_003")],
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS["literacy_engagement"]).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RAW_SCHEMAS["literacy_engagement"]).parquet(landing)
        rescoring.start_rescoring(stream, run).awaitTermination()
        seen.append({r.user_id: r.current_awareness_score for r in rescoring.current_recommendations(spark, run).collect()})
    # 150 x (quiz / 400 + credit quiz / 400 + modules / 30 + hours x 0.015 + index x 0.15), rounded half up
    assert seen == [{}, {"a": 27}, {"a": 27}, {}]
    final = {r.user_id: (r.score_method, r.financial_awareness_score) for r in rescoring.final_scores(spark, run).collect()}
    assert final == {"a": ("rescore", 99), "b": ("rescore", 107), "c": ("weighted", 70)}
    portfolio = rescoring.portfolio(spark, run).collect()
    assert portfolio == reports.portfolio_analytics(rescoring.current_scores(spark, run)).collect()
    assert rescoring.final_scores(spark, run).columns == changes.SCORE_COLUMNS
