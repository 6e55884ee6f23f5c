"""Score arithmetic: component points, segment-weighted score, blend, bands.

The weighted score is ``900 * sum(component / maximum * weight)``.  With
weights in hundredths that is ``(36 p Wp + 36 s Ws + 60 a Wa + 90 d Wd +
60 w Ww) / 1000`` for payment, stability, asset, digital and awareness
points, so the score is computed in exact integer arithmetic and rounds
half up without floating-point ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit import config
from altcredit.functions.columns import confidence_level, score_band

POINT_COLUMNS = [f"{c}_score" for c in config.COMPONENTS]
# Per-point multipliers of 900 / maximum, times 10 (so that weights in
# hundredths give thousandths of a score point).
_PER_POINT = {c: 9000 // config.COMPONENT_MAX[c] for c in config.COMPONENTS}
for _c in config.COMPONENTS:
    assert _PER_POINT[_c] * config.COMPONENT_MAX[_c] == 9000


def _weights_for(segment: Column, index: int) -> Column:
    expr = None
    for seg, weights in config.SEGMENT_WEIGHTS.items():
        expr = F.when(segment == seg, weights[index]) if expr is None else expr.when(segment == seg, weights[index])
    return expr.otherwise(config.SEGMENT_WEIGHTS[config.DEFAULT_SEGMENT][index])


def weighted_thousandths(points: dict[str, Column], weights: dict[str, Column]) -> Column:
    """Weighted score times 1000, as an exact integer."""
    total = None
    for c in config.COMPONENTS:
        term = points[c].cast("long") * F.lit(_PER_POINT[c]) * weights[c].cast("long")
        total = term if total is None else total + term
    return total


def half_up_div(value: Column, divisor: int) -> Column:
    """Integer ``value / divisor`` rounded half up (away from zero on ties)."""
    a = F.abs(value) * 2 + divisor
    b = 2 * divisor
    q = ((a - a % b) / b).cast("long")
    return F.when(value < 0, -q).otherwise(q)


def clamp_score(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(0)), F.lit(config.SCORE_MAX)).cast("int")


def segment_weighted(points: dict[str, Column], segment: Column) -> tuple[Column, Column]:
    """(weighted_score double, score int) for the user's segment weights."""
    weights = {c: _weights_for(segment, i) for i, c in enumerate(config.COMPONENTS)}
    milli = weighted_thousandths(points, weights)
    return (milli.cast("double") / 1000.0, clamp_score(half_up_div(milli, 1000)))


def global_weighted_score(points: dict[str, Column]) -> Column:
    """Rescoring score: global weights, exact integer arithmetic, clamped."""
    weights = {c: F.lit(w) for c, w in zip(config.COMPONENTS, config.RESCORE_WEIGHTS)}
    return clamp_score(half_up_div(weighted_thousandths(points, weights), 1000))


def standin_points(features: DataFrame) -> dict[str, Column]:
    """Component points from single features, for scoring without fitted models.

    payment = 250 x timeliness, stability = 250 x income stability,
    asset = 150 x ownership score, digital = 100 x device consistency,
    awareness = 150 x literacy score (clamped to 0-100) / 100; each rounded
    half up in exact decimal arithmetic (inputs are stored at 2-4 places).
    """
    dec = "decimal(20,6)"

    def pts(col: Column, factor: str) -> Column:
        return F.round(col.cast(dec) * F.lit(factor).cast(dec), 0).cast("int")

    literacy = F.least(F.greatest(F.col("overall_literacy_score"), F.lit(0.0)), F.lit(100.0))
    return {
        "payment_discipline": pts(F.col("bill_payment_timeliness_score"), "250"),
        "financial_stability": pts(F.col("income_stability_cv"), "250"),
        "asset_verification": pts(F.col("ownership_score"), "150"),
        "digital_trust": pts(F.col("device_consistency_score"), "100"),
        "financial_awareness": pts(literacy, "1.5"),
    }


def weighted_scores(features: DataFrame, points: dict[str, Column] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Segment-weighted 0-900 score, band and confidence for every feature row.

    ``points`` maps each component to a column of its points; by default the
    single-feature stand-ins of :func:`standin_points` are used.  Unknown or
    NULL segments use the default segment's weights.  ``also`` names further
    columns to pass on.
    """
    points = points or standin_points(features)
    staged = features.select(
        "user_id", "segment", "data_completeness", "default_flag", *also,
        *[points[c].alias(f"{c}_score") for c in config.COMPONENTS],
    )
    cols = {c: F.col(f"{c}_score") for c in config.COMPONENTS}
    weighted, score = segment_weighted(cols, F.col("segment"))
    return staged.select(
        "user_id", "segment", *POINT_COLUMNS,
        weighted.alias("weighted_score"),
        score.alias("score"),
        score_band(score).alias("score_band"),
        confidence_level(F.col("data_completeness")).alias("confidence"),
        "data_completeness", "default_flag", *also,
    )


def blend(weighted_score: Column, p_no_default: Column) -> tuple[Column, Column]:
    """(refined_score, score): refined = r0(900 p); score = r0(0.6 w + 0.4 refined)."""
    refined = clamp_score(F.round(F.lit(float(config.SCORE_MAX)) * p_no_default, 0))
    # weighted_score is an exact multiple of 0.001, so work in thousandths.
    w_milli = F.round(weighted_score * 1000, 0).cast("long")
    mix = w_milli * 6 + refined.cast("long") * 4000
    score = clamp_score(half_up_div(mix, 10000))
    return refined, score
