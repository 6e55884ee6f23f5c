"""Column helpers: key cleaning, exact rounding, stability, time parsing, bands.

Rounding: the scoring rules round half up.  Ratios of counts and means of
stored decimals are rounded in exact decimal arithmetic so that the result
never depends on the order in which a distributed sum was added up.  Values
that go through a square root or logarithm are doubles and use Spark's
``round``, which rounds the shortest decimal form of the double half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from altcredit import config


def clean_key(col: str | Column) -> Column:
    """Trimmed key text; blank becomes NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c == "", None).otherwise(c)


def clean_label(col: str | Column) -> Column:
    """Trimmed, lower-cased category text."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def round_half_up(col: Column, digits: int) -> Column:
    """Round a double half up on its shortest decimal form; -0.0 becomes 0.0."""
    return F.round(col, digits) + F.lit(0.0)


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` places, exactly, as a double.

    Both operands must be whole numbers (counts, integer sums).  NULL when the
    denominator is zero or NULL.
    """
    scale = 10**digits
    n = num.cast("decimal(28,0)")
    d = den.cast("decimal(28,0)")
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.when(d != 0, F.abs(d) * 2)
    # Exact integer floor division: (a - a mod b) is a multiple of b.
    q = ((a - a % b) / b).cast("long")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, None).otherwise(
        (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double") + F.lit(0.0)
    )


def mean_half_up(col: Column, digits: int, scale: int = 10) -> Column:
    """Aggregate: mean of ``col`` rounded half up to ``digits`` places.

    Values are taken at their shortest decimal form and averaged as decimals,
    so the result is exact and independent of partitioning.
    """
    dec = col.cast(f"decimal({18 + scale},{scale})")
    return F.round(F.avg(dec), digits).cast("double")


def stability(col: Column) -> Column:
    """Aggregate: 1 - least(sample std / greatest(mean, 1), 1).

    A single observation (NULL std) gives 0, since ``least`` skips NULL; no
    observation at all gives NULL.
    """
    ratio = F.stddev_samp(col) / F.greatest(F.avg(col), F.lit(1.0))
    return F.when(F.count(col) == 0, None).otherwise(F.lit(1.0) - F.least(ratio, F.lit(1.0)))


_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)Z?$"
_DMY = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def parse_local_time(col: str | Column) -> dict[str, Column]:
    """Parse source-system time text as UTC.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, an optional
    ``T`` for the space and an optional trailing ``Z``, or ``dd/MM/yyyy HH:mm``.
    Anything else gives NULL.  Returns ``ts`` (timestamp), ``date``, ``hour``
    and ``month``; the calendar parts come from the text itself, so they do
    not depend on the session time zone.
    """
    s = F.col(col) if isinstance(col, str) else col
    iso = s.rlike(_ISO)
    dmy = s.rlike(_DMY)

    # Both patterns are anchored with fixed-width fields, so once a text
    # matches, every field sits at a known position (1-based).
    def field(iso_pos: int, iso_len: int, dmy_pos: int, dmy_len: int) -> Column:
        return F.when(iso, F.substring(s, iso_pos, iso_len)).when(dmy, F.substring(s, dmy_pos, dmy_len))

    year = field(1, 4, 7, 4).cast("int")
    month = field(6, 2, 4, 2).cast("int")
    day = field(9, 2, 1, 2).cast("int")
    hour = field(12, 2, 12, 2).cast("int")
    minute = field(15, 2, 15, 2).cast("int")
    iso_sec = F.substring(s, F.lit(18), F.length(s) - F.lit(17) - s.endswith("Z").cast("int"))
    sec = F.when(iso, iso_sec).when(dmy, F.lit("0")).cast("decimal(16,6)")
    ts = F.try_make_timestamp(year, month, day, hour, minute, sec, F.lit("UTC"))
    ok = ts.isNotNull()
    date = F.when(ok, F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    return {
        "ts": ts,
        "date": date,
        "hour": F.when(ok, hour),
        "month": F.when(ok, month),
        "year": F.when(ok, year),
    }


_YMD = r"^\d{4}-\d{2}-\d{2}$"
_DMY_DASH = r"^\d{2}-\d{2}-\d{4}$"


def parse_day(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``dd-MM-yyyy`` text to a date; other text gives NULL."""
    s = F.col(col) if isinstance(col, str) else col
    return (
        F.when(s.rlike(_YMD), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DMY_DASH), F.try_to_date(s, "dd-MM-yyyy"))
    )


def score_band(score: Column) -> Column:
    """Score band name; a NULL score falls into the lowest band."""
    expr = None
    for lower, name in config.SCORE_BANDS:
        expr = F.when(score >= lower, name) if expr is None else expr.when(score >= lower, name)
    return expr.otherwise(config.LOWEST_BAND)


def confidence_level(completeness: Column) -> Column:
    """Confidence level from data completeness."""
    expr = None
    for lower, name in config.CONFIDENCE_LEVELS:
        expr = F.when(completeness >= lower, name) if expr is None else expr.when(completeness >= lower, name)
    return expr.otherwise(config.LOWEST_CONFIDENCE)
