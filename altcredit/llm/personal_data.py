"""Personal data: known formats, and identifiers found through their wording.

Addresses, IP numbers, card and phone numbers are found by format.  These
seeds then teach the words that introduce personal data: the two words before
a seed are a pattern, and so is the last of them alone, for labels such as
"Phone:" that follow changing words or start a text.  Patterns and the values
they introduce form a graph.  Scores pass along it for a few rounds: a pattern
is as good as the values it introduces, a value as good as the patterns that
introduce it.  Patterns of one and of two words are scored apart, so that no
mention counts twice.  A single word must also introduce a value nearly every
time it is written: "Phone:" does, "the" does not.
Patterns that score high mark further values that no format covers, such as a
phone number without its country code.

Patterns only mark values written like their kind: digits with separators, or
two parts around an "at" sign.  Each text is read once for its mentions and
once to count such single words; the graph holds mentions, not texts.

Defined cases: a null or empty text has no spans.  Rows are told apart by a
number of their own, so repeated ids don't mix.  An empty table gives an empty
result.  Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_documents, stored

# A run of characters is tried from its start (or from the end of the last match) only, and groups
# don't give back what they took, so a pattern takes linear time and constant stack on any text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

#: What a text must hold for a search to be worth while: most texts hold no digit and no "at" sign.
CUES = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "number": "[0-9]", "address": r"@|[\[(]at[\])]"}

#: Values that only their wording can make personal data, by the way they are written.
NUMBER = r"(?=[(0-9])(?:(?<![\w.+@(-])|\G)\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![\w@])"
AROUND_AT = r"(?:(?<![^\s@])|\G)[^\s@]++(?:@|\x20[\[(]at[\])]\x20)[^\s@]++"
FORMS = {"number": NUMBER, "address": AROUND_AT}
FORM_OF_KIND = {"email": "address", "ip": "number", "card": "number", "phone": "number"}

ROUNDS = 3
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8

SPAN = "struct<kind:string,start:int,end:int,value:string,wording:string>"


def _is_valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, matches: Column, gaps: Column) -> Column:
    """Spans of all matches, given the texts between them; ``wording`` is the two words before each, or the only one."""

    def add(state: Column, i: Column) -> Column:
        gap, value = F.get(gaps, i), F.get(matches, i)
        start = state["at"] + F.char_length(gap)
        end = start + F.char_length(value)
        wording = F.lower(F.substring_index(F.trim(F.regexp_replace(gap, r"\s+", " ")), " ", -2))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"),
                        wording.alias("wording"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, add, lambda state: state["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def find_mentions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``known`` (spans by format) and ``possible`` (values their wording may mark)."""
    patterns = KINDS | FORMS
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumns({
        f"m_{k}": F.when(F.col("text").rlike(CUES[k]), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(F.array())
        for k, p in patterns.items()
    })
    rows = rows.withColumns({f"g_{k}": F.when(F.size(f"m_{k}") > 0, F.split("text", p, -1)) for k, p in patterns.items()})
    spans = {k: _spans(k, F.col(f"m_{k}"), F.col(f"g_{k}")) for k in patterns}
    known = F.concat(*(F.filter(spans[k], partial(_is_valid, k)) for k in KINDS))
    rows = rows.select("row", "doc_id", known.alias("known"), F.concat(*(spans[k] for k in FORMS)).alias("possible"))
    free = F.filter("possible", lambda p: ~F.exists("known", lambda k: (k["start"] < p["end"]) & (p["start"] < k["end"])))
    return rows.withColumn("possible", free)


def _patterns(wording: Column) -> Column:
    """The wording itself and its last word."""
    return F.filter(F.array_distinct(F.array(wording, F.regexp_extract(wording, r"\S+$", 0))), lambda w: w != "")


def _edges(mentions: DataFrame) -> DataFrame:
    """Patterns (``kind``, ``wording``) and the values they introduce, once each; ``pair`` tells patterns of two words."""
    seeds = mentions.select(F.explode("known").alias("s")).select(
        F.col("s.kind").alias("kind"), F.col("s.wording").alias("wording"), F.col("s.value").alias("value"), F.lit(1.0).alias("seed"))
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(f).alias("form")) for k, f in FORM_OF_KIND.items())))
    others = (
        mentions.select(F.explode("possible").alias("p")).select("p", kinds.alias("k")).filter("p.kind = k.form")
        .select("k.kind", "p.wording", "p.value", F.lit(0.0).alias("seed"))
    )
    worded = seeds.unionByName(others).withColumn("wording", F.explode(_patterns(F.col("wording"))))
    edges = worded.groupBy("kind", "wording", "value").agg(F.max("seed").alias("seed"))
    return edges.withColumn("pair", F.col("wording").rlike(r"\s"))


def score_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind``, ``wording``, ``seeds`` and ``confidence`` (0 to 1) of every pattern that introduces a seed."""
    edges = _edges(mentions)
    seeded = edges.groupBy("kind", "wording").agg(F.sum("seed").alias("seeds")).filter("seeds > 0")
    edges = stored(edges.join(seeded, ["kind", "wording"]))
    scored = edges.withColumn("score", F.col("seed"))
    for left in reversed(range(rounds)):
        patterns = scored.groupBy("kind", "wording").agg(F.first("seeds").alias("seeds"), F.avg("score").alias("confidence"))
        if left:
            doubt = F.log1p(-F.least(F.col("confidence"), F.lit(0.999)))
            values = edges.join(patterns.drop("seeds"), ["kind", "wording"]).groupBy("kind", "value", "pair").agg(
                (1 - F.exp(F.sum(doubt))).alias("score"))
            scored = edges.join(values, ["kind", "value", "pair"]).withColumn("score", F.greatest("seed", "score"))
    return patterns


def _common_words(words: DataFrame, texts: DataFrame, mentions: DataFrame, min_share: float) -> DataFrame:
    """Those ``words`` (``wording``) that are mostly written without a value behind them."""
    written = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("wording")).join(words, "wording", "left_semi")
    last = lambda s: F.struct(s["start"].alias("start"), F.regexp_extract(s["wording"], r"\S+$", 0).alias("wording"))
    introducing = mentions.select(F.explode(F.array_distinct(F.transform(F.concat("known", "possible"), last))).alias("s")).select("s.wording")
    counts = written.groupBy("wording").agg(F.count(F.lit(1)).alias("written"))
    values = introducing.groupBy("wording").agg(F.count(F.lit(1)).alias("introducing"))
    return counts.join(values, "wording").filter(F.col("introducing") < min_share * F.col("written")).select("wording")


def find_personal_data(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``doc_id``, ``known`` and ``discovered`` spans of every row.

    A pattern counts once it has introduced ``min_seeds`` different seeds and
    scores ``min_confidence``.  A value that several patterns or kinds claim goes
    to the best scored one.
    """
    mentions = stored(find_mentions(documents, id_col, text_col))
    good = stored(score_patterns(mentions).filter((F.col("seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)))
    words = good.filter(~F.col("wording").rlike(r"\s")).select("wording").distinct()
    texts = documents.select(F.col(text_col).alias("text"))
    good = good.join(_common_words(words, texts, mentions, min_confidence), "wording", "left_anti")
    best = good.groupBy("wording", _form(F.col("kind")).alias("form")).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    discovered = (
        mentions.select("row", F.explode("possible").alias("p"))
        .select("row", "p", F.explode(_patterns(F.col("p.wording"))).alias("pattern"))
        .join(best, (F.col("pattern") == F.col("wording")) & (F.col("p.kind") == F.col("form")))
        .groupBy("row", "p").agg(F.max("best").alias("best"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("best.kind").alias("kind"), F.col("p.start").alias("start"), F.col("p.end").alias("end"),
            F.col("p.value").alias("value"), F.col("p.wording").alias("wording")))).alias("discovered"))
    )
    return mentions.join(discovered, "row", "left").select(
        "doc_id", "known", F.coalesce("discovered", F.array().cast(f"array<{SPAN}>")).alias("discovered"))


def _form(kind: Column) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in FORM_OF_KIND.items() for x in pair)), kind)


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_documents(spark, source_dir))
    everything = F.concat("known", "discovered")
    in_order = F.concat(*(F.array_sort(F.filter(everything, partial(_is_kind, k))) for k in KINDS))
    return found.select(
        "doc_id",
        *(F.size(F.filter("known", partial(_is_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(in_order).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"),
    )
