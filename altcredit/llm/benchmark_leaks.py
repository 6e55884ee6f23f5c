"""Benchmark questions that occur in documents, reworded with other numbers and names too.

Texts become templates: numbers, units and names turn into typed
placeholders, other words lose case and punctuation.  Every eight template
words form a window.  Windows that a document shares with a question are
joined by their hash, and lined up by their distance.  The values in the
question's places must then map to the document's consistently: where a
question says 5 twice, a copy may say 7 twice.  If it says 7 more often than 8,
the windows with 8 don't count; if both as often, no window with either does.
What is left decides.  A window that several questions share, as in a common
instruction, counts for each in part only: one of n questions gets 1/n of it.
So a question is found by words of its own.  Only pairs of document and question
that share such words are lined up, however many questions begin alike.

Each document is read once.  A bitmap of fixed size, made from the
questions' window hashes, keeps windows that no question has out of the join;
what passes it is joined exactly, so the bitmap's size affects speed only.
Questions with the same template and equal places are in the same documents.
They are searched for as one, under the smallest id, and the others are named
with it, so the result doesn't grow with questions times documents.

Defined cases: windows that are mostly placeholders tell nothing.  A question
without any other window, such as one of fewer than eight words or a list of
names, is found where a document holds all its words as they are, in any case
and punctuation; a question of one word is found wherever that word stands.
Null texts and those of punctuation only count as empty.  Rows that repeat an id are told
apart by their text.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from altcredit.llm.inputs import read_corpus_table, read_documents, stored
from altcredit.llm.ngrams import mixed, odd_numbers, slices, split_words

WINDOW = 8
#: Ordinary words that a window needs to tell anything.
MIN_PLAIN = 4
#: Windows of its own that make a question a leak (13 words in a row), or half of a short question's.
MIN_WINDOWS = 6
#: What a window counts that only one question has.
WHOLE = 10**9
BITMAP_BITS = 2**26

PUNCTUATION = ".,;:!?\"'`()[]{}<>*_|«»“”‘’…-"
NUMBER = r"^[$€£]?[0-9][0-9.,:/]*(%|[a-z]{1,3})?$"
NUMBER_WORDS = ["two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
                "twenty", "thirty", "forty", "fifty", "hundred", "thousand", "million"]
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "meter", "meters", "g", "kg", "gram", "grams",
         "pound", "pounds", "ounce", "ounces", "ton", "tons", "ml", "l", "liter", "liters", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
         "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "%", "degrees", "kmh", "mph"]
PLAIN, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)


class Templates:
    """Template words of a column of texts, laid end to end."""

    def __init__(self, texts: pa.Array):
        words, self.bounds = split_words(texts)
        self.at, raw = words.indices.to_numpy(), words.dictionary
        self.values = pc.utf8_lower(pc.utf8_trim(raw, characters=PUNCTUATION))
        flag = lambda found: found.to_numpy(zero_copy_only=False)[self.at]
        number = flag(pc.or_(pc.match_substring_regex(self.values, NUMBER), pc.is_in(self.values, pa.array(NUMBER_WORDS))))
        unit = flag(pc.is_in(self.values, pa.array(UNITS)))
        capital = flag(pc.match_substring_regex(raw, r"^[\"'(\[«“]*\p{Lu}(\p{Ll}|\P{L}|$)"))
        ends = flag(pc.match_substring_regex(raw, r"[.!?:][\"')\]»”]*$"))
        first = np.zeros(len(self.at) + 1, bool)
        first[self.bounds] = True
        opens = first[:-1] | np.concatenate([[True], ends[:-1]])[: len(self.at)]
        after_number = np.concatenate([[False], number[:-1]])[: len(self.at)] & ~first[:-1]
        self.kinds = np.select([number, unit & after_number, capital & ~opens], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], PLAIN)
        hashes = pd.util.hash_array(self.values.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        self.literal = hashes[self.at] if len(raw) else np.zeros(0, np.uint64)
        self.words = np.where(self.kinds == PLAIN, self.literal, self.kinds.astype(np.uint64))

    def windows(self, literal: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window that holds enough plain words, or of every run of ``literal`` words as they are."""
        words, size, seed = (self.literal, literal, 37) if literal else (self.words, WINDOW, 29)
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = np.zeros(n, np.uint64)
        for k, weight in enumerate(odd_numbers(size, seed)):
            hashes += words[k : k + n] * weight
        whole = np.arange(n) + size <= np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]
        if not literal:
            plain = np.concatenate([[0], np.cumsum(self.kinds == PLAIN)])
            whole &= plain[WINDOW:] - plain[:-WINDOW] >= MIN_PLAIN
        starts = np.flatnonzero(whole)
        return starts, mixed(hashes[starts])

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The text that each start lies in."""
        return np.searchsorted(self.bounds, starts, "right") - 1

    def slots(self, start: int) -> list[str]:
        """Values in the places of one window, each with its distance from the window's start."""
        places = np.flatnonzero(self.kinds[start : start + WINDOW])
        return [f"{p} {self.values[self.at[start + p]].as_py()}" for p in places.tolist()]


def _question_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            t = Templates(part.column("text"))
            starts, hashes = t.windows()
            owner = t.owners(starts)
            rows = []
            said = np.unique(t.owners(np.flatnonzero(pc.not_equal(t.values, "").to_numpy(zero_copy_only=False)[t.at])))
            bare = np.setdiff1d(said, owner)
            sizes = np.minimum(np.diff(t.bounds), WINDOW)
            for size in np.unique(sizes[bare]).tolist():
                runs, run_hashes = t.windows(literal=size)
                of = t.owners(runs)
                for i in bare[sizes[bare] == size].tolist():
                    a, b = t.bounds[i], t.bounds[i + 1]
                    template = hash_sequence(t.literal[a:b], np.zeros(b - a))
                    first, last = np.searchsorted(of, [i, i + 1])
                    for s, h in zip(runs[first:last].tolist(), run_hashes[first:last].view(np.int64).tolist()):
                        rows.append((part.column("item_id")[i].as_py(), template, size, int(last - first), int(s - a), h, []))
            for i in np.unique(owner).tolist():
                a, b = t.bounds[i], t.bounds[i + 1]
                numbers: dict[int, int] = {}
                names = [numbers.setdefault(v, len(numbers)) if k else -1 for v, k in zip(t.at[a:b].tolist(), t.kinds[a:b].tolist())]
                template = hash_sequence(t.words[a:b], np.array(names))
                own = owner == i
                for s, h in zip(starts[own].tolist(), hashes[own].view(np.int64).tolist()):
                    places = [f"{p} {n}" for p, n in enumerate(names[s - a : s - a + WINDOW]) if n >= 0]
                    rows.append((part.column("item_id")[i].as_py(), template, 0, int(own.sum()), int(s - a), h, places))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())))],
                names=["item_id", "template", "literal", "windows", "item_at", "hash", "item_slots"])


def hash_sequence(words: np.ndarray, numbers: np.ndarray) -> int:
    weights = odd_numbers(len(words), 31)
    return int(mixed(((words + numbers.astype(np.uint64)) * weights).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def question_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``template``, ``literal``, ``windows`` (in the question), ``item_at``, ``hash``, ``item_slots`` of every window.

    ``literal`` is the size of windows that hold words as they are, 0 for those of template words.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    schema = "item_id long, template long, literal int, windows int, item_at int, hash long, item_slots array<string>"
    return items.mapInArrow(_question_windows, schema)


def same_questions(benchmark: DataFrame) -> DataFrame:
    """``item_id`` of each question that is searched for under another's id, ``same_as``."""
    items = question_windows(benchmark).select("template", "item_id").distinct()
    smallest = items.groupBy("template").agg(F.min("item_id").alias("same_as"))
    return items.join(smallest, "template").filter("item_id != same_as").select("item_id", "same_as").distinct()


def _bitmap(hashes: DataFrame) -> bytes:
    """One bit for each of ``BITMAP_BITS`` remainders, set where a hash has it: 8 MB at most."""
    bit = F.pmod("hash", F.lit(BITMAP_BITS)) + 1  # Spark's bitmaps count from 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = bytearray(BITMAP_BITS // 8 + 4096)
    for row in parts.collect():
        start = (row.bucket - 1) * 4096
        whole[start : start + 4096] = row.bits
    return bytes(whole)


def agreeing_windows(windows: list) -> tuple[int, int]:
    """How many windows have, in each place, the value that most windows have there, and what they count."""
    counts = Counter((p["place"], p["value"]) for w in windows for p in {tuple(p.values()): p for p in w["pairs"]}.values())
    most: dict[str, int] = {}
    for (place, _), n in counts.items():
        most[place] = max(n, most.get(place, 0))
    tops = Counter(place for (place, _), n in counts.items() if n == most[place])
    agree = [w["worth"] for w in windows if all(counts[p["place"], p["value"]] == most[p["place"]] and tops[p["place"]] == 1 for p in w["pairs"])]
    return len(agree), sum(agree)


def _agreeing(matches: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([agreeing_windows(m) for m in matches], columns=["found", "worth"])


def weigh_windows(windows: DataFrame) -> DataFrame:
    """Windows with their ``worth``, what their question ``needs`` in all, and whether they are ``telling``.

    A document that holds enough of a question holds at least one telling
    window: the others, its most common ones, don't add up to what it needs.
    """
    shared = windows.groupBy("hash").agg(F.floor(F.lit(WHOLE) / F.count_distinct("item_id")).alias("worth"))
    question = Window.partitionBy("item_id", "literal", "windows")
    total = F.sum("worth").over(question)
    needs = F.when(F.col("literal") > 0, total).otherwise(F.least(F.lit(MIN_WINDOWS * WHOLE), F.ceil(total / 2)))
    so_far = F.sum("worth").over(question.orderBy("worth", "item_at", "hash").rowsBetween(Window.unboundedPreceding, 0))
    return windows.join(shared, "hash").withColumn("needs", needs).withColumn("telling", so_far >= F.col("needs"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document and question that match: ``doc_id``, ``text_hash``, ``item_id``, ``first_word``, ``share``.

    ``first_word`` is where the question starts in the document, ``share`` the
    part of its windows found there.
    """
    spark = documents.sparkSession
    windows = question_windows(benchmark)
    key = [c for c in windows.columns if c != "item_id"]
    questions = stored(weigh_windows(windows.groupBy(*key).agg(F.min("item_id").alias("item_id")).drop("template")))
    bitmap = spark.sparkContext.broadcast(_bitmap(questions))
    sizes = [0, *(r.literal for r in questions.filter("literal > 0").select("literal").distinct().collect())]  # 8 at most

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            for part in slices(batch):
                t = Templates(part.column("text"))
                for size in sizes:
                    starts, hashes = t.windows(literal=size)
                    bit = (hashes.view(np.int64) % BITMAP_BITS).astype(np.int64)
                    hit = np.flatnonzero((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
                    starts, hashes = starts[hit], hashes[hit]
                    owner = t.owners(starts)
                    taken = part.select(["doc_id", "text_hash"]).take(pa.array(owner))
                    slots = pa.array([[] if size else t.slots(s) for s in starts.tolist()], pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array((starts - t.bounds[owner]).astype(np.int32)), pa.array(hashes.view(np.int64)), slots],
                        names=["doc_id", "text_hash", "at", "hash", "slots"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    hits = rows.mapInArrow(search, "doc_id long, text_hash long, at int, hash long, slots array<string>")
    hits = stored(hits.select(F.struct("doc_id", "text_hash").alias("document"), "at", "hash", "slots"))
    candidates = hits.join(questions.filter("telling"), "hash").select("document", "item_id").distinct()
    # A window's places agree by position and kind, so its values pair up in order.
    pairs = F.zip_with("item_slots", "slots", lambda a, b: F.struct(F.substring_index(a, " ", -1).alias("place"), b.substr(F.lit(3), F.length(b)).alias("value")))
    lined_up = (
        hits.join(candidates, "document").join(questions, ["item_id", "hash"])
        .withColumn("pairs", pairs)
        .groupBy("document", "item_id", "literal", "windows", "needs", (F.col("at") - F.col("item_at")).alias("first_word"))
        .agg(F.collect_set(F.struct("item_at", "worth", "pairs")).alias("matches"))
    )
    in_all = F.aggregate("matches", F.lit(0).cast("long"), lambda total, m: total + m["worth"])
    agreeing = lined_up.filter(in_all >= F.col("needs")).withColumn("agreeing", F.pandas_udf(_agreeing, "found int, worth long")("matches")).filter("agreeing.worth >= needs")
    best = F.max(F.struct((F.col("agreeing.found") / F.col("windows")).alias("share"), (-F.col("first_word")).alias("before")))
    return (
        agreeing.groupBy("document", "item_id").agg(best.alias("best"))
        .select("document.*", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.share").alias("share"))
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark question, columns unchanged."""
    leaks = find_leaks(documents, benchmark, id_col, text_col).select(F.struct("doc_id", "text_hash").alias("_leak")).distinct()
    key = F.struct(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    keyed = documents.withColumn("_row", key)
    return keyed.join(leaks, keyed["_row"].eqNullSafe(leaks["_leak"]), "left_anti").drop("_row")


def name_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``share`` and ``same_as``: every question found is named.

    A question with ``same_as`` is in all documents of that question, and is
    listed with the one that holds most of it.
    """
    found = stored(find_leaks(documents, benchmark).select("doc_id", "item_id", "first_word", "share"))
    most = found.groupBy(F.col("item_id").alias("same_as")).agg(F.max(F.struct("share", "doc_id", "first_word")).alias("most"))
    others = same_questions(benchmark).join(most, "same_as").select("most.doc_id", "item_id", "most.first_word", "most.share", "same_as")
    return found.withColumn("same_as", F.lit(None).cast("long")).unionByName(others)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and its place."""
    return name_leaks(read_documents(spark, source_dir), read_corpus_table(spark, source_dir, "benchmark"))
