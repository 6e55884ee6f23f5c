"""Secrets in files and their histories, each content scanned once per rule.

Every version of every file is named by a hash of its content (its blob).  A
ledger keeps which blobs were scanned by which version of each rule, and what
was found.  A run hashes all versions, scans the pairs of blob and rule that
the ledger lacks, adds them to it, and joins the findings back to every path
whose content they are in.  So a copied or unchanged file costs a hash, and a
changed rule reads again only for itself.

One version stands for its blob: its text alone goes to the scan.  Where few
blobs are new, Spark sends their names to the tasks and the other texts stay
where they are.  A run that stops half way has added nothing, or whole records;
the next one scans what is missing.  Two runs at once may add the same record
twice, which changes no result.

Defined cases: a null text counts as empty and holds nothing.  Paths may be
null or repeated; each input row gives one result row.  An empty table gives an
empty result.  Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_documents, stored
from altcredit.llm.ngrams import slices
from altcredit.sources.tables import workspace


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Give a changed rule a new ``version``, so that known blobs are scanned again."""

    name: str
    pattern: str
    #: Matches whose ``part`` (a group of the pattern) is shorter are dropped.
    shortest: int = 1
    part: int = 0
    #: Matches any text that may hold a finding; a fast first look.
    cue: str = ""
    any_case: bool = False
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
RULES = (
    Rule("assign", ASSIGNED + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", shortest=12, part=2, cue=ASSIGNED, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", shortest=18, cue="AKIA"),
    Rule("hex", "[0-9a-f]+", shortest=16, cue="[0-9a-f]{16}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*", cue="PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", shortest=40, cue=r"\.eyJ"),
)

#: Paths of one content are dealt to so many tasks when its findings are joined back.
SPREAD = 32
LEDGER = "blob binary, scanned array<string>, findings array<struct<rule:string,start:int,end:int>>"


def _scan(rules: Sequence[Rule]):
    patterns = {r.key: re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, due = part.column("text"), part.column("due").to_pylist()
                findings: list[list[dict]] = [[] for _ in due]
                for rule in rules:
                    cued = pc.match_substring_regex(texts, rule.cue or rule.pattern, ignore_case=rule.any_case)
                    for i in pc.indices_nonzero(pc.fill_null(cued, False)).to_pylist():
                        if rule.key in due[i]:
                            findings[i] += [
                                {"rule": rule.key, "start": m.start(), "end": m.end()}
                                for m in patterns[rule.key].finditer(texts[i].as_py())
                                if m.end(rule.part) - m.start(rule.part) >= rule.shortest
                            ]
                kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("blob"), part.column("due"), pa.array(findings, kind)], names=["blob", "scanned", "findings"])

    return scan


def _blob(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger stored at ``ledger``, a new one if there is none."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def name_contents(versions: DataFrame, path_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """``path`` (a struct of ``path_cols``) and ``blob`` of every row."""
    return versions.select(F.struct(*path_cols).alias("path"), _blob(text_col).alias("blob"))


def unseen_pairs(contents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``blob``, the ``path`` that stands for it, and ``due``: the rules it was not scanned by yet."""
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("scanned"))).alias("seen"))
    due = F.array_except(F.array(*(F.lit(r.key) for r in rules)), F.coalesce("seen", F.array().cast("array<string>")))
    blobs = contents.groupBy("blob").agg(F.min("path").alias("path"))
    return blobs.join(seen, "blob", "left").select("blob", "path", due.alias("due")).filter(F.size("due") > 0)


def find_secrets(
    versions: DataFrame, ledger: str, path_cols: Sequence[str] = ("doc_id",), text_col: str = "text", rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """``path`` and ``secrets`` (rule, start, end; by start, then in the order of ``rules``) of every row of ``versions``.

    ``ledger`` is the folder of the ledger, which grows by what this run scans.
    """
    spark = versions.sparkSession
    contents = stored(name_contents(versions, path_cols, text_col))
    due = unseen_pairs(contents, read_ledger(spark, ledger), rules)
    texts = versions.select(F.struct(*path_cols).alias("path"), _blob(text_col).alias("blob"), F.col(text_col).alias("text"))
    new = texts.join(due, ["path", "blob"]).select("blob", "due", "text").mapInArrow(_scan(rules), LEDGER)
    new.write.mode("append").parquet(ledger)

    order = F.array_position(F.array(*(F.lit(r.key) for r in rules)), F.col("f.rule"))
    found = (
        read_ledger(spark, ledger).filter(F.size("findings") > 0).select("blob", F.explode("findings").alias("f"))
        .withColumn("order", order).filter("order > 0")
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("f.start", "order", "f.rule", "f.end"))).alias("found"))
    )
    secrets = F.transform("found", lambda s: F.struct(F.substring_index(s["rule"], "@", 1).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    dealt = contents.withColumn("spread", F.pmod(F.xxhash64("path"), F.lit(SPREAD)).cast("int"))
    found = found.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(found, ["blob", "spread"], "left").select("path", F.coalesce(secrets, none).alias("secrets"))


def _is_of(rule: str, span: Column) -> Column:
    return span["rule"] == rule


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as ``kind:start:end``."""
    found = find_secrets(read_documents(spark, source_dir), f"{workspace(spark, source_dir)}/secret_ledger")
    counted = ("assign", "access", "hex")
    return found.select(
        "path.doc_id",
        *(F.size(F.filter("secrets", partial(_is_of, k))).cast("long").alias(f"n_{k}") for k in counted),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rule"].isin(*counted))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
