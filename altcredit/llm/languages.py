"""The language of every word and text, also where a text switches between languages.

A conditional random field labels words.  It learns from texts whose language
is known: snippets of different texts are strung together, so that transitions
between languages occur in training as they do in code-switched text.  A text
gets the language with the largest share of its words' probabilities, and that
share is its score.

Training reads a bounded sample (``texts_per_language``); every text is
labelled whole.

Defined cases: a null text, or one without any letter, has the language
``und`` and a score of 0, as have all texts if no language is known.  Repeated
ids and rows without id are labelled like others.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.crf import Model, Words, bounded_sample, in_fold, train
from altcredit.llm.inputs import read_documents
from altcredit.llm.ngrams import slices

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 400
#: Words in a row from one text in a training chain, and snippets in a chain.
SNIPPET_WORDS, CHAIN_SNIPPETS = 12, 16
#: Snippets taken from one text at most; training needs many texts rather than long ones.
SNIPPETS_PER_TEXT = 20
FOLDS, HELD_OUT_FOLD = 4, 2


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """A model of the languages of ``labelled``, or None if it names none."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(rows, "lang", "text", texts_per_language).toArrow().combine_chunks().sort_by([("lang", "ascending"), ("text", "ascending")])
    if not sample.num_rows:
        return None
    names = sorted(set(sample.column("lang").to_pylist()))
    rng = np.random.default_rng(7)
    snippets = []
    for text, lang in zip(sample.column("text").to_pylist(), sample.column("lang").to_pylist()):
        words = text.split()
        starts = np.arange(0, len(words), SNIPPET_WORDS)
        for s in rng.permutation(starts)[:SNIPPETS_PER_TEXT]:
            snippets.append((words[s : s + SNIPPET_WORDS], names.index(lang)))
    order = rng.permutation(len(snippets))
    chains = [[snippets[i] for i in order[k : k + CHAIN_SNIPPETS]] for k in range(0, len(order), CHAIN_SNIPPETS)]
    texts = pa.array([" ".join(w for words, _ in chain for w in words) for chain in chains])
    labels = np.array([lang for chain in chains for words, lang in chain for _ in words])
    return train(Words(texts), labels, names)


def _labels(model: Model | None, text: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Language, score and words by language of every text."""
    rows = len(text)
    known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if model is None:
        return pa.array([UNKNOWN] * rows), np.zeros(rows), pa.array([{}] * rows, pa.map_(pa.string(), pa.int64()))
    chains, names = Words(text), pa.array(model.labels)
    found = model.probabilities(chains)
    count = np.diff(chains.bounds)
    owner, best = np.repeat(np.arange(rows), count), found.argmax(axis=1)
    sums = np.stack([np.bincount(owner, found[:, k], rows) for k in range(len(names))], axis=1)
    words = np.stack([np.bincount(owner[best == k], minlength=rows) for k in range(len(names))], axis=1)
    lang = pc.if_else(pa.array(known), names.take(pa.array(sums.argmax(axis=1))), UNKNOWN)
    score = np.where(known, np.clip(sums.max(axis=1) / np.maximum(1, count), 0, 1), 0.0)
    used = known[:, None] & (words > 0)
    ends = pa.array(np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32))
    return lang, score, pa.MapArray.from_arrays(ends, names.take(pa.array(np.nonzero(used)[1])), pa.array(words[used].astype(np.int64)))


def label_languages(documents: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``words`` (how many words each language has)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lang, score, words = _labels(shared.value, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lang, pa.array(score), words], names=["doc_id", "lang_pred", "score", "words"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double, words map<string,long>")


def keep_known_languages(documents: DataFrame, model: Model | None, text_col: str = "text", min_score: float = 0.0) -> DataFrame:
    """``documents`` without texts of language ``und`` or a score under ``min_score``, columns unchanged.

    Without a model only texts that have no letter go.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                lang, score, _ = _labels(shared.value, part.column(text_col))
                yield part.filter(pc.and_(pc.not_equal(lang, UNKNOWN), pa.array(score >= min_score)))

    if model is None:
        return documents.filter(F.col(text_col).rlike(r"\p{L}"))
    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fold."""
    documents = read_documents(spark, source_dir)
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    found = label_languages(documents, fit_languages(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "words")
