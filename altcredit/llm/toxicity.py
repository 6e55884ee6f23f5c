"""Toxic spans and scores.

A conditional random field tags toxic words.  Labels exist for whole texts
only, so words get theirs from the texts they occur in: a word of a toxic text
counts as toxic if it, or its beginning, is much more frequent in toxic texts
than in others.  From these tagged words the field learns which words, word
forms and neighbourhoods are toxic.  A text's score comes from its words'
probabilities, weighted by a logistic regression on the texts' own labels.

Training reads a bounded sample (``texts_per_label``); every text is scored
whole.

Defined cases: a null or empty text is scored as one without toxic words.  If
nothing toxic is labelled, all scores are 0.  Rows without id, or with a
repeated one, are scored like others.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.crf import Model, Words, bounded_sample, in_fold, train
from altcredit.llm.inputs import read_corpus_table, read_documents
from altcredit.llm.ngrams import slices, split_words

TEXTS_PER_LABEL = 2500
#: Letters of a word's beginning that may mark it.
STEMS = (4, 5, 6, 7)
#: Times as frequent in toxic texts, and toxic texts it occurs in, for a word to count as toxic.
MIN_LIFT, MIN_TEXTS = 8.0, 5
#: Words under this probability count as plain, or a long text's many words would add up.
NOISE = 0.05
FOLDS, HELD_OUT_FOLD = 5, 0


@dataclass
class ToxicityModel:
    words: Model
    weights: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def score(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        x = (evidence(found, bounds) - self.center) / self.spread
        return 1 / (1 + np.exp(-np.clip(np.column_stack([np.ones(len(x)), x]) @ self.weights, -30, 30)))


def evidence(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What a text's score rests on: its toxic words' expected number and share, and the clearest one."""
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    found = np.where(found >= NOISE, found, 0.0)
    expected = np.bincount(owner, found, len(count))
    clearest = np.zeros(len(count))
    np.maximum.at(clearest, owner, found)
    return np.column_stack([np.log1p(expected), np.sqrt(expected / np.maximum(1, count)), clearest])


def toxic_words(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which of the different words are much more frequent in toxic texts, as words or by their beginning."""
    owner = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    marked = np.zeros(len(words.different), bool)
    total = np.array([np.sum(~toxic[owner]), np.sum(toxic[owner])]) + 1.0
    for size in (None, *STEMS):
        forms = words.different if size is None else pc.utf8_slice_codeunits(words.different, 0, size)
        groups = forms.dictionary_encode()
        group = groups.indices.to_numpy()
        at = group[words.at]
        times = [np.bincount(at[toxic[owner] == side], minlength=len(groups.dictionary)) for side in (False, True)]
        pairs = np.unique(at[toxic[owner]].astype(np.int64) * len(toxic) + owner[toxic[owner]])
        texts = np.bincount(pairs // len(toxic), minlength=len(groups.dictionary))
        lift = (times[1] / total[1]) / ((times[0] + 0.5) / total[0])
        long = pc.greater_equal(pc.utf8_length(groups.dictionary), size or 2).to_numpy(zero_copy_only=False)
        marked |= ((lift >= MIN_LIFT) & (texts >= MIN_TEXTS) & long)[group]
    return marked


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    x, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel | None:
    """A model of what ``label_col`` (1 or 0) marks, or None unless both labels occur."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("toxic")).filter("text IS NOT NULL AND toxic IN (0, 1)")
    rows = rows.dropDuplicates(["text"])
    sample = bounded_sample(rows, "toxic", "text", texts_per_label).toArrow().combine_chunks().sort_by([("text", "ascending")])
    toxic = sample.column("toxic").to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    words = Words(sample.column("text").combine_chunks())
    owner = np.repeat(toxic, np.diff(words.bounds))
    labels = (toxic_words(words, toxic)[words.at] & owner).astype(np.int64)
    model = train(words, labels, ["plain", "toxic"])
    x = evidence(model.probabilities(words)[:, 1], words.bounds)
    center, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    return ToxicityModel(model, _logistic((x - center) / spread, toxic.astype(float)), center, spread)


PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def word_places(text: str, numbers: np.ndarray) -> list[dict]:
    """Start and end (exclusive) of the words with these numbers, in code points."""
    at, places = 0, []
    words = split_words(pa.array([text]))[0].slice(0, int(numbers[-1]) + 1).to_pylist()
    for number, word in enumerate(words):
        at = text.index(word, at)
        places.append({"start": at, "end": at + len(word)})
        at += len(word)
    return [places[n] for n in numbers.tolist()]


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic_at`` of every row: where its toxic words start and end, in characters."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                if model is None:
                    found, scores = np.zeros(len(words.at)), np.zeros(part.num_rows)
                else:
                    found = model.words.probabilities(words)[:, 1]
                    scores = model.score(found, words.bounds)
                spots = np.flatnonzero(found >= 0.5)
                first = np.searchsorted(spots, words.bounds)
                places = [[]] * part.num_rows
                for i in np.flatnonzero(np.diff(first)).tolist():
                    places[i] = word_places(part.column("text")[i].as_py(), spots[first[i] : first[i + 1]] - words.bounds[i])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(places, PLACES)], names=["doc_id", "score", "toxic_at"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, toxic_at array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    documents = read_documents(spark, source_dir)
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    labels = read_corpus_table(spark, source_dir, "labels").select("doc_id", "toxic").filter("toxic IN (0, 1)")
    # Twice the texts that training takes, as some are copies or too long; a bounded number, so they can be broadcast.
    sample = bounded_sample(labels.filter(~held_out), "toxic", "doc_id", 2 * TEXTS_PER_LABEL)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scored = score_toxicity(documents, fit_toxicity(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_at")
