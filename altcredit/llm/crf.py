"""A linear-chain conditional random field over the words of a text.

A word's labels are scored from hashed features: the word itself, its first
and last letters, its runs of three letters, and one that all words share.  Learned transitions tie
neighbouring words together, and the forward-backward algorithm gives every
word's label probabilities.  Training runs on a bounded sample; the model has a
fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altcredit.llm.ngrams import mixed, split_words

PUNCTUATION = ".,;:!?\"'`()[]{}<>*_|&%$#«»“”‘’…-+="
FEATURES = 2**18
PREFIXES, SUFFIXES = range(1, 8), range(1, 5)
#: Words handled as one stretch; longer texts are joined from several.
STRETCH = 256
#: Words worked on at once; whole texts, so a longer text is a block of its own.
BLOCK_WORDS = 400_000


def bounded_sample(rows: DataFrame, label: str, text: str, per_label: int, longest: int = 100_000) -> DataFrame:
    """At most about ``per_label`` different texts of every label, picked by a hash of the text; for training only.

    Texts of more than ``longest`` characters are left out, which bounds the
    sample's size at any size of the table.
    """
    rows = rows.filter(F.length(text) <= longest)
    share = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count(F.lit(1))).alias("_share"))
    picked = F.pmod(F.xxhash64(F.lit(11), text), F.lit(2**53)) < F.col("_share") * 2**53
    return rows.join(F.broadcast(share), label).filter(picked).drop("_share").dropDuplicates([label, text])


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


class Words:
    """The words of a column of texts end to end, and the different ones among them."""

    def __init__(self, texts: pa.Array):
        words, self.bounds = split_words(texts)
        folded = pc.utf8_lower(pc.utf8_trim(words.dictionary, characters=PUNCTUATION)).dictionary_encode()
        self.different = folded.dictionary
        self.at = folded.indices.to_numpy()[words.indices.to_numpy()]


def word_features(words: pa.Array, at_once: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of word number and feature number."""
    if len(words) > at_once:
        starts = range(0, len(words), at_once)
        parts = [word_features(words.slice(start, at_once), at_once) for start in starts]
        return np.concatenate([own + start for start, (own, _) in zip(starts, parts)]), np.concatenate([f for _, f in parts])
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    starts, every = ends - lengths, np.arange(len(lengths))
    owners, features = [every, every], [np.full(len(lengths), 9, np.uint64)]  # one feature that all words share

    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    spread = np.concatenate([[0], np.cumsum(mixed(letters + (place.astype(np.uint64) << np.uint64(32))), dtype=np.uint64)]).astype(np.uint64)
    features.append(mixed(spread[ends] - spread[starts]))
    for sizes, first, step, kind in ((PREFIXES, starts, 1, 1), (SUFFIXES, ends - 1, -1, 2)):
        value = np.full(len(lengths), kind, np.uint64)
        for size in sizes:
            long = np.flatnonzero(lengths >= size)
            value[long] = mixed(value[long] + letters[first[long] + step * (size - 1)])
            owners.append(long)
            features.append(value[long] + np.uint64(size))
    owner = np.repeat(every, lengths)
    inner = np.flatnonzero(place + 2 < lengths[owner]) if len(letters) else np.zeros(0, np.int64)
    owners.append(owner[inner])
    features.append(mixed(letters[inner] + (letters[inner + 1] << np.uint64(21)) + (letters[inner + 2] << np.uint64(42))) if len(inner) else np.zeros(0, np.uint64))
    hashed = mixed(np.concatenate(features)) >> np.uint64(64 - FEATURES.bit_length() + 1)
    return np.concatenate(owners), hashed.astype(np.int64)


@dataclass
class Model:
    labels: list
    weights: np.ndarray  # feature, label
    transitions: np.ndarray  # label before, label

    def word_scores(self, words: pa.Array) -> np.ndarray:
        owners, features = word_features(words)
        return self.scores(owners, features, len(words))

    def scores(self, owners: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        return np.stack([np.bincount(owners, self.weights[features, k], count) for k in range(len(self.labels))], axis=1)

    def probabilities(self, words: Words) -> np.ndarray:
        """Label probabilities of every word, given its whole text."""
        scores, found = self.word_scores(words.different), np.empty((len(words.at), len(self.labels)))
        for at, bounds in blocks(words.bounds):
            found[at] = forward_backward(scores[words.at[at]], bounds, self.transitions)[0]
        return found


def blocks(bounds: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Consecutive texts of about ``BLOCK_WORDS`` words: where their words lie, and their bounds from there."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_WORDS, "right")) - 1)
        yield slice(int(bounds[first]), int(bounds[last])), bounds[first : last + 1] - bounds[first]
        first = last


def _normal(x: np.ndarray) -> np.ndarray:
    """``x`` with a sum of 1 in every column (over all axes but the last)."""
    return x / x.sum(axis=tuple(range(x.ndim - 1)))


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and (if asked) the expected number of each transition.

    Chains are cut into stretches that are worked on side by side.  A matrix
    for each stretch carries the messages across it, so the result is exact
    for chains of any length.  Inside, labels are rows and words are columns,
    and the words that are worked on together lie together.
    """
    labels = scores.shape[1]
    step = np.exp(transitions - transitions.max())
    lengths = np.diff(bounds)
    count = -(-lengths // STRETCH)
    chain = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(chain)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[chain] + nth * STRETCH
    size = np.minimum(STRETCH, bounds[chain + 1] - start)
    order = np.argsort(-size, kind="stable")  # at every step, those still running come first
    start, size, nth, chain = start[order], size[order], nth[order], chain[order]
    longest = int(size[0]) if len(size) else 0
    running = np.searchsorted(-size, -np.arange(longest), "left")
    first = np.concatenate([[0], np.cumsum(running)]).astype(np.int64)
    word = np.concatenate([np.zeros(0, np.int64), *(start[:on] + t for t, on in enumerate(running))])
    local = np.ascontiguousarray(scores[word].T, np.float64)
    local = np.exp(local - local.max(axis=0, initial=-np.inf))
    before, after = np.full((labels, len(start)), 1 / labels), np.full((labels, len(start)), 1 / labels)

    parts = np.flatnonzero(count[chain] > 1)
    if len(parts):
        # across[i, j]: from label i before the stretch to label j at its end
        across = np.where(nth[parts] == 0, 1.0, step[:, :, None]) * local[:, parts]
        for t in range(1, int(size[parts[0]])):
            on = int(np.searchsorted(-size[parts], -t, "left"))
            across[:, :, :on] = _normal((step.T @ across[:, :, :on]) * local[:, first[t] + parts[:on]])
        by_place = parts[np.lexsort((nth[parts], chain[parts]))]
        column = np.zeros(len(start), np.int64)
        column[parts] = np.arange(len(parts))
        here = np.flatnonzero(nth[by_place] == 1)
        while len(here):
            now, last = by_place[here], by_place[here - 1]
            before[:, now] = _normal((before[:, None, last] * across[:, :, column[last]]).sum(axis=0))
            here = here[here + 1 < len(by_place)] + 1
            here = here[nth[by_place[here]] > 1]
        here = np.flatnonzero(np.append(chain[by_place][1:] != chain[by_place][:-1], True))
        while len(here := here[nth[by_place[here]] > 0]):
            now, last = by_place[here], by_place[here - 1]
            after[:, last] = _normal((across[:, :, column[now]] * after[None, :, now]).sum(axis=1))
            here = here - 1

    forward = np.empty_like(local)
    state = before
    for t in range(longest):
        at = slice(first[t], first[t + 1])
        moved = step.T @ state[:, : running[t]]
        if t == 0:
            moved[:, nth == 0] = 1.0
        state = _normal(moved * local[:, at])
        forward[:, at] = state
    result, moves = np.empty_like(local), np.zeros((labels, labels))
    state = after
    for t in range(longest - 1, -1, -1):
        on, at = running[t], slice(first[t], first[t + 1])
        result[:, at] = _normal(forward[:, at] * state[:, :on])
        ahead = local[:, at] * state[:, :on]
        if count_moves:
            inner = np.flatnonzero(nth[:on] > 0) if t == 0 else np.arange(on)
            came = before[:, inner] if t == 0 else forward[:, first[t - 1] : first[t - 1] + on]
            moves += _normal(came[:, None] * step[:, :, None] * ahead[None, :, inner]).sum(axis=2)
        state[:, :on] = _normal(step @ ahead)
    by_word = np.empty((len(word), labels))
    by_word[word] = result.T
    return by_word, moves


def train(words: Words, labels: np.ndarray, names: list, rounds: int = 40, rate: float = 0.15, shrink: float = 1e-6) -> Model:
    """Fit weights and transitions to labelled words by gradient steps on the likelihood."""
    owners, features = word_features(words.different)
    model = Model(names, np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names))))
    inner = np.ones(len(labels), bool)
    inner[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    seen = np.flatnonzero(inner)
    true_moves = np.bincount(labels[seen - 1] * len(names) + labels[seen], minlength=len(names) ** 2).reshape(len(names), -1)
    count = len(words.different)
    true = np.stack([np.bincount(words.at[labels == k], minlength=count) for k in range(len(names))], axis=1)
    means = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    squares = [np.zeros_like(m) for m in means]
    for i in range(1, rounds + 1):
        scores, missing, moves = model.scores(owners, features, count), true.astype(np.float64), 0.0
        for at, bounds in blocks(words.bounds):
            found, moved = forward_backward(scores[words.at[at]], bounds, model.transitions, count_moves=True)
            missing -= np.stack([np.bincount(words.at[at], found[:, k], count) for k in range(len(names))], axis=1)
            moves = moves + moved
        up = np.stack([np.bincount(features, missing[owners, k], FEATURES) for k in range(len(names))], axis=1) / len(labels)
        for value, gradient, mean, square in zip(
                (model.weights, model.transitions), (up - shrink * model.weights, (true_moves - moves) / len(labels)), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    model.weights = model.weights.astype(np.float32)
    return model
