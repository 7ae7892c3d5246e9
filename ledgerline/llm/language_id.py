"""Language identification with a linear-chain conditional random field over words.

Each word is scored by affix, character n-gram and whole-word features, learned
transitions tie neighbouring words together, and forward-backward gives every
word's language, also where a text switches languages midway.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import chosen_by_hash
from ledgerline.session import ship_package

#: Log2 of the number of hashed feature weights.
FEATURE_BITS = 17
#: Code points whose features are held in memory at once.
PART = 1 << 20
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """The lower-case code point of each letter, and 0 for all other characters."""
    if not _letters:
        table = np.zeros(0x110000, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


@dataclass
class Model:
    """Feature weights (features x languages) and transition scores (from x to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Hashed features of the words in lower-cased code points, 0 between words.

    Returns where each word starts among the letters, how many letters there
    are in it, features per letter and features per word.
    """
    c = np.concatenate([np.zeros(3, np.uint64), codes.astype(np.uint64), np.zeros(1, np.uint64)])
    is_letter = c > 0
    at = np.flatnonzero(is_letter)
    starts = at[~is_letter[at - 1]]
    ends = at[~is_letter[at + 1]]
    shift = np.uint64(64 - FEATURE_BITS)

    def hashed(kind: int, *parts: np.ndarray) -> np.ndarray:
        total = np.uint64(kind) * _C
        for part in parts:
            total = (total ^ part) * _A
            total ^= total >> np.uint64(29)
        return ((total * _B) >> shift).astype(np.int64)

    one, two = c[at - 1], c[at - 2] * (c[at - 1] > 0)
    per_letter = [hashed(1, c[at], one), hashed(2, c[at], one, two)]
    first = np.searchsorted(at, starts)
    lengths = ends - starts + 1
    second = c[starts + 1]
    third = c[np.minimum(starts + 2, len(c) - 1)] * (second > 0)
    before = c[ends - 1]
    earlier = c[ends - 2] * (before > 0)
    sums = np.add.reduceat(hashed(5, c[at], (at - np.repeat(starts, lengths)).astype(np.uint64)), first) if len(at) else at
    per_word = [hashed(3, c[starts], second, third), hashed(4, c[ends], before, earlier), hashed(6, sums.astype(np.uint64))]
    return first, lengths, per_letter, per_word


def _scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each language for each word (words x languages)."""
    first, _, per_letter, per_word = _features(codes)
    if not len(first):
        return np.zeros((0, weights.shape[1]), np.float32)
    letters = weights[per_letter[0]]
    for ids in per_letter[1:]:
        letters += weights[ids]
    out = np.add.reduceat(letters, first, axis=0)
    for ids in per_word:
        out += weights[ids]
    return out


def _forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                      pairs: np.ndarray | None = None) -> np.ndarray:
    """Each word's probability of each language.  ``pairs`` takes the expected transitions, if given.

    Texts go in step, the longest first, so a step handles one word of every text that is that long.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30 if len(scores) else scores
    move = np.exp(transitions - transitions.max()).astype(emit.dtype)
    alpha = np.empty_like(emit)
    state = np.ones((len(starts), emit.shape[1]), emit.dtype)
    for t in range(steps):
        rows = starts[:active[t]] + t
        state = (state[:len(rows)] @ move if t else state[:len(rows)]) * emit[rows]
        state /= state.sum(axis=1, keepdims=True)
        alpha[rows] = state
    state = np.ones((0, emit.shape[1]), emit.dtype)
    for t in range(steps - 1, -1, -1):
        rows = starts[:active[t]] + t
        ahead = np.ones((len(rows), emit.shape[1]), emit.dtype)
        if len(state):
            coming = emit[rows[:len(state)] + 1] * state
            if pairs is not None:
                both = alpha[rows[:len(state)]][:, :, None] * move * coming[:, None, :]
                pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            ahead[:len(state)] = coming @ move.T
            ahead /= ahead.sum(axis=1, keepdims=True)
        state = ahead
        found = alpha[rows] * state
        alpha[rows] = found / found.sum(axis=1, keepdims=True)
    return alpha


def _codes(text: str) -> np.ndarray:
    return _letter_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def train(labelled: DataFrame, per_language: int = 200, epochs: int = 12, seed: int = 7) -> Model:
    """Fit the field on the whole of at most ``per_language`` texts of each ``lang``.

    Takes ``doc_id, text, lang``; rows with a null in any of them are left
    out.  Texts are chosen by the hash of their id.  They are cut into runs of 4
    to 30 words and dealt at random into training lines, so that the model
    sees languages change inside a text.  Features are kept once per distinct word.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    chosen = chosen_by_hash(usable.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct()
    texts = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")
    rows = sorted((r["lang"], r["doc_id"], r["text"]) for r in texts.collect())
    languages = sorted({lang for lang, _, _ in rows})
    if not languages:
        return Model([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    rng = np.random.default_rng(seed)
    runs = []
    for lang, _, text in rows:
        words = "".join(chr(c) if c else " " for c in _codes(text)).split()
        at = 0
        while at < len(words):
            cut = int(rng.integers(4, 31))
            runs.append((languages.index(lang), words[at:at + cut]))
            at += cut
    runs = [runs[k] for k in rng.permutation(len(runs))]
    lines = [runs[k:k + 3] for k in range(0, len(runs), 3)]
    gold = np.array([label for line in lines for label, words in line for _ in words])
    lengths = np.array([sum(len(words) for _, words in line) for line in lines])
    if not len(gold):
        return Model(languages, np.zeros((1 << FEATURE_BITS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    distinct: dict[str, int] = {}
    spelled = np.array([distinct.setdefault(w, len(distinct)) for line in lines for _, words in line for w in words])
    _, letters, per_letter, per_word = _features(_codes(" ".join(distinct)))
    word = np.arange(len(distinct))
    owner = np.concatenate([*[np.repeat(word, letters)] * len(per_letter), *[word] * len(per_word)])
    ids = np.concatenate([*per_letter, *per_word])
    n, ends = len(languages), np.cumsum(lengths)
    true = np.eye(n)[gold]
    inside = np.ones(len(gold), bool)
    inside[(ends - lengths)] = False
    follows = np.flatnonzero(inside)
    observed = np.zeros((n, n))
    np.add.at(observed, (gold[follows - 1], gold[follows]), 1)
    weights, transitions = np.zeros((1 << FEATURE_BITS, n)), np.zeros((n, n))
    square, square_t = np.full_like(weights, 1e-8), np.full((n, n), 1e-8)
    for _ in range(epochs):
        scores = np.stack([np.bincount(owner, weights[ids, k], len(distinct)) for k in range(n)], axis=1)[spelled]
        expected = np.zeros((n, n))
        error = true - _forward_backward(scores, ends - lengths, lengths, transitions, expected)
        error = np.stack([np.bincount(spelled, error[:, k], len(distinct)) for k in range(n)], axis=1)
        slope = np.stack([np.bincount(ids, error[owner, k], len(weights)) for k in range(n)], axis=1) - 0.01 * weights
        slope_t = observed - expected - 0.01 * transitions
        square += slope ** 2
        square_t += slope_t ** 2
        weights += 0.3 * slope / np.sqrt(square)
        transitions += 0.3 * slope_t / np.sqrt(square_t)
    return Model(languages, weights.astype(np.float32), transitions.astype(np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred`` and ``score``, one row per input row.

    ``score`` is the mean probability of that language over the text's words.
    Texts that are null or have no letters are ``und`` with score 0, as is
    everything under a model without languages.  Reads ``doc_id`` and
    ``text`` only.
    """
    ship_package(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, counts, held, size = [], [], [], 0
            for k, text in enumerate(batch.column("text")):
                codes = _codes(text.as_py() or "")
                held.append(codes)
                counts.append(int(np.count_nonzero((codes[1:] > 0) & (codes[:-1] == 0)) + (len(codes) > 0 and codes[0] > 0)))
                held.append(np.zeros(1, np.uint32))
                size += len(codes)
                if size >= PART or k + 1 == batch.num_rows:
                    pieces.append(_scores(np.concatenate(held), model.weights))
                    held, size = [], 0
            lengths = np.array(counts, np.int64)
            starts = np.cumsum(lengths) - lengths
            names, best = ["und"] * len(lengths), np.zeros(len(lengths))
            some = np.flatnonzero(lengths)
            if len(some) and model.languages:
                found = _forward_backward(np.concatenate(pieces), starts[some], lengths[some], model.transitions)
                means = np.add.reduceat(found, starts[some], axis=0, dtype=np.float64) / lengths[some][:, None]
                top = means.argmax(axis=1)
                best[some] = np.clip(means[np.arange(len(some)), top], 0, 1)
                for k, t in zip(some, top):
                    names[k] = model.languages[t]
            yield pa.record_batch([batch.column("doc_id"), pa.array(names), pa.array(best)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
