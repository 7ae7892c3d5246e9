"""Toxic passages by maximum-scoring segments of word log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import chosen_by_hash
from ledgerline.session import ship_package

_WORD = re.compile(r"[^\W\d_]+")
#: Letters of the stem that an unseen word is judged by.
STEM = 4
#: Taken from each word's log-odds, so that ordinary text sums to less than nothing.
DRIFT = 1.0
#: Distinct words whose scores a task remembers.
REMEMBERED = 1_000_000


@dataclass
class Model:
    """Word and stem scores, and the calibration from segment scores to a probability."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = -5.0


class _Scores(dict):
    """Score of each word: its own, else its stem's, else that of a neutral word."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        score = self.model.words.get(word)
        self[word] = score = self.model.stems.get(word[:STEM], -DRIFT) if score is None else score
        return score


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of a score sequence as (start, end, score), in one linear scan.

    Each run is one whose sum no extension, shrinking or merging improves.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, the run last passed over
    for k in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = k, k + 1, float(total[k]), float(total[k + 1])
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= left:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= right:
                runs.append((start, end, left, right, j))
                break
            start, left = runs[j][0], runs[j][2]
            del runs[j:]
    return [(a, b, right - left) for a, b, left, right, _ in runs]


def _evidence(found: list[tuple[int, int, float]], length: int, model: Model) -> tuple[float, list]:
    """Significance of a text's segments: -log of the expected number of equally good ones by chance.

    Significant segments (less than one expected) add up; without any, the best one counts.
    """
    chance = math.log(model.scale * max(length, 1))
    excess = [(a, b, model.decay * s - chance) for a, b, s in found]
    good = [x for x in excess if x[2] > 0]
    return (sum(x[2] for x in good) if good else max([x[2] for x in excess], default=-chance)), good


def _decay(scores: np.ndarray) -> float:
    """The positive root of E[exp(root * score)] = 1 over the words of harmless texts."""
    values, counts = np.unique(np.round(scores, 3), return_counts=True)
    share = counts / counts.sum()
    low, high = 0.0, 1.0
    if not (values > 0).any():
        return 1.0
    while (share * np.exp(high * values)).sum() < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * values)).sum() < 1 else (low, middle)
    return high


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, strength: float = 4.0) -> Model:
    """Fit word scores and calibration on at most ``per_class`` texts of each class.

    Takes ``doc_id, text`` and ``doc_id, toxic`` (0 or 1); rows with a null are left out.
    Only ids meet the labels, so that texts are never shuffled.
    Texts are chosen by the hash of their id; two thirds of them give the word counts,
    the rest the calibration.  A word's odds have a Dirichlet prior of weight
    ``strength`` around the odds of its stem, and a stem's around the corpus.
    Without texts of both classes nothing is found toxic.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    labelled = texts.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").distinct()
    rows = texts.join(F.broadcast(chosen_by_hash(labelled, "toxic", per_class)), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    by_class = [[_WORD.findall(r["text"].lower()) for r in rows if r["toxic"] == k] for k in (0, 1)]
    if min(map(len, by_class)) < 2:
        return Model()
    learn = [[d for k, d in enumerate(texts) if k % 3 != 2 or len(texts) < 3] for texts in by_class]
    counts = [Counter(w for d in texts for w in set(d)) for texts in learn]
    stems = [Counter() for _ in counts]
    for own, into in zip(counts, stems):
        for w, c in own.items():
            into[w[:STEM]] += c
    rate = sum(counts[1].values()) / max(1, sum(map(lambda c: sum(c.values()), counts)))
    prior = math.log(rate / (1 - rate)) if 0 < rate < 1 else 0.0

    def share(k: int, n: int, around: float) -> float:
        return (k + strength * around) / (n + strength)

    def score(p: float) -> float:
        return math.log(p / (1 - p)) - prior - DRIFT

    stem_rate = {s: share(stems[1][s], stems[0][s] + stems[1][s], rate) for s in stems[0].keys() | stems[1].keys()}
    model = Model({w: score(share(counts[1][w], counts[0][w] + counts[1][w], stem_rate[w[:STEM]]))
                   for w in counts[0].keys() | counts[1].keys()}, {s: score(p) for s, p in stem_rate.items()})
    rest = [[d for k, d in enumerate(texts) if k % 3 == 2 or len(texts) < 3] for texts in by_class]
    table = _Scores(model)
    scored = [[np.fromiter(map(table.__getitem__, d), np.float64, len(d)) for d in texts] for texts in rest]
    model.decay = _decay(np.concatenate(scored[0])) if sum(map(len, scored[0])) else 1.0
    best = [(max([s for _, _, s in segments(x)], default=0.0), len(x)) for x in scored[0] if len(x)]
    model.scale = len(best) / max(1e-12, sum(n * math.exp(-model.decay * s) for s, n in best)) if best else 1.0
    x = np.array([_evidence(segments(s), len(s), model)[0] for texts in scored for s in texts])
    y = np.repeat([0.0, 1.0], [len(texts) for texts in scored])
    centre, spread = x.mean(), x.std() or 1.0
    slope, offset = 1.0, 0.0
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    for _ in range(500):
        error = weight * (y - 1 / (1 + np.exp(-(slope * (x - centre) / spread + offset))))
        slope += 4 * ((error * (x - centre) / spread).sum() - 0.001 * slope)
        offset += 4 * error.sum()
    model.slope, model.offset = slope / spread, offset - slope * centre / spread
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """How toxic each whole text is: ``doc_id``, ``score`` (0 to 1) and ``passages``, one row per input row.

    ``passages`` lists every significant toxic passage as ``start`` and
    ``end`` (word numbers, the end excluded) and ``evidence``.  Null and empty
    texts get the score of a text without any evidence.  Reads ``doc_id`` and
    ``text`` only.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Scores(model)
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                found = segments(np.fromiter(map(table.__getitem__, words), np.float64, len(words)))
                evidence, good = _evidence(found, len(words), model)
                scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, model.slope * evidence + model.offset)))))
                passages.append([{"start": a, "end": b, "evidence": e} for a, b, e in good])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "evidence": pa.float64()})))],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, score double, passages array<struct<start:int,end:int,evidence:double>>")
