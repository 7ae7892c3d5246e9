"""Quality rules whose thresholds follow each language and source, from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import window_hashes, word_hashes
from ledgerline.llm.staging import staged
from ledgerline.session import ship_package

#: Shares that are high in junk: signs, capitals and exclamation marks per character, repeated lines and words.
#: Each has the least distance above the usual shares at which a document can fail, so that uniform
#: groups don't reject a document for a single repeated line.
SHARES = {"symbol_share": 0.05, "capital_share": 0.15, "shout_share": 0.05, "dup_line_share": 0.35, "repeat_share": 0.12}
#: Words in a window that counts as repeated.
WINDOW = 5


def _measure(text: str) -> tuple:
    """Words, their characters, symbols, lines with a word, repeats of earlier lines, words in repeated windows, capitals, '!'."""
    data = text.encode("utf-8", "replace")
    words = word_hashes(data)
    repeated = 0
    if len(words) > WINDOW:
        windows = window_hashes(words, WINDOW)
        _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(counts[at] > 1)
        if len(twice):
            change = np.zeros(len(words) + 1, np.int64)
            change[twice] += 1
            change[twice + WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(change)))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    codes = np.frombuffer(data, np.uint8)
    by_byte = np.bincount(codes, minlength=256)
    chars = len(text) - int(by_byte[[9, 10, 11, 12, 13, 32]].sum())
    return (len(words), chars, int(by_byte[np.frombuffer(b"#*$%&|<>", np.uint8)].sum()), len(lines),
            len(lines) - len(set(lines)), repeated, int(by_byte[65:91].sum()), int(by_byte[33]))


def measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text, with ``doc_id``, ``lang`` and ``source``."""
    ship_package(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([_measure(t.as_py() or "") for t in batch.column("text")], np.int64).reshape(-1, len(names))
            yield pa.record_batch([*(batch.column(k) for k in ("doc_id", "lang", "source")), *map(pa.array, rows.T.copy())],
                                  ["doc_id", "lang", "source", *names])

    kept = docs.select("doc_id", "lang", "source", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:3])
    return kept.mapInArrow(count, f"{kinds}, {', '.join(f'{n} long' for n in names)}")


def _fences(found: DataFrame, width: float) -> tuple[DataFrame, DataFrame]:
    """Upper limits of each share, per language and source, and per language.

    Junk has high shares, so the upper half of a group may be full of it.  The upper quartile is
    therefore the lower one mirrored at the median.  A limit lies ``width`` times the distance of the
    two above it, and at least the distance in ``SHARES``.
    """
    sketches = found.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(s).alias(s) for s in SHARES])

    def limit(name: str, alias: str) -> F.Column:
        median, lower = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.25))
        return (2 * median - lower + F.greatest(2 * width * (median - lower), F.lit(SHARES[name]))).alias(alias)

    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(s).alias(s) for s in SHARES])
    return (sketches.select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), *[limit(s, f"own_{s}") for s in SHARES]),
            merged.select(F.col("lang").alias("any_lang"), *[limit(s, f"any_{s}") for s in SHARES]))


def judged(docs: DataFrame, width: float = 6.0) -> DataFrame:
    """Counts and verdict per document: the columns of ``measures``, ``base_failed`` and ``kept``.

    A document fails outright with fewer than 10 words or more than 20 % of
    them in repeated windows.  Others are kept unless one of ``SHARES`` lies
    above the limits of both its language and source and its language as a
    whole.  A source's limit counts up to the distance in ``SHARES`` above its
    language's, so a source that is mostly junk is judged too.  Null languages and sources are groups of their own; a null text
    has no words and fails.  One row comes back for each row that goes in.
    """
    part = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(0.0)
    found = staged(measures(docs).withColumns({
        "symbol_share": part("n_symbols", "word_chars"), "capital_share": part("n_capitals", "word_chars"),
        "shout_share": part("n_shouts", "word_chars"), "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words")}), "quality")
    own, overall = _fences(found, width)
    joined = (found.join(own, found["lang"].eqNullSafe(own["own_lang"]) & found["source"].eqNullSafe(own["own_source"]), "left")
              .join(overall, found["lang"].eqNullSafe(overall["any_lang"]), "left"))
    above = F.lit(False)
    for s in SHARES:
        above = above | (F.col(s) > F.least(F.greatest(f"own_{s}", f"any_{s}"), F.col(f"any_{s}") + SHARES[s]))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return joined.select(*found.columns, failed.alias("base_failed"), (~failed & ~F.coalesce(above, F.lit(False))).alias("kept"))
