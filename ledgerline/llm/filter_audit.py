"""What each text filter removes, whatever the order that the filters run in."""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filters: few words, repeated words, many capitals, symbols, and copies of an earlier document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_SPACES = r"[ \t-\r]+"


def _own_failures() -> Column:
    """The filters that a text fails by itself, as bits in the order of their letters."""
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = [n_words < 100, 100 * n_distinct < 80 * n_words,
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"), F.col("text").rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def _later_copies(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose text another row with a smaller ``doc_id`` has too.

    Each text's smallest id is found first, with partial results per task.
    The rows of a text are dealt to 64 shares by id, and the smallest id goes
    to those shares that have rows, so a text of very many rows is split.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int")
    rows = rows.withColumn("share", share)
    first = (rows.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text"))
             .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares"))
             .where("first_id < last_id")
             .select("first_hash", "first_text", "first_id",
                     F.explode(F.expr("filter(sequence(0, 63), s -> getbit(shares, s) = 1)")).alias("first_share")))
    return rows.join(first, (rows.hash == first.first_hash) & (rows.share == first.first_share)
                     & (rows.text == first.first_text) & (first.first_id < rows.doc_id), "left_semi")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Documents by ``doc_id``, ``part`` (their language) and ``failed``, the bits of the filters that they fail.

    ``rows`` counts rows that agree in id, text and language; they are one
    row here.  A null text counts as empty, a null language as an empty name.
    A document without an id is no copy and makes no other a copy.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    key = ["doc_id", "part", "hash"]
    own = (rows.withColumn("words", F.array_remove(F.split("text", _SPACES), ""))
           .select(*key, _own_failures().alias("failed"), F.lit(1).alias("rows")))
    copies = _later_copies(rows).select(*key, F.lit(_COPY).alias("failed"), F.lit(0).alias("rows"))
    return own.union(copies).groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("hash")


def _steps() -> Column:
    """Every order of the filters, step by step, with the bits of the step's filter and of those before it."""
    bit = {f: 1 << k for k, f in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": bit[f], "before": sum(bit[g] for g in order[:k])}
             for order in permutations(FILTERS) for k, f in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every language (``part``), order of the filters and step.

    Takes ``doc_id, text, lang`` and labels ``doc_id, quality, toxic``; other
    columns are ignored.  ``kept`` and ``removed`` count documents after and at
    the step, ``redundant`` those that fail its filter but went earlier,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` removed ones with such a label.  ``shapley`` sums what the
    filter removes over all orders.  No documents give no rows.

    Only the number of documents per combination of failed filters meets the orders.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    judged = failed_filters(docs).join(marks, "doc_id", "left")
    mixes = judged.groupBy("part", "failed").agg(
        F.sum("rows").alias("n"), *[F.sum(F.when(F.col(c), F.col("rows")).otherwise(0)).alias(c) for c in ("good", "bad")])
    fails, gone = F.expr("failed & step.own != 0"), F.expr("failed & step.before != 0")
    total = lambda condition, value, name: F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long").alias(name)
    # Of a document's failed filters, each comes first in an equal share of the orders.
    first_in = F.expr(f"n * ({factorial(len(FILTERS))} div greatest(bit_count(failed), 1))")
    return (mixes.withColumn("step", F.explode(_steps()))
            .groupBy("part", "step.filter_order", "step.step").agg(
                total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"), total(fails & gone, "n", "redundant"),
                total(F.col("failed") == F.col("step.own"), "n", "unique_fails"), total(fails & ~gone, "good", "good_lost"),
                total(fails & ~gone, "bad", "toxic_lost"), F.sum(F.when(fails, first_in).otherwise(0)).cast("long").alias("shapley")))
