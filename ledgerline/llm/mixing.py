"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.7,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson number of times, so that sources reach their target weights, and shuffle.

    ``weights`` gives each source's share of the result in any unit; sources
    left out get none.  Without it, shares follow document counts to the
    ``power``, which lifts small sources.  The result has ``size`` times as
    many documents in expectation.  A document's count inverts the Poisson
    distribution with its source's mean at a number hashed from ``seed``, its id and
    its text, so runs agree and equal rows repeat alike.  Null sources are one
    source.  The columns are those of ``docs``; rows come in random order.
    """
    counted = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        share = F.pow(F.col("n"), F.lit(power))
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(share)
    shares = counted.withColumn("share", share)
    total = shares.agg(F.sum("n").alias("n"), F.sum("share").alias("share")).first()
    per_share = size * (total["n"] or 0) / total["share"] if total["share"] else 0.0
    # The distribution up to 12 deviations above the mean, in logarithms so that large means don't vanish.
    rates = (
        shares.withColumn("mean", per_share * F.col("share") / F.col("n"))
        .withColumn("logs", F.expr(
            "aggregate(sequence(1, cast(mean + 12 * sqrt(mean) + 20 as int)), array(-mean), "
            "(found, k) -> array_append(found, element_at(found, -1) + if(mean > 0, ln(mean), -1e9D) - ln(k)))"))
        .withColumn("reached", F.expr(
            "aggregate(logs, array(0D), (found, x) -> array_append(found, element_at(found, -1) + exp(x)))"))
        .select(F.col("source").alias("rate_source"), F.expr("slice(reached, 2, size(reached) - 1)").alias("rate_reached")))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    joined = docs.join(rates, docs["source"].eqNullSafe(rates["rate_source"]))
    copies = (joined.withColumn("mix_draw", draw)
              .withColumn("mix_copy", F.explode(F.expr("sequence(0, size(filter(rate_reached, x -> x < mix_draw)))")))
              .where("mix_copy > 0"))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"), F.col("mix_copy"))
    return (copies.withColumn("mix_place", place).repartition("mix_place").sortWithinPartitions("mix_place")
            .select(*[copies[c] for c in docs.columns]))
