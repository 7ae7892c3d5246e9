"""Licence statements: a trained n-gram classifier of paragraphs, confirmed against templates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import chosen_by_hash, staged

#: How each licence family is commonly stated, in lower case and without punctuation.
TEMPLATES = {
    "Apache": ["licensed under the apache license version 2 0",
               "you may not use this file except in compliance with the license"],
    "BSD": ["released under the bsd license",
            "redistribution and use in source and binary forms with or without modification are permitted"],
    "CC": ["licensed under cc by nc 4 0", "licensed under cc by 4 0", "licensed under cc by sa 4 0",
           "this work is licensed under a creative commons attribution 4 0 international license"],
    "GPL": ["this work is licensed under the gnu general public license version 3",
            "you can redistribute it and or modify it under the terms of the gnu general public license"],
    "MIT": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy"],
    "MPL": ["this source code form is subject to the terms of the mozilla public license v 2 0",
            "licensed under the mozilla public license version 2 0"],
}
UNKNOWN = "unknown"
#: Each line that has others below it, with as many of their first words as the longest template has.  A line without words ends it.
WRAPPED = (r"(?md)^(?=([^\n]*+(?:[^\p{L}\p{N}\n]*+\n?+[^\p{L}\p{N}\n]*+[\p{L}\p{N}]++){0,%d}+))"
           % max(len(t.split()) for ts in TEMPLATES.values() for t in ts))


def _grams(text: str | Column) -> Column:
    """The distinct words and word pairs of a paragraph."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


@dataclass
class Model:
    """Scores of each family (the unknown one first) by n-gram, and how likely a family must be to count."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    least: float = 0.5


def train(docs: DataFrame, others: int = 1000, copies: int = 40) -> Model:
    """Fit a sparse multinomial logistic regression of paragraphs.

    Each template is repeated ``copies`` times with a tenth of its words left out at random.
    The unknown class learns from every paragraph without the words "licence" or "license"
    of at most ``others`` documents, chosen by the hash of their id; they also calibrate it: a
    family counts only where it is likelier than in 999 of 1,000 of them.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, text string")
    varied = (known.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select("family", F.expr(
        "concat_ws(' ', filter(split(text, ' '), (w, k) -> copy = 1 or pmod(xxhash64(text, copy, k), 10) > 0))").alias("text")))
    texts = docs.select("doc_id", "text", F.lit(UNKNOWN).alias("family")).where("doc_id is not null and text is not null")
    chosen = chosen_by_hash(texts.drop("text"), "family", others).select("doc_id").distinct()
    plain = staged(texts.join(F.broadcast(chosen), "doc_id").select("family", F.explode(F.split("text", "\n")).alias("text"))
                   .where(~F.lower("text").rlike("licen[cs]e") & F.col("text").rlike(r"[\p{L}\p{N}]")), "plain-paragraphs")
    families = [UNKNOWN, *TEMPLATES]
    rows = staged(varied.union(plain).select(_grams("text").alias("grams"), (F.array_position(F.lit(families), F.col("family")) - 1).cast("double").alias("label")), "labelled-paragraphs")
    counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=10).fit(rows)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(counted.transform(rows))
    matrix = model.coefficientMatrix.toArray()
    weights = {g: [float(w) for w in matrix[:, k]] for k, g in enumerate(counted.vocabulary) if matrix[:, k].any()}
    fitted = Model(families, weights, [float(x) for x in model.interceptVector])
    found = _classified(plain, fitted).select(F.explode("found").alias("f")).agg(F.percentile_approx("f.probability", 0.999, 10_000).alias("p")).first()
    fitted.least = max(fitted.least, found["p"] or 0.0)
    return fitted


def _classified(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``found``: each paragraph with an n-gram that speaks for a family, its n-grams and its likeliest family.

    Paragraphs are the lines, numbered by ``line``, and, in documents where one of them speaks for a
    family, also each line ``joined`` with the words below it, for statements that are wrapped.
    """
    telling = [g for g, w in model.weights.items() if max(w[1:]) > w[0]]
    names = list(model.weights)
    strings = lambda values: F.lit(values) if values else F.expr("cast(array() as array<string>)")

    def paragraphs(texts: Column, joined: bool) -> Column:
        numbered = F.transform(texts, lambda t, k: F.struct(k.alias("line"), F.lit(joined).alias("joined"), _grams(t).alias("grams")))
        return F.filter(numbered, lambda p: F.arrays_overlap(p["grams"], strings(telling)))

    wrapped = F.when(F.size("lines") > 0, paragraphs(F.regexp_extract_all("text", F.lit(WRAPPED), F.lit(1)), True))
    slots = lambda g: F.transform(F.array_intersect(g, strings(names)), lambda x: F.array_position(strings(names), x).cast("int"))
    rows = [F.lit([w[k] for w in model.weights.values()]) for k in range(len(model.families))] if names else []

    def likelihoods(found: Column) -> Column:
        return F.array(*[F.exp(F.aggregate(found, F.lit(b), lambda a, i: a + F.element_at(row, i))) for row, b in zip(rows, model.intercepts)])

    def verdict(s: Column) -> Column:
        top = F.array_max(F.slice(s["odds"], 2, len(model.families) - 1))
        return F.struct(s["line"].alias("line"), s["joined"].alias("joined"), s["grams"].alias("grams"), F.element_at(F.lit(model.families), F.array_position(s["odds"], top).cast("int")).alias("family"),
                        (top / F.aggregate(s["odds"], F.lit(0.0), lambda a, x: a + x)).alias("probability"))

    if not names:
        return docs.withColumn("found", F.expr("cast(array() as array<struct<line:int,joined:boolean,grams:array<string>,family:string,probability:double>>)"))
    return (docs.withColumn("lines", paragraphs(F.split("text", "\n"), False))
            .withColumn("paragraphs", F.concat("lines", F.coalesce(wrapped, F.slice("lines", 1, 0))))
            .withColumn("scored", F.transform("paragraphs", lambda p: F.struct(
                p["line"].alias("line"), p["joined"].alias("joined"), p["grams"].alias("grams"), likelihoods(slots(p["grams"])).alias("odds"))))
            .withColumn("found", F.transform("scored", verdict)).drop("lines", "paragraphs", "scored"))


def find_licenses(docs: DataFrame, model: Model, similarity: float = 0.6) -> DataFrame:
    """Licence families stated in each whole text: ``doc_id`` and ``licenses``, one row per input row.

    ``licenses`` lists, in the order of the lines that state them or in which
    a wrapped statement begins, structs of ``family``, ``probability`` and ``similarity``: the share of the
    n-grams of the family's closest template that the paragraph has, at least
    ``similarity``.  Others are unknown and left out.  Wrapped statements of one
    family that follow each other without an empty line count once.  Null and empty texts state
    none.  Reads ``doc_id`` and ``text`` only.
    """
    spark = docs.sparkSession
    grams = {f: [[*r["g"]] for r in spark.createDataFrame([(t,) for t in ts], "t string").select(_grams("t").alias("g")).collect()]
             for f, ts in TEMPLATES.items()}

    def closest(s: Column) -> Column:
        near = F.lit(0.0)
        for family, templates in grams.items():
            shares = [F.size(F.array_intersect(s["grams"], F.lit(g))) / float(len(g)) for g in templates]
            near = F.when(s["family"] == family, F.greatest(*shares, F.lit(0.0))).otherwise(near)
        return F.struct(s["line"].alias("line"), s["joined"].alias("joined"), s["family"].alias("family"),
                        s["probability"].alias("probability"), near.alias("similarity"))

    found = _classified(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), model)
    likely = F.filter("found", lambda s: s["probability"] >= model.least)
    stated = found.select("doc_id", F.filter(F.transform(likely, closest), lambda s: s["similarity"] >= similarity).alias("stated"))
    # A line joined with those below it repeats what the line itself states, or what begins on the next one.
    once = F.expr("""filter(stated, s -> not s.joined or not exists(stated, t -> t.family = s.family
                     and (t.line = s.line + 1 or t.line = s.line and not t.joined)))""")
    return stated.select("doc_id", F.transform(F.array_sort(once), lambda s: F.struct(
        s["family"].alias("family"), s["probability"].alias("probability"), s["similarity"].alias("similarity"))).alias("licenses"))
