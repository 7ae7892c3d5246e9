"""Resume / job-description matching: pairs, prompts, model replies and parsed results."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.functions import replies as R
from ledgerline.functions.columns import time_order_key
from ledgerline.operators.ranking import global_positions
from ledgerline.session import ship_package

# The evaluation sections a reply is asked for, with their markers, in order.
SECTIONS = [
    "🎯 Match Score (out of 100)",
    "🎓 Resume Score (out of 10)",
    "📝 3-line Summary",
    "✅ Strengths",
    "🚨 Weaknesses",
    "🛠 Suggestions",
    "🏅 Badges",
    "📋 Summary Table of Scores",
    "🧠 Chain-of-thought reflection",
    "✨ Unique Differentiators",
    "📢 Final Verdict",
]

INSTRUCTIONS = (
    "You are reviewing a candidate for the role described below. Compare the resume with the "
    "job description and answer with the following sections, each starting with its marker:\n"
    + "\n".join(f"- {s}" for s in SECTIONS)
    + "\nGive the scores as whole numbers and the score table as a markdown table of category "
    "and score.\n\n"
)

RESULT_COLUMNS = ["resume_file_id", "jd_id", "resume", "job_description", "match_score",
                  "resume_score", "summary", "strengths", "weaknesses", "verdict", "raw_output"]

SCORED = StructType([
    StructField("resume_file_id", LongType()), StructField("jd_id", LongType()),
    StructField("raw_output", StringType()), StructField("error", StringType()),
])


def candidate_pairs(resumes: DataFrame, jds: DataFrame) -> DataFrame:
    """Every extracted resume (non-null text) with every job description.

    The product is the result itself.  The planner broadcasts the
    job-description side where its measured size allows.
    """
    r = resumes.where(F.col("text").isNotNull()).select(
        F.col("file_id").alias("resume_file_id"), "file_name", F.col("text").alias("resume_text"))
    j = jds.select("jd_id", "title", "jd_text")
    return r.crossJoin(j).select("resume_file_id", "file_name", "jd_id", "title",
                                    "resume_text", "jd_text")


def build_prompts(pairs: DataFrame) -> DataFrame:
    """Instructions naming the eleven sections, then the job description, then the resume."""
    prompt = F.concat(F.lit(INSTRUCTIONS), F.lit("--- JOB DESCRIPTION ---\n"), F.col("jd_text"),
                      F.lit("\n\n--- RESUME ---\n"), F.col("resume_text"), F.lit("\n"))
    return pairs.select("resume_file_id", "jd_id", prompt.alias("prompt"))


def score_prompts(prompts: DataFrame, scorer: Callable[[str], str],
                  partitions: int | None = None) -> DataFrame:
    """Call ``scorer`` once per prompt; keep the reply, or the error when the call raises.

    ``partitions`` bounds how many calls run at once across the cluster.
    """
    if partitions:
        prompts = prompts.repartition(partitions)

    def call(batches):
        for pdf in batches:
            out = []
            for rid, jid, prompt in zip(pdf["resume_file_id"], pdf["jd_id"], pdf["prompt"]):
                try:
                    out.append((rid, jid, scorer(prompt), None))
                except Exception as exc:  # a failed call is recorded, not raised
                    out.append((rid, jid, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=SCORED.fieldNames())

    ship_package(prompts.sparkSession)
    return prompts.select("resume_file_id", "jd_id", "prompt").mapInPandas(call, SCORED)


def recorded_replies(prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """Answer prompts from replies already landed: the latest successful reply of each pair."""
    latest = latest_successful(replies).select("resume_file_id", "jd_id", "raw_output")
    joined = prompts.select("resume_file_id", "jd_id").join(latest, ["resume_file_id", "jd_id"],
                                                            "left")
    return joined.select("resume_file_id", "jd_id", "raw_output",
                         F.when(F.col("raw_output").isNull(), F.lit("no recorded reply"))
                         .alias("error"))


def latest_successful(replies: DataFrame) -> DataFrame:
    """Per (resume_file_id, jd_id), the non-null reply with the greatest (requested_at, reply_id)."""
    ok = replies.where(F.col("raw_output").isNotNull())
    picked = ok.groupBy("resume_file_id", "jd_id").agg(F.max_by(
        F.struct("reply_id", "raw_output"), time_order_key("requested_at", "reply_id")).alias("_r"))
    return picked.select("resume_file_id", "jd_id", F.col("_r.reply_id").alias("reply_id"),
                         F.col("_r.raw_output").alias("raw_output"))


def unanswered_pairs(pairs: DataFrame, replies: DataFrame) -> DataFrame:
    """Pairs without a successful reply, with their failed attempts and the latest one's time and error."""
    tried = replies.groupBy("resume_file_id", "jd_id").agg(
        F.count_distinct("reply_id").alias("_attempts"), F.count("raw_output").alias("_answers"),
        F.max_by(F.struct("requested_at", "error"), time_order_key("requested_at", "reply_id")).alias("_last"))
    return (pairs.select("resume_file_id", "jd_id", "file_name", "title")
            .join(tried, ["resume_file_id", "jd_id"], "left")
            .where(F.coalesce("_answers", F.lit(0)) == 0)
            .select("resume_file_id", "jd_id", "file_name", "title",
                    F.coalesce("_attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("_last.requested_at").alias("last_tried_at"), F.col("_last.error").alias("last_error")))


def parsed_scores(replies: DataFrame) -> DataFrame:
    text = F.col("raw_output")
    return replies.select("reply_id", "resume_file_id", "jd_id",
                          R.match_score(text).alias("match_score"),
                          R.resume_score(text).alias("resume_score"))


def parsed_sections(replies: DataFrame, strict: bool = False) -> DataFrame:
    """Summary, strengths, weaknesses and verdict of each reply.

    The default rules end a section at a line starting with a capital or a
    marker emoji, so a bold summary heading yields '**'.  ``strict`` ends
    sections only at the next known heading (bold or not) and also reads
    'Gaps' as weaknesses.
    """
    text = F.col("raw_output")
    return replies.select("reply_id", R.summary(text, strict).alias("summary"),
                          R.strengths(text, strict).alias("strengths"),
                          R.weaknesses(text, strict).alias("weaknesses"),
                          R.verdict(text).alias("verdict"))


def category_scores(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", R.category_scores(F.col("raw_output")).alias("scores"))


def category_score_table(results: DataFrame, categories: list[str]) -> DataFrame:
    """Match results with one column per named category and a map of all others.

    The categories are passed in, so no pass over the data has to find them and the schema is fixed.
    """
    return results.withColumn("scores", R.category_scores(F.col("raw_output"))).select(
        "resume_file_id", "jd_id", "resume", "job_description", "match_score", "verdict",
        *[F.col("scores")[c].alias(c.lower().replace(" ", "_")) for c in categories],
        F.map_filter("scores", lambda k, _: ~k.isin(*categories)).alias("other_scores"))


def match_results(chosen: DataFrame, files: DataFrame, postings: DataFrame, *others: str) -> DataFrame:
    """Parsed results of chosen replies, named by file and posting (pairs missing either are dropped).

    A null reply has null parsed fields.  ``others`` are columns of ``chosen`` to keep.
    """
    text = F.col("raw_output")

    def parsed(value: Column, name: str) -> Column:
        return F.when(text.isNotNull(), value).alias(name)

    names = files.select(F.col("file_id").alias("resume_file_id"),
                         F.col("file_name").alias("resume"))
    titles = postings.select("jd_id", F.col("title").alias("job_description"))
    return (chosen.join(names, "resume_file_id").join(titles, "jd_id").select(
        "resume_file_id", "jd_id", "resume", "job_description",
        parsed(R.match_score(text), "match_score"), parsed(R.resume_score(text), "resume_score"),
        parsed(R.summary(text), "summary"), parsed(R.strengths(text), "strengths"),
        parsed(R.weaknesses(text), "weaknesses"), parsed(R.verdict(text), "verdict"), "raw_output", *others))


def rank_order():
    """Match score descending, then jd_id and resume_file_id ascending: a total order."""
    return [F.col("match_score").desc(), F.col("jd_id").asc(), F.col("resume_file_id").asc()]


def rank_matches(results: DataFrame) -> DataFrame:
    """Results by match score (then jd_id, resume_file_id), numbered 1, 2, ... ."""
    ranked = global_positions(results, rank_order(), "rank")
    return ranked.select("rank", "resume_file_id", "jd_id", "resume", "job_description",
                         "match_score", "resume_score", "verdict")


def leaderboard(results: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` resumes per job description (match score, resume score, lower file id)."""
    w = Window.partitionBy("jd_id").orderBy(F.col("match_score").desc(),
                                            F.col("resume_score").desc(),
                                            F.col("resume_file_id").asc())
    top = results.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("jd_id", "rank", "resume_file_id", "resume", "match_score", "resume_score")


def lookup(results: DataFrame) -> DataFrame:
    """One row per 'resume ➝ job' label: the first result in rank order, with display defaults."""
    labelled = results.withColumn(
        "label", F.concat(F.col("resume"), F.lit(" ➝ "), F.col("job_description")))
    # Descending match score first: negate it inside a numeric key (scores fit in 32 bits;
    # ids fit in 64), so the first row in rank order has the smallest key.
    key = F.struct((-F.col("match_score").cast("long")).alias("s"), "jd_id", "resume_file_id")
    first = labelled.groupBy("label").agg(F.min_by(F.struct(*RESULT_COLUMNS), key).alias("_r"))

    def r(c: str):
        return F.col(f"_r.{c}")

    return first.select(
        "label", r("resume_file_id").alias("resume_file_id"), r("jd_id").alias("jd_id"),
        F.coalesce(r("match_score"), F.lit(0)).alias("match_score"),
        F.coalesce(r("resume_score"), F.lit(0)).alias("resume_score"),
        F.coalesce(r("summary"), F.lit("Not available")).alias("summary"),
        F.coalesce(r("strengths"), F.lit("Not provided")).alias("strengths"),
        F.coalesce(r("weaknesses"), F.lit("Not provided")).alias("weaknesses"),
        F.coalesce(r("verdict"), F.lit("Unknown")).alias("verdict"))


def reply_quality(replies: DataFrame) -> DataFrame:
    """Per model: replies, failures, default scores, missing verdicts, pairs and retried pairs."""
    text = F.col("raw_output")
    ok = text.isNotNull()
    per_reply = replies.select(
        "model", "reply_id", "resume_file_id", "jd_id",
        (~ok).alias("_failed"),
        (ok & (R.match_score(text) == 0)).alias("_default"),
        (ok & (R.verdict(text) == "Unknown")).alias("_noverdict"))
    per_pair = per_reply.groupBy("model", "resume_file_id", "jd_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_failed").alias("_f"),
        F.count_if("_default").alias("_d"), F.count_if("_noverdict").alias("_v"))
    return per_pair.groupBy("model").agg(
        F.sum("_n").alias("replies"), F.sum("_f").alias("failed"), F.sum("_d").alias("default_match"),
        F.sum("_v").alias("no_verdict"), F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_n") > 1).alias("retried_pairs"))
