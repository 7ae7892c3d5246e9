"""Matching jobs: resume extraction, job descriptions, pairs, prompts, replies and results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerline.operators import matching as M
from ledgerline.session import fresh_dir
from ledgerline.sources import documents as D
from ledgerline.sources.tables import read_if_exists, read_table, stored

MATCH_RESULTS = StructType([
    StructField("resume_file_id", LongType()), StructField("jd_id", LongType()),
    StructField("resume", StringType()), StructField("job_description", StringType()),
    StructField("match_score", IntegerType()), StructField("resume_score", IntegerType()),
    StructField("summary", StringType()), StructField("strengths", StringType()),
    StructField("weaknesses", StringType()), StructField("verdict", StringType()),
    StructField("raw_output", StringType()),
])
RUN_RESULTS = StructType([*MATCH_RESULTS, StructField("error", StringType())])


def replies_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed replies, one row per reply_id (repeats are identical rows)."""
    return read_table(spark, base_dir, "llm_replies").distinct()


def answered_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies_of(spark, base_dir).where(F.col("raw_output").isNotNull())


def resume_text_extraction(spark: SparkSession, base_dir: str,
                           pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    return D.extract_texts(read_table(spark, base_dir, "resume_files"), pdf_extractor)


def job_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.job_descriptions(read_table(spark, base_dir, "job_postings"))


def candidate_pairs(spark: SparkSession, base_dir: str,
                    pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """Every extracted resume with every usable job description; each file is extracted once."""
    return M.candidate_pairs(resume_text_extraction(spark, base_dir, pdf_extractor),
                             job_descriptions(spark, base_dir))


def build_prompts(spark: SparkSession, base_dir: str,
                  pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    return M.build_prompts(candidate_pairs(spark, base_dir, pdf_extractor))


def answer_prompts(spark: SparkSession, prompts: DataFrame, scorer: Callable[[str], str], out_dir: str,
                   partitions: int | None = None, group: int = 20) -> None:
    """Send the prompts that ``out_dir`` has no reply or error for to ``scorer``, and append what comes back.

    Calls are paid for, so they are made in rounds of about ``group`` per task,
    and each round is stored before the next begins.  A lost task repeats its
    group, and a run that broke off goes on with the round that it was in.
    """
    pair = ["resume_file_id", "jd_id"]
    done = read_if_exists(spark, out_dir, M.SCORED)
    waiting = stored(prompts if done is None else prompts.join(done.select(*pair), pair, "left_anti"), "prompts")
    partitions = partitions or spark.sparkContext.defaultParallelism
    rounds = -(-waiting.count() // (partitions * group))
    for n in range(rounds):
        part = waiting.where(F.pmod(F.xxhash64(*pair), F.lit(rounds)) == n)
        M.score_prompts(part, scorer, partitions).write.mode("append").parquet(out_dir)
    if not rounds and done is None:
        spark.createDataFrame([], M.SCORED).write.parquet(out_dir)


def score_pairs(spark: SparkSession, base_dir: str, scorer: Callable[[str], str] | None = None,
                out_dir: str | None = None, partitions: int | None = None,
                pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """Score every prompt once and store the raw replies (or errors) before any parsing.

    With a ``scorer`` (prompt -> reply text) each prompt is sent to it in a
    Python task, ``partitions`` at once; replies that ``out_dir`` holds already
    are kept and not asked for again.  Without one, prompts are answered from the replies already
    landed in ``llm_replies`` (latest successful reply per pair), which replays
    earlier model calls without calling a model again.
    """
    out_dir = out_dir or fresh_dir(spark, "scored_pairs")
    prompts = build_prompts(spark, base_dir, pdf_extractor)
    if scorer is None:
        M.recorded_replies(prompts, replies_of(spark, base_dir)).write.mode("overwrite").parquet(out_dir)
    else:
        answer_prompts(spark, prompts, scorer, out_dir, partitions)
    return spark.read.schema(M.SCORED).parquet(out_dir)


def write_results(spark: SparkSession, results: DataFrame, out_dir: str, schema: StructType = MATCH_RESULTS) -> DataFrame:
    """Overwrite ``out_dir`` with results as JSON lines and read them back."""
    results.select(*schema.fieldNames()).write.mode("overwrite").option("encoding", "UTF-8").json(out_dir)
    return spark.read.schema(schema).json(out_dir)


def read_results(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """Read stored match results: JSON lines, or one JSON array per file with ``json_array``."""
    reader = spark.read.schema(MATCH_RESULTS)
    if json_array:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def match_results_from_replies(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Latest successful reply per (resume, job) pair, parsed and named, saved as JSON and read back."""
    out_dir = out_dir or fresh_dir(spark, "match_results")
    chosen = M.latest_successful(replies_of(spark, base_dir))
    results = M.match_results(chosen, read_table(spark, base_dir, "resume_files"),
                              read_table(spark, base_dir, "job_postings"))
    return write_results(spark, results, out_dir)


def match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed results without writing them."""
    chosen = M.latest_successful(replies_of(spark, base_dir))
    return M.match_results(chosen, read_table(spark, base_dir, "resume_files"),
                           read_table(spark, base_dir, "job_postings"))


def resume_match_run(spark: SparkSession, base_dir: str, scorer: Callable[[str], str] | None = None,
                     out_dir: str | None = None, partitions: int | None = None,
                     pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """Whole matching job: files and postings -> texts -> pairs -> prompts -> replies -> results JSON.

    Replies are stored before parsing, so parsing again never calls the model again.
    Every scored pair has a result; one without a reply has its ``error`` and no parsed fields.
    """
    out_dir = out_dir or fresh_dir(spark, "match_run")
    scored = score_pairs(spark, base_dir, scorer, f"{out_dir}/replies", partitions, pdf_extractor)
    results = M.match_results(scored, read_table(spark, base_dir, "resume_files"),
                              read_table(spark, base_dir, "job_postings"), "error")
    return write_results(spark, results, f"{out_dir}/results", RUN_RESULTS)


def match_backlog(spark: SparkSession, base_dir: str,
                  pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """Worklist for the next scoring run: pairs that no model call has answered yet."""
    return M.unanswered_pairs(candidate_pairs(spark, base_dir, pdf_extractor),
                              read_table(spark, base_dir, "llm_replies"))


def parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.parsed_scores(answered_replies(spark, base_dir))


def parse_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.parsed_sections(answered_replies(spark, base_dir))


def category_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.category_scores(answered_replies(spark, base_dir))


CATEGORIES = ["Overall Match", "Education", "Experience", "Projects", "Leadership", "Machine Learning", "Big Data"]


def category_score_table(spark: SparkSession, base_dir: str, categories: list[str] | None = None) -> DataFrame:
    """Match results with category scores side by side, for comparing candidates."""
    return M.category_score_table(match_results(spark, base_dir), categories or CATEGORIES)


def rank_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.rank_matches(match_results(spark, base_dir))


def match_leaderboard(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return M.leaderboard(match_results(spark, base_dir), k)


def match_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.lookup(match_results(spark, base_dir))


def reply_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.reply_quality(replies_of(spark, base_dir))


# DuckDB statements stating the parsing jobs; the tests compare with them.
PARSE_SCORES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM llm_replies WHERE raw_output IS NOT NULL)
SELECT reply_id, resume_file_id, jd_id,
       coalesce(TRY_CAST(nullif(regexp_extract(raw_output, '🎯 Match Score: ([0-9]+)', 1), '') AS INT), 0),
       coalesce(TRY_CAST(nullif(regexp_extract(raw_output, '🎓 Resume Score: ([0-9]+)', 1), '') AS INT), 0)
FROM r
"""

JOB_DESCRIPTIONS_SQL = r"""
SELECT jd_id, title, mode,
       CASE WHEN mode = 'paste' THEN regexp_replace(text, '^\s+|\s+$', '', 'g') ELSE html END
FROM job_postings
WHERE (mode = 'paste' AND text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> '')
   OR (mode = 'url' AND http_status = 200)
"""
