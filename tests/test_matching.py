import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import replies as R
from ledgerline.operators import matching as M
from ledgerline.plans import matching as P
from ledgerline.schemas import JOB_POSTINGS, LLM_REPLIES, RESUME_FILES
from ledgerline.sources import documents as D
from tests.helpers import ts
from tests.oracle import assert_same_rows, check_against_sql

def test_parse_scores_sql(spark, sf001):
    check_against_sql(P.parse_scores(spark, sf001), sf001, P.PARSE_SCORES_SQL)


def test_job_descriptions_sql(spark, sf001):
    check_against_sql(P.job_descriptions(spark, sf001), sf001, P.JOB_DESCRIPTIONS_SQL)


def test_section_boundaries(spark):
    # Replies made up for the test, with the sections that a reader would mark in them.
    cases = [
        ("📝 3-line Summary: one\ntwo\nthree", ("one\ntwo\nthree", "", "", "Unknown")),
        ("📝 3-line Summary\nlower\nUpper ends it", ("lower", "", "", "Unknown")),
        ("✅ Strengths: a\n✅ b\n🚨 Weaknesses: c\n🚨 d\n✅ e", ("", "a\n✅ b", "c\n🚨 d", "Unknown")),
        ("📢 Verdict: yes\nNo line ends it 📢", ("", "", "", "yes\nNo line ends it 📢")),
        ("nothing here", ("", "", "", "Unknown")),
    ]
    rows = {r.reply_id: r for r in M.parsed_sections(reply_frame(spark, [t for t, _ in cases])).collect()}
    for k, (_, expected) in enumerate(cases):
        assert (rows[k].summary, rows[k].strengths, rows[k].weaknesses, rows[k].verdict) == expected


def test_score_table_allows_any_white_space(spark):
    text = "\u00a0| Skills |\u00a07 |\u2003\n| **Big Data** | 8.5 |\r\n|x|y|"
    row = M.category_scores(reply_frame(spark, [text])).first()
    assert dict(row.scores) == {"Skills": 7.0, "Big Data": 8.5}


def reply_frame(spark, texts):
    rows = [(i, 1, 1, "m", ts("2024-01-01 00:00"), t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LLM_REPLIES)


def test_hand_made_replies(spark):
    # Replies below are made up for the test.
    texts = [
        "**🎯 Match Score:** 85\n🎓 Resume Score: 8.5\n**📝 3-line Summary**\nGood fit.\n"
        "✅ Strengths: SQL\n✅ more ticks\n🚨 Weaknesses: none\n📢 Final Verdict: Hire",
        "🎯 Match Score: 07 then 🎯 Match Score: 9\n| **Python** | 6 |\n|---|---|\n| Python | 2 |"
        "\n| Teamwork | -1.5 |\n| Header | Score |",
    ]
    df = reply_frame(spark, texts)
    scores = {r.reply_id: (r.match_score, r.resume_score) for r in M.parsed_scores(df).collect()}
    assert scores == {0: (0, 8), 1: (7, 0)}
    sec = {r.reply_id: r for r in M.parsed_sections(df).collect()}
    assert sec[0].summary == "**" and sec[0].verdict == "Hire"
    assert sec[0].strengths == "SQL\n✅ more ticks"
    assert sec[1].verdict == "Unknown"
    cats = {r.reply_id: dict(r.scores) for r in M.category_scores(df).collect()}
    assert cats == {0: {}, 1: {"Python": 6.0, "Teamwork": -1.5}}


def make_docx(paragraphs):
    body = "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paragraphs)
    xml = ('<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
           f"<w:body>{body}</w:body></w:document>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def test_extraction_by_type(spark):
    # File contents below are made up for the test.
    files = spark.createDataFrame([
        (1, "a.b.DOCX", make_docx(["Jane Roe", "", "Skills"]), ts("2024-01-01 00:00")),
        (2, "plain.txt", "﻿line one\r\nline two".encode("utf-8"), ts("2024-01-01 00:00")),
        (3, "noext", b"", ts("2024-01-01 00:00")),
        (4, "bad.md", b"\xff\xfe bad", ts("2024-01-01 00:00")),
        (5, "broken.docx", b"PK\x03\x04 truncated", ts("2024-01-01 00:00")),
        (6, "scan.Pdf", b"%PDF-1.4 ...", ts("2024-01-01 00:00")),
        (7, "empty.docx", b"", ts("2024-01-01 00:00")),
    ], RESUME_FILES)
    rows = {r.file_id: r for r in D.extract_texts(files).collect()}
    assert rows[1].extension == "docx" and rows[1].text == "Jane Roe\n\nSkills" and rows[1].error is None
    assert rows[2].text == "﻿line one\r\nline two"
    assert (rows[3].extension, rows[3].text, rows[3].error) == ("", "", None)
    for bad in (4, 5, 6, 7):
        assert rows[bad].text is None and rows[bad].error
    with_pdf = {r.file_id: r for r in D.extract_texts(files, lambda b: "page1" + "page2").collect()}
    assert with_pdf[6].text == "page1page2"


def test_pairs_and_prompts(spark, sf001):
    resumes = P.resume_text_extraction(spark, sf001).where(F.col("text").isNotNull())
    jds = P.job_descriptions(spark, sf001)
    pairs = P.candidate_pairs(spark, sf001)
    assert pairs.count() == resumes.count() * jds.count()
    texts = {r.file_id: r.text for r in resumes.collect()}
    for r in pairs.collect():
        assert r.resume_text == texts[r.resume_file_id]
    prompts = P.build_prompts(spark, sf001).collect()
    jd_text = {r.jd_id: r.jd_text for r in jds.collect()}
    for p in prompts:
        positions = [p.prompt.index(s.split(" (")[0]) for s in M.SECTIONS]
        assert positions == sorted(positions)
        tail = f"--- JOB DESCRIPTION ---\n{jd_text[p.jd_id]}\n\n--- RESUME ---\n{texts[p.resume_file_id]}\n"
        assert p.prompt.endswith(tail)


def test_a_broken_run_keeps_its_replies(spark, scratch):
    prompts = spark.range(50).select(F.col("id").alias("resume_file_id"), F.lit(1).cast("long").alias("jd_id"), F.concat(F.lit("prompt "), "id").alias("prompt"))
    calls = scratch + "/calls"

    def scorer(prompt):  # stands in for a paid model; it leaves a line per call
        with open(calls, "a") as f:
            f.write(prompt + "\n")
        if prompt == "prompt 7":
            raise ValueError("refused")
        return "reply to " + prompt

    class Lost(BaseException):
        """A task that dies, unlike a call that fails."""

    def dying(prompt):
        if prompt == "prompt 30":
            raise Lost()
        return scorer(prompt)

    with pytest.raises(Exception):
        P.answer_prompts(spark, prompts, dying, scratch + "/replies", partitions=2, group=3)
    kept = spark.read.parquet(scratch + "/replies").count() if os.path.exists(scratch + "/replies/_SUCCESS") else 0
    before = len(open(calls).read().split("\n")) - 1
    assert before - kept <= 2 * 3 * 3  # about one round
    for _ in range(2):
        P.answer_prompts(spark, prompts, scorer, scratch + "/replies", partitions=2, group=3)
    rows = {r.resume_file_id: r for r in spark.read.parquet(scratch + "/replies").collect()}
    assert len(rows) == 50 == spark.read.parquet(scratch + "/replies").count()
    assert rows[7].error == "ValueError: refused" and rows[30].raw_output == "reply to prompt 30"
    assert len(open(calls).read().split("\n")) - 1 == before + 50 - kept


def test_score_pairs_with_scorer(spark, sf0001, scratch):
    def scorer(prompt):
        if "--- RESUME ---\n\n" in prompt:
            raise RuntimeError("empty resume")
        return f"🎯 Match Score: {len(prompt) % 100}"

    stored = P.score_pairs(spark, sf0001, scorer, scratch + "/s", partitions=4).collect()
    assert len(stored) == P.build_prompts(spark, sf0001).count()
    assert all((r.raw_output is None) != (r.error is None) for r in stored)


def test_run_keeps_pairs_without_a_reply(spark, sf001, scratch):
    def scorer(prompt):
        if len(prompt) % 2:
            raise RuntimeError("no answer")
        return "🎯 Match Score: 70"

    for given in (scorer, None):
        rows = P.resume_match_run(spark, sf001, given, f"{scratch}/{given is None}").collect()
        assert len(rows) == P.candidate_pairs(spark, sf001).count()
        failed = [r for r in rows if r.raw_output is None]
        assert 0 < len(failed) < len(rows)
        assert all(r.error and r.resume and r.match_score is None and r.verdict is None for r in failed)
        assert all(r.error is None and r.match_score is not None for r in rows if r.raw_output is not None)


def test_results_round_trip_and_ranks(spark, sf001, scratch):
    written = P.match_results_from_replies(spark, sf001, scratch + "/json")
    direct = P.match_results(spark, sf001)
    assert written.count() == direct.count()
    assert written.exceptAll(direct).count() == 0
    results = direct.toPandas()
    ordered = results.sort_values(["match_score", "jd_id", "resume_file_id"],
                                  ascending=[False, True, True]).reset_index(drop=True)
    ranked = P.rank_matches(spark, sf001).orderBy("rank").toPandas()
    assert list(ranked["rank"]) == list(range(1, len(ordered) + 1))
    assert list(ranked["resume_file_id"]) == list(ordered["resume_file_id"])
    assert list(ranked["jd_id"]) == list(ordered["jd_id"])
    board = P.match_leaderboard(spark, sf001).toPandas()
    for jd, group in results.groupby("jd_id"):
        best = group.sort_values(["match_score", "resume_score", "resume_file_id"],
                                 ascending=[False, False, True]).head(3)
        got = board[board.jd_id == jd].sort_values("rank")
        assert list(got.resume_file_id) == list(best.resume_file_id)
    looked = P.match_lookup(spark, sf001).toPandas()
    labels = (ordered["resume"] + " ➝ " + ordered["job_description"])
    firsts = ordered.assign(label=labels).drop_duplicates("label")
    assert set(looked.label) == set(firsts.label)
    for _, row in firsts.iterrows():
        assert looked[looked.label == row.label].iloc[0].resume_file_id == row.resume_file_id


def test_reply_quality(spark, sf001):
    replies = P.replies_of(spark, sf001).toPandas()
    report = {r.model: r for r in P.reply_quality_report(spark, sf001).collect()}
    for model, g in replies.groupby("model"):
        row = report[model]
        assert row.replies == g.reply_id.nunique()
        assert row.failed == g.raw_output.isna().sum()
        assert row.pairs == len(g.groupby(["resume_file_id", "jd_id"]))
        sizes = g.groupby(["resume_file_id", "jd_id"]).reply_id.nunique()
        assert row.retried_pairs == (sizes > 1).sum()


def test_job_description_rules(spark):
    # Postings below are made up for the test.
    posts = spark.createDataFrame([
        (1, "a", "paste", "    text \n", None, None, None, ts("2024-01-01 00:00")),
        (2, "b", "paste", " \t ", None, None, None, ts("2024-01-01 00:00")),
        (3, "c", "url", None, "u", 200, "<p>x</p>", ts("2024-01-01 00:00")),
        (4, "d", "url", None, "u", 404, "<p>x</p>", ts("2024-01-01 00:00")),
        (5, "e", "fax", "text", None, None, None, ts("2024-01-01 00:00")),
    ], JOB_POSTINGS)
    rows = {r.jd_id: r.jd_text for r in D.job_descriptions(posts).collect()}
    assert rows == {1: "text", 3: "<p>x</p>"}


def test_read_text_documents(spark, scratch):
    import os
    from ledgerline.sources.documents import read_text_documents
    folder = os.path.join(scratch, "jds")
    os.makedirs(folder)
    # Job descriptions below are made up for the test.
    texts = {"analyst.txt": "Data analyst\n\nSQL, Python\n", "intern.txt": "Intern — ML\r\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {r.name: r.text for r in read_text_documents(spark, folder).collect()}
    assert got == texts


def test_strict_sections(spark):
    # Reply below is made up for the test.
    text = ("**🎯 Match Score: 70**\n\n**📝 3-line Summary**\nStrong analyst.\nKnows SQL.\n\n"
            "**✅ Strengths**\n- SQL\n\n**🚨 Gaps**\n- Spark\n\n**📢 Final Verdict:** Interview")
    df = reply_frame(spark, [text])
    loose = M.parsed_sections(df).first()
    strict = M.parsed_sections(df, strict=True).first()
    assert loose.summary == "**"
    assert strict.summary == "Strong analyst.\nKnows SQL."
    assert strict.strengths == "- SQL" and strict.weaknesses == "- Spark"
    assert strict.verdict == loose.verdict == "** Interview"


def test_category_columns(spark, sf0001):
    table = P.category_score_table(spark, sf0001).collect()
    scores = {(r.resume_file_id, r.jd_id): dict(r.scores) for r in P.match_results(spark, sf0001).select(
        "resume_file_id", "jd_id", R.category_scores(F.col("raw_output")).alias("scores")).collect()}
    assert len(table) == len(scores) > 0
    for row in table:
        named = {c: row[c.lower().replace(" ", "_")] for c in P.CATEGORIES}
        assert {k: v for k, v in named.items() if v is not None} | row.other_scores == scores[row.resume_file_id, row.jd_id]


def test_results_as_json_array(spark, scratch):
    import json
    import os
    os.makedirs(scratch + "/arr")
    # Result rows below are made up for the test.
    rows = [{"resume_file_id": 1, "jd_id": 2, "resume": "a ➝ b", "job_description": "x",
             "match_score": 70, "resume_score": 8, "summary": "s\nt", "strengths": "",
             "weaknesses": None, "verdict": "Hire 🎯", "raw_output": "r"}]
    with open(scratch + "/arr/results.json", "w", encoding="utf-8") as f:
        json.dump(rows, f, ensure_ascii=False)
    back = P.read_results(spark, scratch + "/arr", json_array=True).collect()
    assert [r.asDict() for r in back] == rows
