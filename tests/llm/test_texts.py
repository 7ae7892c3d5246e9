"""Text operators on small rows made for the test: round trips, brute-force counts and held-out accuracy."""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import byte_pair, language_id, licenses, mixing, quality, queries, secret_scan, toxicity, warc
from ledgerline.llm.staging import chosen_by_hash
from ledgerline.llm.toxicity import segments

DOCS = "doc_id long, text string, lang string, source string, score string"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", "kept apart") for k, t in enumerate(texts)], DOCS)


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world's\n\n end ", None, "", "  ", "a<|endoftext|>  b", "né 日本 🎯 12 3/4\t", "ab " * 4000, "Hello  world's\n\n end "]
    rows = {r["doc_id"]: r for r in byte_pair.decode(byte_pair.encode(documents(spark, texts), vocabulary), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    for k, text in enumerate(texts):
        assert list(rows[k]["token_ids"]) == library.encode(text or "", add_special_tokens=False).ids
        assert rows[k]["text"] == (text or "")
    assert byte_pair.encode(documents(spark, texts).limit(0), vocabulary).count() == 0


def test_odd_token_ids_decode_as_described(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    part_of_a_character, letter = 128, 50
    tokens = spark.createDataFrame([(1, [10**6, -1, None, letter], "old"), (2, None, None), (3, [], ""), (4, [part_of_a_character, letter], "")],
                                   "doc_id long, token_ids array<int>, text string")
    assert {r["doc_id"]: r["text"] for r in byte_pair.decode(tokens, vocabulary).collect()} == {1: "S", 2: "", 3: "", 4: "\ufffdS"}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = np.random.default_rng(4)
    kinds = {"aa": ["ba", "bo", "li"], "bb": ["krz", "ski", "wo"]}
    rows = [(k, made_up(rng, kinds[lang], 30), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(k, made_up(rng, kinds[lang], n), lang) for k, (lang, n) in enumerate([("aa", 5), ("bb", 500), ("aa", 50), ("bb", 3)])]
    odd = [(10, None, "aa"), (11, "12 %", None), (12, "", "bb")]
    found = {r["doc_id"]: r for r in language_id.predict(spark.createDataFrame(new + odd, "doc_id long, text string, lang string"), model).collect()}
    assert [found[k]["lang_pred"] for k, *_ in new] == [lang for *_, lang in new]
    assert all((found[k]["lang_pred"], found[k]["score"]) == ("und", 0) for k, *_ in odd)
    # Forward-backward follows a switch inside one text.
    codes = language_id._codes(made_up(rng, kinds["aa"], 20) + " " + made_up(rng, kinds["bb"], 20))
    inside = language_id._forward_backward(language_id._scores(codes, model.weights), np.array([0]), np.array([40]), model.transitions)
    assert (inside.argmax(axis=1) == np.repeat([0, 1], 20)).mean() > 0.9


def test_maximal_segments_match_their_definition():
    rng = np.random.default_rng(6)

    def split(scores, at):
        """The best run, then the same on both sides of it."""
        sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        if not sums or max(sums.values()) <= 0:
            return []
        a, b = max(sums, key=lambda ab: (sums[ab], ab[0] - ab[1]))
        return split(scores[:a], at) + [(at + a, at + b)] + split(scores[b:], at + b)

    for _ in range(50):
        scores = rng.normal(size=14) - 0.2
        assert [(a, b) for a, b, _ in segments(scores)] == split(scores.tolist(), 0)


def test_toxic_passages_are_found_in_new_texts(spark):
    rng = np.random.default_rng(8)
    rude = ["blasted", "wretched", "vilest"]  # stand-ins for abusive words
    def text(toxic):
        words = made_up(rng, ["la", "mi", "to", "re"], 120).split()
        if toxic:
            for at in rng.integers(0, 120, 5):
                words[at] = str(rng.choice(rude))
        return " ".join(words)
    rows = [(k, text(k % 2), k % 2) for k in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    new = [(k, text(k % 2), "x") for k in range(40)] + [(100, None, "x"), (101, "", "x")]
    found = {r["doc_id"]: r for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string, passages string"), model).collect()}
    assert np.mean([(found[k]["score"] >= 0.5) == (k % 2 == 1) for k in range(40)]) > 0.9
    assert found[100]["score"] < 0.5 and found[101]["score"] < 0.5 and not found[100]["passages"]


def test_quality_counts_and_verdicts(spark):
    plain = " ".join(f"word{k}" for k in range(40))
    texts = [f"{plain} {k}" for k in range(30)] + [f"{'## ** '.join(plain.split())}", "a b c", None, "same line here\nsame line here\n \n" + plain, "one two three four five " * 4]
    rows = {r["doc_id"]: r for r in quality.judged(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (rows[k]["n_words"], rows[k]["word_chars"], rows[k]["n_repeat_words"], rows[k]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert all(rows[k]["kept"] for k in range(30)) and rows[33]["kept"]
    assert not any(rows[k]["kept"] for k in (30, 31, 32, 34)) and rows[31]["base_failed"] and not rows[30]["base_failed"]


def test_sources_full_of_junk_are_judged(spark):
    plain = [f"word{k}" for k in range(40)]
    rows = [(source, junk, k) for source, good, bad in (("clean", 60, 0), ("mixed", 20, 10), ("junk", 4, 16)) for junk, n in ((False, good), (True, bad)) for k in range(n)]
    df = spark.createDataFrame([(i, (" ## " if junk else " ").join([*plain, str(k)]), "en", source) for i, (source, junk, k) in enumerate(rows)],
                               "doc_id long, text string, lang string, source string")
    assert {r["doc_id"]: r["kept"] for r in quality.judged(df).collect()} == {i: not junk for i, (_, junk, _) in enumerate(rows)}


def test_secrets_are_found_and_hidden(spark):
    # Made-up credentials.
    texts = ["é🎯 Password: 'hunter2x' and token=abc", "AKIA" + "B7" * 8 + " then " + "0123456789abcdef" * 2, None,
             "key Zk3vQ9xLr7TbW2mNc8Yp5HsD4fGj6KaE", "zzzzzzzzzzzzzzzz1111111111111111", "plain words only"]
    df = documents(spark, texts)
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(df).collect()}
    assert rows == {0: [("assign", 3, 22)], 1: [("access", 0, 20), ("hex", 26, 58)], 2: [], 3: [("random", 4, 36)], 4: [], 5: []}
    hidden = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(df).collect()}
    assert hidden[0] == "é🎯 [secret]' and token=abc" and hidden[1] == "[secret] then [secret]" and hidden[2] is None and hidden[5] == texts[5]


def test_random_strings_without_a_digit_are_told_from_words(spark):
    # Made-up credentials.
    rng = np.random.default_rng(11)
    capitals = [chr(c) for c in range(65, 91)]
    keys = ["".join(rng.choice(letters, n)) for n in (16, 20, 24, 40) * 25 for letters in (capitals, capitals + [c.lower() for c in capitals])]
    words = ["InternationalBusinessMachines", "gettingStartedWithSession", "CONSTITUTIONALISATION", "ACKNOWLEDGEMENTS", "RESPONSIBILITIES",
             "getElementsByTagName", "JavaScriptObjectNotation", "UNCHARACTERISTICALLY", "myCompany/someProject", "StackOverflowError",
             "internationalisation", "Rechtsschutzversicherung"]
    rows = secret_scan.find_secrets(documents(spark, [f"a {t} b" for t in keys + words])).collect()
    found = {r["doc_id"] for r in rows if [s["kind"] for s in r["secrets"]] == ["random"]}
    assert len([k for k in found if k < len(keys)]) >= 0.95 * len(keys)
    assert len([k for k in found if k >= len(keys)]) <= 0.1 * len(words)


def test_ordinary_names_are_not_taken_for_secrets(spark):
    rng = np.random.default_rng(12)
    words = ("summer python http iphone annual profile upload customer order invoice monthly total release backup network garden kitchen league "
             "weather forecast holiday budget mountain river bridge station airport ticket window listener factory builder provider").split()
    names = ["summer2024collection", "python3standardlibrary", "windows10professional", "http2serverconfiguration", "iphone13promaxcase",
             "MyClassNameVersion2Factory", "report/2019/annual-summary"]
    while len(names) < 240:
        a, b, c = (str(w) for w in rng.choice(words, 3))
        year = str(rng.integers(1, 2030))
        forms = [a + year + b + c, f"{a}_{b}_{c}_{year}", f"{a}-{b}-{year}", a.title() + b.title() + c.title() + year, a + b.title() + c.title(), f"{a}/{year}/{b}-{c}"]
        names += [x for x in [forms[rng.integers(6)]] if len(x) >= 16]
    # Made-up credentials.
    small, digits = [chr(c) for c in range(97, 123)], list("0123456789")
    alphabets = [small + digits, small + [c.upper() for c in small] + digits, [c.upper() for c in small] + list("234567")]
    keys = ["".join(rng.choice(alphabets[k % 3], n)) for k in range(40) for n in (20, 24, 32)]
    found = {r["doc_id"] for r in secret_scan.find_secrets(documents(spark, [f"a {t} b" for t in names + keys])).collect() if r["secrets"]}
    assert len([k for k in found if k < len(names)]) <= 0.05 * len(names)
    assert len([k for k in found if k >= len(names)]) >= 0.95 * len(keys)
    assert not secret_scan.find_secrets(documents(spark, [f"a {t} b" for t in names[:7]])).where(F.size("secrets") > 0).count()


def test_hiding_secrets_keeps_columns_of_any_name(spark):
    df = documents(spark, ["password=made-up-1", None]).withColumns({"secrets": F.lit(1), "row_key": F.lit(2), "row": F.lit(3), "n_chars": F.length("text")})
    hidden = secret_scan.redact_secrets(df)
    assert hidden.columns == df.columns
    assert {(r["text"], r["n_chars"], r["secrets"], r["row_key"], r["row"]) for r in hidden.collect()} == {("[secret]", 8, 1, 2, 3), (None, None, 1, 2, 3)}


def test_mixing_reaches_the_target_weights(spark):
    rows = [(k, "t", "a" if k % 4 else None) for k in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, {"a": 1.0, None: 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 4000) < 350 and abs(counts[None] - 4000) < 350
    copies = Counter(r["n"] for r in mixed.where("source is null").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    assert abs(copies[2] / 2000 - 2 * np.exp(-2)) < 0.05  # a Poisson distribution with mean 2
    assert mixed.columns == df.columns
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_licenses_are_named(spark):
    lines = ["Hello there, good day", "Released under the MIT License.", "text\nLicensed under CC BY-NC 4.0.", None, "the licence of poets"]
    plain = [f"the day was long and {k} of us walked to the river" for k in range(60)]
    df = documents(spark, lines + plain)
    rows = {r["doc_id"]: [s["family"] for s in r["licenses"]] for r in licenses.find_licenses(df, licenses.train(df)).collect()}
    assert {k: v for k, v in rows.items() if v} == {1: ["MIT"], 2: ["CC"]} and len(rows) == len(lines + plain)


def test_wrapped_licenses_are_named_once(spark):
    notice = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n")
    texts = [notice, f"Good day\n\n{notice}#\n# Released under the MIT License.\nReleased under the MIT License.\n", "Released under\nthe MIT\nLicense.", "Released under the\n\nfirst moon"]
    plain = [f"the day was long and {k} of us walked to the river" for k in range(60)]
    df = documents(spark, texts + plain)
    rows = {r["doc_id"]: [s["family"] for s in r["licenses"]] for r in licenses.find_licenses(df, licenses.train(df)).collect()}
    assert {k: v for k, v in rows.items() if v} == {0: ["GPL"], 1: ["GPL", "MIT", "MIT"], 2: ["MIT"]}


@pytest.mark.parametrize("segment", [100, 1 << 20])
def test_archives_give_back_the_pages(spark, scratch, segment):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c", "short"), (4, "x", "short"), (5, "y", None), (None, None, "z")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment_bytes=segment)
    rows = {r["record_id"].split(":")[2]: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert len(rows) == len(pages) and all(r["complete"] for r in rows.values())
    assert rows["1"]["record_type"] == "revisit" and rows["1"]["refers_to"].split(":")[2] == "2"
    assert rows["1"]["payload_length"] == len(long.encode())
    for page_id, _, html in pages[1:]:
        assert bytes(rows["" if page_id is None else str(page_id)]["payload"]).decode() == (html or "")


def test_revisits_match_their_definition(spark, scratch):
    """Through the query: ids of any sign, sizes and digests of whole payloads, and the choice of the response."""
    rng = np.random.default_rng(9)
    bodies = ["é" * 500, "x" * 999, "x" * 1000, "y\r\n\r\n" * 9000, "", None]
    pages = {int(k): bodies[int(rng.integers(len(bodies)))] for k in rng.permutation(np.arange(-30, 30))}
    spark.createDataFrame([(k, f"http://{k}", h, "x") for k, h in pages.items()], "page_id long, url string, html string, digest string").repartition(4).write.parquet(f"{scratch}/pages.parquet")
    data = {k: (h or "").encode() for k, h in pages.items()}
    newest = {d: max(k for k in data if data[k] == d) for d in data.values() if len(d) >= 1000}
    expected = {k: (len(d), hashlib.sha1(d).hexdigest(), *(("revisit", newest[d]) if newest.get(d, k) != k else ("response", None))) for k, d in data.items()}
    rows = queries.archived_pages(spark, scratch).collect()
    assert {r["page_id"]: tuple(r[1:]) for r in rows} == expected and len(rows) == 60


def test_archives_are_gzip_files(spark, scratch):
    pages = [(k, "http://a", f"page {k} " * 50) for k in range(5)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    data, = (bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{scratch}/w").select("content").collect())
    text = gzip.decompress(data)
    assert text.count(b"WARC-Type: response") == 5 and text.endswith(b"\r\n\r\n") and data.count(b"\x1f\x8b\x08") >= 5
    kept = [s for s in warc._segments(data[:-40])]  # cut inside the last record
    assert len(kept) == 5 and kept[-1][-1] is None and all(s[-1] for s in kept[:-1])
    assert [s[-1] for s in warc._segments(text)] == [s[-1] for s in warc._segments(data)]


def test_broken_framing_and_missing_segments(spark, scratch):
    assert warc.dechunked(b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.dechunked(b"9\r\nabc\r\n0\r\n\r\n") is None and warc.dechunked(b"zz\r\n") is None
    lost = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Segment-Number: 1\r\nContent-Length: 3\r\n\r\nabc"
    spark.createDataFrame([(lost,)], "value string").write.option("lineSep", "\r\n\r\n").text(f"{scratch}/w")
    row = warc.read_archives(spark, f"{scratch}/w").first()
    assert row["record_id"] == "<a>" and not row["complete"] and row["payload"] is None


def test_sample_of_each_group_equals_a_plain_sort_by_hash(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("kind"))
    hashes = sorted((r["h"], r["doc_id"], r["kind"]) for r in rows.withColumn("h", F.xxhash64("doc_id")).collect())
    expected = {i for kind in ("rare", "hot") for i in [i for _, i, k in hashes if k == kind][:40]}
    assert sorted(r["doc_id"] for r in chosen_by_hash(rows, "kind", 40).collect()) == sorted(expected)
