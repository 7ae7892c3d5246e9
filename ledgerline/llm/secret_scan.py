"""Secrets in texts: known forms, and strings that pass a battery of randomness tests and are unlike ordinary names."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

#: Known forms.  A run of hexadecimal digits or of an access key's characters is taken whole.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that may be encoded: one alphabet, with a letter, and with a digit or in capitals that no word has.
ENCODED = r"[A-Za-z0-9+/_-]{16,}"
UNLIKE_WORDS = "[0-9]|[a-z][A-Z]|^[A-Z]+$"
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
#: Ordinary words as names in code, paths and links are made of.  Texts that have few words of their own are judged by these.
ORDINARY = """
the people of this country and their government have made a number of changes that will help children learn about
history language science music and the world a user can change the name or password of an account open the settings
page select a file from the list then save or delete it before the next update each class has a method that returns the
value of its parameter and writes an error message when the server request fails or the object is not valid this version
includes new functions for the default configuration of windows images buttons tables documents products and reports by
project type and date international business companies develop technology products services research education health
energy transport quality management and public information
"""
#: How often a letter, a digit and a sign follow each of them in such names.
FOLLOWING = {"letter": (0.93, 0.03, 0.04), "digit": (0.25, 0.65, 0.10), "sign": (0.90, 0.08, 0.02)}
#: Encodings by what their strings look like, the narrowest first, with their alphabets in order.
#: Those without a digit are apart, so that long words are only compared with their like.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    "capitals": ("^[A-Z]+$", LOWER),
    "letters": ("^[^0-9]+$", LOWER.upper() + LOWER + "+/"),
    "base32": ("^[A-Z2-7]+$", LOWER + "234567"),
    "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER),
    "base64": ("^.*$", LOWER.upper() + LOWER + DIGITS + "+/"),
}


def _spans(pattern: str) -> Column:
    """Start, end and string of each match of ``pattern`` in ``text``, counted in code points."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    length = lambda parts: F.aggregate(parts, F.lit(0), lambda n, part: n + F.length(part))
    spans = F.transform(found, lambda m, k: F.struct(
        (length(F.slice(between, 1, k + 1)) + length(F.slice(found, 1, k))).alias("start"), m.alias("found")))
    none = F.expr("cast(array() as array<struct<start:int,found:string>>)")
    return F.when(F.col("text").rlike(pattern), spans).otherwise(none)


def _tail(z: Column) -> Column:
    """Two-sided tail of the normal distribution, to about one part in a hundred."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def _by_encoding(value) -> Column:
    """``value`` of the name and alphabet of the string's encoding."""
    found = F.lit(None)
    for name, (_, letters) in ENCODINGS.items():
        found = F.when(F.col("encoding") == name, value(name, letters)).otherwise(found)
    return found


def _randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``encoding`` and ``p``, the chance that a random string in it is as irregular as ``found``.

    ``p`` is the least of three tests, times three: chi-squared uniformity over
    the alphabet, runs of its lower and upper half, and the correlation of neighbours.
    """
    encoding = F.lit(None)
    for name, (form, _) in reversed(ENCODINGS.items()):
        encoding = F.when(F.col("found").rlike(form), name).otherwise(encoding)
    plain = F.when(F.col("encoding").isin("base64", "letters"), F.translate("found", "-_", "+/")).otherwise(F.lower("found"))
    values = F.expr("transform(filter(split(plain, ''), c -> c != ''), c -> cast(locate(c, alphabet) - 1 as double))")
    squares = F.expr("aggregate(sequence(0, k - 1), 0D, (a, i) -> a + power(size(filter(v, x -> x = i)), 2))")
    pairs = F.expr("zip_with(slice(v, 1, size(v) - 1), slice(v, 2, size(v) - 1), (a, b) -> named_struct('a', a, 'b', b))")
    return (
        tokens.withColumn("encoding", encoding).withColumn("alphabet", _by_encoding(lambda _, letters: F.lit(letters))).withColumn("plain", plain)
        .withColumn("k", F.length("alphabet")).withColumn("v", values).withColumn("n", F.size("v").cast("double"))
        .withColumn("pairs", pairs).withColumn("mean", F.expr("aggregate(v, 0D, (a, x) -> a + x) / n"))
        .withColumn("spread", F.expr("aggregate(v, 0D, (a, x) -> a + power(x - mean, 2))"))
        .withColumn("upper", F.expr("cast(size(filter(v, x -> x >= k / 2)) as double)"))
        .withColumn("runs", F.expr("1D + size(filter(pairs, x -> (x.a >= k / 2) != (x.b >= k / 2)))"))
        .withColumn("mixed", F.expr("2 * upper * (n - upper)"))
        .withColumn("z_uniform", (F.col("k") / F.col("n") * squares - F.col("n") - (F.col("k") - 1))
                    / F.sqrt(2 * (F.col("k") - 1) * (F.col("n") - 1) / F.col("n")))
        .withColumn("z_runs", F.expr(
            "coalesce(try_divide(runs - 1 - mixed / n, sqrt(greatest(mixed * (mixed - n), 0) / (n * n * (n - 1)))), 9D)"))
        .withColumn("z_serial", F.expr(
            "coalesce(try_divide(aggregate(pairs, 0D, (a, x) -> a + (x.a - mean) * (x.b - mean)), spread) * sqrt(n), 9D)"))
        .withColumn("p", F.least(F.lit(1.0), 3 * F.least(
            _tail(F.greatest("z_uniform", F.lit(0.0))), _tail(F.col("z_runs")), _tail(F.col("z_serial"))))))


def _letter_pairs(texts: Column, docs: DataFrame) -> dict[str, float]:
    """How often each of the 676 pairs of letters occurs in words of 2 to 15 letters that are no part of a longer string."""
    words = (docs.select(F.explode(F.split(F.lower(texts), "[^a-z0-9+/_-]+")).alias("word")).where(F.col("word").rlike("^[a-z]{2,15}$"))
             .groupBy("word").agg(F.count("*").alias("n")))
    pairs = words.select("n", F.explode(F.expr("transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")).alias("pair"))
    return {r["pair"]: float(r["n"]) for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()}


def _ordinary_bits(counts: dict[str, float]) -> list[float]:
    """Logarithms of how likely each sign follows each in ordinary names: 26 letters, then any digit, then any other sign."""
    total = sum(counts.values()) + 26
    share = [(sum(counts.get(a + b, 0) for a in LOWER) + 1) / total for b in LOWER]
    bits = []
    for kind, after in [("letter", a) for a in LOWER] + [("digit", None), ("sign", None)]:
        letter, digit, sign = FOLLOWING[kind]
        seen = [counts.get(after + b, 0) if after else 0 for b in LOWER]
        bits += [log2(letter * (n + 12 * s) / (sum(seen) + 12)) for n, s in zip(seen, share)] + [log2(digit), log2(sign)]
    return bits


def _ordinariness(tested: DataFrame, models: list[dict[str, float]]) -> DataFrame:
    """Adds ``p_ordinary``, a bound on the chance that an ordinary name looks as random as ``found``.

    That is how much likelier the string is as an ordinary name than as a random one, by the pairs of letters of the
    model that suits it best.  Among ordinary names, a ratio below ``p`` has at most the chance ``p``.
    """
    codes = F.expr(f"transform(filter(split(translate(lower(found), '123456789+/_', '000000000---'), ''), c -> c != ''), c -> locate(c, '{LOWER}0-') - 1)")

    def random_bits(_: str, letters: str) -> Column:
        """Logarithms of the chance of a letter in either case, any digit and any other sign in random strings."""
        both = 2 if letters.lower() != letters else 1
        digits, signs = sum(c in DIGITS for c in letters), sum(c in "+/" for c in letters)
        return F.lit([log2(x / len(letters)) for x in (both, max(digits, 1), max(signs, 1))])

    pairs = F.expr("zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (a, b) -> named_struct('at', 28 * a + b + 1, 'kind', greatest(b - 24, 1)))")

    def ratio(bits: list[float]) -> Column:
        return F.aggregate("code_pairs", F.lit(0.0), lambda total, x: total + F.element_at(F.lit(bits), x["at"]) - F.element_at("random_bits", x["kind"]))

    return (tested.withColumn("codes", codes).withColumn("code_pairs", pairs).withColumn("random_bits", _by_encoding(random_bits))
            .withColumn("p_ordinary", F.least(F.lit(1.0), F.pow(F.lit(2.0), F.greatest(*[ratio(_ordinary_bits(m)) for m in models])))))


def _cuts(tested: DataFrame, p: str, rate: float) -> DataFrame:
    """The largest step of ``p`` per encoding and length up to which a share of at most ``rate`` is found wrongly.

    Benjamini-Hochberg on counts per tenth of a decade: (strings tested) * p / (strings with as small a p) stays within the rate.
    """
    steps = tested.groupBy("encoding", "band", F.col(p).alias("step")).agg(F.count("*").alias("n"))
    sums = (steps.alias("a").join(steps.alias("b"), ["encoding", "band"]).groupBy("encoding", "band", "a.step")
            .agg(F.sum("b.n").alias("tested"), F.sum(F.when(F.col("b.step") <= F.col("a.step"), F.col("b.n"))).alias("below")))
    return (sums.where(F.col("tested") * F.pow(F.lit(10.0), F.col("step") / 10) <= rate * F.col("below"))
            .groupBy("encoding", "band").agg(F.max("step").alias(f"{p}_cut")))


def find_secrets(docs: DataFrame, false_discoveries: float = 0.05) -> DataFrame:
    """Secrets in each whole text: ``doc_id`` and ``secrets``, one row per input row.

    ``secrets`` lists structs of ``start``, ``end`` (code points, the end
    excluded), ``rank`` and ``kind``, by start and rank: ``assign`` (a
    credential's name and value), ``access`` (an access key id), ``hex`` (24 or
    more hexadecimal digits) and ``random``, strings that are in none of the
    others, pass the randomness tests and are unlike ordinary names.  These have letters and digits, or
    letters that are all capitals or have one after a small letter; others without a digit are taken as words.

    Strings are tested against others of their encoding and length.  Within each such class, those
    reported contain a share of at most ``false_discoveries`` ordinary names, and those thrown out as
    irregular a tenth of that share of random ones.  What is ordinary is learned from the letter pairs
    of all texts, beside those of ``ORDINARY``.  Short keys among very many names may therefore stay unreported.
    Null and empty texts have no secrets.  Reads ``doc_id`` and ``text`` only.
    """
    as_spans = lambda rank, kind, spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (s["start"] + F.length(s["found"])).alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")))
    assign = F.filter(_spans(ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], VALUE, 1)) >= 6)
    encoded = F.filter(_spans(ENCODED), lambda s: s["found"].rlike(UNLIKE_WORDS) & s["found"].rlike("[A-Za-z]"))
    scanned = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"),
                F.concat(as_spans(0, "assign", assign), as_spans(1, "access", _spans(ACCESS)), as_spans(2, "hex", _spans(HEX))).alias("known"),
                encoded.alias("encoded")), "secret-spans")
    tokens = (scanned.select("row", "known", F.explode("encoded").alias("t"))
              .withColumn("end", F.expr("t.start + length(t.found)"))
              .where(~F.exists("known", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("t.start"))))
              .select("row", "t.start", "end", "t.found"))
    step = lambda p: F.ceil(10 * F.log10(F.greatest(p, F.lit(1e-300))))
    ordinary, own = _letter_pairs(F.lit(ORDINARY), docs.sparkSession.range(1)), _letter_pairs(F.col("text"), docs)
    models = [ordinary, {pair: ordinary.get(pair, 0) + own.get(pair, 0) for pair in ordinary | own}]
    tested = staged(_ordinariness(_randomness(tokens), models).select(
        "row", "start", "end", "encoding", F.floor(F.log2("n") * 2).alias("band"), step("p").alias("regular"), step("p_ordinary").alias("ordinary")), "tested-strings")
    random = (tested.join(_cuts(tested, "regular", false_discoveries / 10), ["encoding", "band"], "left").where("regular_cut is null or regular > regular_cut")
              .join(_cuts(tested, "ordinary", false_discoveries), ["encoding", "band"]).where("ordinary <= ordinary_cut")
              .groupBy("row").agg(F.collect_list(F.struct("start", "end", F.lit(3).alias("rank"), F.lit("random").alias("kind"))).alias("random")))
    every = F.concat("known", F.coalesce("random", F.expr("cast(array() as array<struct<start:int,end:int,rank:int,kind:string>>)")))
    ordered = F.expr("array_sort(every, (a, b) -> case when a.start < b.start then -1 when a.start > b.start then 1 "
                     "when a.rank < b.rank then -1 when a.rank > b.rank then 1 else 0 end)")
    return (scanned.join(random, "row", "left").withColumn("every", every)
            .select("doc_id", ordered.alias("secrets")))


def redact_secrets(docs: DataFrame, false_discoveries: float = 0.05, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets become one mark.

    Other columns stay, a null text stays null, and ``n_chars``, where there is one, counts the new text.
    """
    key = F.struct("doc_id", F.xxhash64("text"))
    found = (find_secrets(docs.select(key.alias("doc_id"), "text"), false_discoveries)
             .where(F.size("secrets") > 0).dropDuplicates(["doc_id"]).toDF("found_key", "secrets"))
    rebuilt = F.expr(
        f"""aggregate(secrets, named_struct('out', '', 'at', 0), (a, s) -> case when s.end <= a.at then a when s.start < a.at
        then named_struct('out', a.out, 'at', s.end) else named_struct('out',
        concat(a.out, substring(row.text, a.at + 1, s.start - a.at), '{mark}'), 'at', s.end) end,
        a -> concat(a.out, substring(row.text, a.at + 1, length(row.text) - a.at)))""")
    # Whole rows are kept in one column, so that none of theirs can clash with those made here.
    joined = docs.select(F.struct(*docs.columns).alias("row"), key.alias("row_key")).join(found, F.col("row_key").eqNullSafe(F.col("found_key")), "left")
    hidden = joined.withColumn("text", F.when(F.col("secrets").isNotNull(), rebuilt).otherwise(F.col("row.text")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("secrets").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
