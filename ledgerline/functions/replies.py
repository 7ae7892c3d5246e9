"""Parse model replies: scores, sections and the markdown score table, as column expressions.

Patterns run in Java's regex engine with flags chosen to behave like the
usual Python reading of them: ``s`` lets ``.`` cross lines, ``d`` makes ``$``
treat only a line feed as a line end, and ``U`` makes ``\\s`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.columns import WHITESPACE, strip_ws

# Headings a section runs up to: a line feed followed by an ASCII capital or one
# of these emoji.  Strengths does not stop at its own ✅, weaknesses not at 🚨.
SECTION_STOPS = "💡🔎🎯✅🚨🛠🏅📋🧠✨📢"

MATCH_SCORE = r"🎯 Match Score: ([0-9]+)"
RESUME_SCORE = r"🎓 Resume Score: ([0-9]+)"


def _section(heading: str, stops: str) -> str:
    return r"(?sdU)" + heading + r"\s*:?(.+?)(?=\n[A-Z" + stops + r"]|$)"


SUMMARY = _section("📝 3-line Summary", SECTION_STOPS)
STRENGTHS = _section("✅ Strengths", SECTION_STOPS.replace("✅", ""))
WEAKNESSES = _section("🚨 Weaknesses", SECTION_STOPS.replace("🚨", ""))
VERDICT = r"(?sdU)📢 (?:Final )?Verdict\s*:?(.+)"

# A markdown table line '| name | value |' whose value is a signed decimal number.
# White space is any but a line feed.
SCORE_LINE = (r"(?mdU)^[\s&&[^\n]]*\|[^|\n]*\|[\s&&[^\n]]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
              r"[\s&&[^\n]]*\|[\s&&[^\n]]*$")
SCORE_CELLS = r"(?U)^\s*\|([^|\n]*)\|\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\|"


def score(text: Column, pattern: str) -> Column:
    """Integer after the marker; 0 when the marker with a digit is absent."""
    digits = F.regexp_extract(text, pattern, 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def section(text: Column, pattern: str, default: str) -> Column:
    """First match of a section pattern, stripped; ``default`` when absent."""
    return F.when(text.rlike(pattern), strip_ws(F.regexp_extract(text, pattern, 1))).otherwise(
        F.lit(default))


def match_score(text: Column) -> Column:
    return score(text, MATCH_SCORE)


def resume_score(text: Column) -> Column:
    return score(text, RESUME_SCORE)


# Strict parsing: a section ends only at the next known heading, which may be
# bold-wrapped or indented, so bold headings and capitalised lines parse.
HEADINGS = "🎯🎓📝✅🚨🛠🏅📋📊🧠✨📢💡🔎"


def _strict(heading: str) -> str:
    return (r"(?sdU)" + heading + r"[^\n]*?\**\s*:?\**[ \t]*(.+?)"
            r"(?=\n[ \t]*\**[ \t]*[" + HEADINGS + r"]|$)")


STRICT_SUMMARY = _strict("📝 3-line Summary")
STRICT_STRENGTHS = _strict("✅ Strengths")
STRICT_WEAKNESSES = _strict("🚨 (?:Weaknesses|Gaps)")


def summary(text: Column, strict: bool = False) -> Column:
    return section(text, STRICT_SUMMARY if strict else SUMMARY, "")


def strengths(text: Column, strict: bool = False) -> Column:
    return section(text, STRICT_STRENGTHS if strict else STRENGTHS, "")


def weaknesses(text: Column, strict: bool = False) -> Column:
    return section(text, STRICT_WEAKNESSES if strict else WEAKNESSES, "")


def verdict(text: Column) -> Column:
    return section(text, VERDICT, "Unknown")


def category_scores(text: Column) -> Column:
    """Map of category name to score from the reply's '| name | value |' lines; first line wins."""
    lines = F.regexp_extract_all(text, F.lit(SCORE_LINE), 0)
    entries = F.transform(lines, lambda line: F.struct(
        F.btrim(F.regexp_extract(line, SCORE_CELLS, 1), F.lit(WHITESPACE + "*")).alias("key"),
        F.regexp_extract(line, SCORE_CELLS, 2).cast("double").alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    firsts = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.map_from_entries(firsts)
