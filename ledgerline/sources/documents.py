"""Resume files to text, and job postings to job-description texts.

Plain-text files are decoded inside the JVM (a byte-for-byte cast, checked
for valid UTF-8).  Only DOCX archives, and PDF files when an extractor is
supplied, go through Python, in ``mapInPandas`` batches.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.functions.columns import strip_ws
from ledgerline.session import ship_package

EXTRACTED = StructType([
    StructField("file_id", LongType()), StructField("file_name", StringType()),
    StructField("extension", StringType()), StructField("text", StringType()),
    StructField("error", StringType()),
])

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def docx_text(content: bytes) -> str:
    """Paragraphs of word/document.xml in document order, runs concatenated, joined by line feeds."""
    if not content:
        raise ValueError("empty docx file")
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        root = ElementTree.fromstring(archive.read("word/document.xml"))
    paragraphs = []
    for para in root.iter(f"{_W}p"):
        paragraphs.append("".join(t.text or "" for t in para.iter(f"{_W}t")))
    return "\n".join(paragraphs)


def file_extension(name: str = "file_name"):
    """Lower-cased text after the last '.', or '' when the name has no dot."""
    col = F.col(name)
    return F.when(F.instr(col, ".") > 0, F.lower(F.substring_index(col, ".", -1))).otherwise(F.lit(""))


def extract_texts(files: DataFrame, pdf_extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """One row per file: (file_id, file_name, extension, text, error); failures become error rows."""
    staged = files.select("file_id", "file_name", file_extension().alias("extension"), "content")
    raw = F.col("content").cast("string")
    plain = staged.where(~F.col("extension").isin("docx", "pdf")).select(
        "file_id", "file_name", "extension",
        F.when(F.is_valid_utf8(raw), raw).alias("text"),
        F.when(~F.is_valid_utf8(raw), F.lit("invalid UTF-8")).alias("error"))

    def convert(batches):
        for pdf in batches:
            out = []
            for fid, name, ext, content in zip(pdf["file_id"], pdf["file_name"], pdf["extension"],
                                               pdf["content"]):
                text, error = None, None
                try:
                    if ext == "docx":
                        text = docx_text(bytes(content))
                    elif pdf_extractor is None:
                        error = "no pdf extractor"
                    elif not content:
                        error = "empty pdf file"
                    else:
                        text = pdf_extractor(bytes(content))
                except Exception as exc:  # an unreadable file becomes an error row
                    text, error = None, f"{type(exc).__name__}: {exc}"
                out.append((fid, name, ext, text, error))
            yield pd.DataFrame(out, columns=EXTRACTED.fieldNames())

    ship_package(files.sparkSession)
    binary = staged.where(F.col("extension").isin("docx", "pdf")).mapInPandas(convert, EXTRACTED)
    return plain.unionByName(binary)


def job_descriptions(postings: DataFrame) -> DataFrame:
    """Pasted texts stripped and kept when non-blank; fetched pages kept on HTTP 200, as stored."""
    pasted = strip_ws("text")
    text = (F.when(F.col("mode") == "paste", pasted)
            .when((F.col("mode") == "url") & (F.col("http_status") == 200), F.col("html")))
    keep = (((F.col("mode") == "paste") & pasted.isNotNull() & (pasted != ""))
            | ((F.col("mode") == "url") & (F.col("http_status") == 200)))
    return postings.where(keep).select("jd_id", "title", "mode", text.alias("jd_text"))


def read_text_documents(spark, path: str) -> DataFrame:
    """One row per UTF-8 text file under ``path`` (a folder or glob): (name, text).

    Each file is read whole and byte for byte (the text reader would drop a
    final line break); ``name`` is the file name without its folder.
    """
    df = spark.read.format("binaryFile").load(path)
    return df.select(F.col("_metadata.file_name").alias("name"),
                     F.col("content").cast("string").alias("text"))
