"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Texts are split into words once.  Each block of texts keeps its word order as
compact positions, its distinct words are encoded after grouping the words of
all blocks, and the ids return to the block to be put in place by position.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.session import ship_package

#: Characters of text that one block gathers before its words are sent off.
BLOCK_CHARS = 8_000_000
#: The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class _Slots(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary, parsed once per Python process rather than once per group of words."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splitter(specials: list[str]):
    """A function from a text to its words, special tokens standing alone."""
    if not specials:
        return WORDS.findall
    pattern = re.compile("(" + "|".join(map(re.escape, specials)) + ")")

    def split(text: str) -> list[str]:
        if not any(s in text for s in specials):
            return WORDS.findall(text)
        parts = pattern.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORDS.findall(part))]

    return split


def _blocks(batches: Iterator[pa.RecordBatch], specials: list[str]) -> Iterator[tuple[str, list, np.ndarray, np.ndarray, list[str]]]:
    """Blocks of documents: key, ids, words per document, word slots in order, and the words by slot.

    The key names the partition, the block's place in it and its words, so
    that positions never meet the words of other texts.
    """
    split, task, n = _splitter(specials), TaskContext.get().partitionId(), 0
    slots, ids, orders, size = _Slots(), [], [], 0

    def done():
        words = list(slots)
        key = f"{task}-{n}-{xxhash.xxh3_64_hexdigest(chr(0).join(words).encode())}"
        return key, ids, np.array([len(o) for o in orders], np.uint32), np.concatenate(orders), words

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            words = split(text)
            ids.append(doc_id)
            orders.append(np.fromiter(map(slots.__getitem__, words), np.uint32, len(words)))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield done()
                n += 1
                slots, ids, orders, size = _Slots(), [], [], 0
    if ids:
        yield done()


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _numbers(values: np.ndarray) -> bytes:
    """Numbers below 2**32, byte by byte with high bytes together, packed."""
    return _packed(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _from_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unpacked(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and sizes, one after another."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _special_tokens(vocabulary: str) -> list[str]:
    return [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Token ids of each text: ``doc_id`` and ``token_ids`` (array of int), one row per input row.

    With ``packed``, the column ``packed_ids`` holds them once more as a binary of little-endian
    unsigned 32-bit numbers, as training loaders map them.

    ``tokenizer_file`` is a byte-level BPE vocabulary of the tokenizers
    library; it is read on the driver.  Ids equal those of its ``encode``
    without added special tokens; special tokens spelled out in a text become
    their ids.  Null and empty texts have no tokens.  Other columns are
    ignored.  ``docs`` is read twice and must give the same rows in the same
    order, as stored tables do; a difference raises an error.
    """
    ship_package(docs.sparkSession)
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = _special_tokens(vocabulary)
    texts = docs.select("doc_id", "text")
    doc_type = pa.int64()
    kind = docs.schema["doc_id"].dataType.simpleString()

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, ids, lengths, order, _ in _blocks(batches, specials):
            yield pa.record_batch(
                [pa.array([key]), pa.array([ids], pa.list_(doc_type)), pa.array([_numbers(lengths)], pa.binary()),
                 pa.array([_numbers(order)], pa.binary())], ["block", "doc_ids", "lengths", "word_order"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, _, found in _blocks(batches, specials):
            found = [w.encode() for w in found]
            bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in found), np.int64, len(found))
            slots = np.argsort(bucket, kind="stable")
            parts = [x for x in np.split(slots, np.flatnonzero(np.diff(bucket[slots])) + 1) if len(x)]
            # No UTF-8 text has the byte 0xff.
            yield pa.record_batch(
                [pa.array([key] * len(parts), pa.string()), pa.array([bucket[x[0]] for x in parts], pa.int64()),
                 pa.array([_numbers(np.diff(x, prepend=0)) for x in parts], pa.binary()),
                 pa.array([_packed(b"\xff".join([found[k] for k in x])) for x in parts], pa.binary())],
                ["block", "bucket", "slots", "words"])

    def encode_bucket(table: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(vocabulary)
        distinct = _Slots()
        uses = [np.fromiter(map(distinct.__getitem__, _unpacked(x.as_py()).split(b"\xff")), np.int64) for x in table["words"]]
        every, ids = [w.decode() for w in distinct], []
        for k in range(0, len(every), 10_000):
            ids += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(every[k:k + 10_000], add_special_tokens=False)]
        sizes = np.array([len(x) for x in ids], np.int64)
        flat, starts = np.concatenate(ids), np.cumsum(sizes) - sizes
        return pa.table([table["block"], table["slots"], pa.array([_numbers(sizes[x]) for x in uses], pa.binary()),
                         pa.array([_numbers(_runs(flat, starts[x], sizes[x])) for x in uses], pa.binary())],
                        ["block", "slots", "sizes", "ids"])

    def in_place(order: pa.Table, encoded: pa.Table) -> pa.Table:
        changed = ValueError("the documents changed between two reads; store them before encoding")
        if len(order) != 1:
            raise changed
        row = order.to_pylist()[0]
        lengths, slots = _from_numbers(row["lengths"]), _from_numbers(row["word_order"])
        gather = lambda name: [_from_numbers(x.as_py()) for x in encoded[name]] or [np.zeros(0, np.uint32)]
        at = np.concatenate([np.cumsum(x, dtype=np.int64) for x in gather("slots")])
        if len(slots) and int(slots.max()) + 1 != len(at):
            raise changed
        found, flat = np.concatenate(gather("sizes")).astype(np.int64), np.concatenate(gather("ids"))
        sizes, starts = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        sizes[at], starts[at] = found, np.cumsum(found) - found
        tokens = _runs(flat, starts[slots], sizes[slots]).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[slots])])
        offsets = ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
        columns = {"doc_id": pa.array(row["doc_ids"], doc_type),
                   "token_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32()))}
        if packed:
            columns["packed_ids"] = pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
        return pa.table(columns)

    encoded = (texts.mapInArrow(words, "block string, bucket long, slots binary, words binary")
               .groupBy("bucket").applyInArrow(encode_bucket, "block string, slots binary, sizes binary, ids binary"))
    return (texts.mapInArrow(orders, f"block string, doc_ids array<{kind}>, lengths binary, word_order binary")
            .groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(in_place, f"doc_id {kind}, token_ids array<int>{', packed_ids binary' if packed else ''}"))


def _pieces(vocabulary: str) -> list[bytes]:
    """The bytes of each id.  Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
    content = json.loads(vocabulary)
    by_id = {i: bytes(as_byte[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in content.get("added_tokens", [])}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``text``, the pieces of ``token_ids`` in order, to the columns of ``tokens``.

    Each id is looked up in the vocabulary, a table of fixed size that every
    task holds.  Special tokens are spelled out.  Null ids give an empty text;
    ids outside the vocabulary give nothing; bytes that form no character
    become U+FFFD.  A column ``text`` of ``tokens`` is replaced.
    """
    pieces = _pieces(Path(tokenizer_file).read_text(encoding="utf-8"))
    # One literal that the planner splits once; a literal per piece would take long to send.
    by_id = F.split(F.lit(" ".join(x.hex() for x in pieces)), " ")
    joined = F.array_join(F.transform("token_ids", lambda i: F.get(by_id, i)), "")
    return tokens.withColumn("text", F.make_valid_utf8(F.unhex(F.coalesce(joined, F.lit(""))).cast("string")))
