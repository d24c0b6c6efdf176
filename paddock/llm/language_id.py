"""Language identification by compression.

Each language is represented by a raw-content zstandard dictionary: passages
of known texts of that language.  A text is compressed, block by block, with
every dictionary; the language whose dictionary leaves the fewest bytes wins.
For a few words whole bytes are too coarse: there the bytes that the text adds
to many short passages of each language are averaged.  Where two languages
compress a text almost equally well, the text is rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import held_out, read_table

UNKNOWN = "und"
BLOCK_BYTES = 4096
SHORT_PASSAGE, MOST_PASSAGES = 512, 256
WORD_SIGN = re.compile(r"[^\W\d_]")  # letters, and signs such as ½ that count as numbers


def language_passages(docs: DataFrame, slots: int = 256, passage_chars: int = 1024) -> dict[str, bytes]:
    """Dictionary content of each language found in ``docs``.

    The sample is bounded: of the documents of a language that hash into one
    of ``slots`` slots, the one with the smallest hash gives one passage of at
    most ``passage_chars`` characters from a hashed place in its text.  Rows
    without a language or text teach nothing.  The sample is the same on every
    run.  Languages come in order of their number of documents, largest first.
    """
    row = docs.select(
        F.col("lang"), F.col("text"), F.xxhash64("doc_id", "text").alias("h")
    ).where("lang is not null and length(text) > 0")
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1
    picked = (
        row.select("lang", F.pmod("h", F.lit(slots)).alias("slot"), "h",
                   F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("passage"))
        .groupBy("lang", "slot")
        .agg(F.min(F.struct("h", "passage")).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("lang", "slot", "first.passage", "n")
        .collect()
    )
    found: dict[str, list[tuple[int, str]]] = {}
    sizes: dict[str, int] = {}
    for lang, slot, passage, n in picked:
        found.setdefault(lang, []).append((slot, passage))
        sizes[lang] = sizes.get(lang, 0) + n
    order = sorted(found, key=lambda lang: (-sizes[lang], lang))
    return {lang: "\n".join(p for _, p in sorted(found[lang])).lower().encode() for lang in order}


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in WORD_SIGN.finditer(text))


def compressed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Bytes that the whole text takes with each dictionary, compressed in blocks."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def short_passages(content: bytes, plain: zstandard.ZstdCompressor) -> list[tuple[bytes, int]]:
    """Passages from all over a dictionary's content, each with its compressed size."""
    step = max(SHORT_PASSAGE, len(content) // MOST_PASSAGES)
    cut = [content[i:i + SHORT_PASSAGE] + b"\n" for i in range(0, max(len(content) - SHORT_PASSAGE, 0) + 1, step)]
    return [(passage, len(plain.compress(passage))) for passage in cut]


def added_bytes(text: bytes, passages: list[tuple[bytes, int]], plain: zstandard.ZstdCompressor) -> float:
    """Bytes that the text adds to a passage, on average, so fractions of a byte count."""
    return sum(len(plain.compress(passage + text)) - size for passage, size in passages) / len(passages)


def language_classifier(passages: dict[str, bytes], margin: float = 0.003, level: int = 5) -> Callable[[Column], Column]:
    """A column function: text -> struct(lang, score, rejected).

    ``score`` is the share of the winner when every byte saved doubles a
    language's weight.  ``rejected`` marks texts whose runner-up is within
    ``margin`` of the winner's size (measured in fractions of a byte where the
    margin is less than one byte), and those without a letter (null and
    empty texts too), which get the language ``und`` and score 0.  Ties go
    to the language that comes first in ``passages``.  Letter case plays no part.
    """
    names = list(passages)
    ready: list[zstandard.ZstdCompressor] = []  # built by each worker: compressors can't be shipped
    plain: list[zstandard.ZstdCompressor] = []
    short: list[list[tuple[bytes, int]]] = []

    def ranked(sizes: list[float]) -> tuple[list[int], float, bool]:
        order = sorted(range(len(names)), key=sizes.__getitem__)
        best = sizes[order[0]]
        return order, best, len(names) > 1 and sizes[order[1]] - best < margin * best

    def classify(texts: pa.Array) -> pa.Array:
        if not ready:
            plain.append(zstandard.ZstdCompressor(level=level, write_content_size=False))
            short.extend(short_passages(passages[name], plain[0]) for name in names)
            for name in names:
                content = zstandard.ZstdCompressionDict(passages[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(level=level)
                ready.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False))
        out = []
        for text in texts:
            text = text.as_py()
            if not names or not text or not has_letter(text):
                out.append((UNKNOWN, 0.0, True))
                continue
            data = text.lower().encode("utf-8", "replace")
            sizes: list[float] = compressed_sizes(data, ready)
            order, best, close = ranked(sizes)
            if close and margin * best < 1:
                sizes = [added_bytes(data, own, plain[0]) for own in short]
                order, best, close = ranked(sizes)
            out.append((names[order[0]], 1 / sum(math.pow(2, max(best - s, -60)) for s in sizes), close))
        lang, score, rejected = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    def column(text: Column) -> Column:
        return F.arrow_udf(classify, "lang string, score double, rejected boolean")(text)

    return column


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 4)
    classify = language_classifier(language_passages(docs.where(~out)))
    return docs.select("doc_id", out.alias("held_out"), classify(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
