"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  Pieces are packed by
first-fit decreasing: longest first, each into the first sequence with room.
A tournament tree over the free room finds that sequence in logarithmic time.
Random groups of documents are packed independently, so the work spreads.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Bytes of text whose pieces are packed together when they carry their ids, which take up to a few times as much.
GROUP_BYTES = 8 << 20
#: How the vocabulary's byte-pair encoding splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An end marker inside a text is one token of its own.
MARKER, MARKER_ID = "<|endoftext|>", 50256
SPACES = re.compile(r"\s\s")


class ChunkIds(dict):
    """Little-endian 32-bit ids of the text chunks between single spaces, encoded when first met."""

    def __init__(self, encoding: tiktoken.Encoding, most: int = 300_000):
        super().__init__()
        self.encoding, self.most = encoding, most

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = self.plain(" " + chunk)
        return ids

    def plain(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids := self.encoding.encode_ordinary(text))}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  A token never spans a single space between words, only starts with it."""
        if MARKER in text:
            return struct.pack("<I", MARKER_ID).join(map(self.encode, text.split(MARKER)))
        if SPACES.search(text):
            return self.plain(text)
        if len(self) > self.most:
            self.clear()
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


@functools.cache
def shared_chunk_ids(ranks_file: str) -> ChunkIds:
    """One store for all tasks that a worker process runs."""
    return ChunkIds(load_encoding(ranks_file))


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(text: Column, ranks_file: str, with_ids: bool = False) -> Column:
    """Array column of a text's pieces: (start, length, ids_crc32, doc_tokens[, ids]).

    A document's ids are those of its whole text, then the end id; a null text
    counts as empty.  Cuts fall on multiples of the sequence length.
    """
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    fields += [("ids", pa.binary())] * with_ids
    kind = "array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long" + ",ids:binary" * with_ids + ">>"
    end, step = np.array([END_ID], "<u4").tobytes(), 4 * SEQUENCE_TOKENS

    def pieces(texts: pa.Array) -> pa.Array:
        chunks, out = shared_chunk_ids(ranks_file), []
        for text in texts:
            ids = chunks.encode(text.as_py() or "") + end
            cut = [(at // 4, ids[at:at + step]) for at in range(0, len(ids), step)]
            out.append([(at, len(part) // 4, zlib.crc32(part), len(ids) // 4) + (part,) * with_ids for at, part in cut])
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(pieces, kind)(text)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, its bin and offset there.

    ``tree[1]`` is the root of a binary tree whose leaves are the bins' free
    room and whose inner nodes hold the larger child; going left wherever the
    left child has room ends at the first bin that fits.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths >= room).sum())  # these take a bin each
    bins[order[:full]] = np.arange(full)
    leaves = 1 << max(len(lengths) - full - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    for i in order[full:].tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[i], offsets[i] = full + node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            larger = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == larger:
                break
            tree[node] = larger
    return bins, offsets


def pack(pieces: DataFrame, documents: int, group_documents: int = 20_000, seed: int = 5, dealt_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    ``documents`` is about how many documents there are; groups of about
    ``group_documents`` of them, dealt by a hash of the columns ``dealt_by`` and the seed, are packed each on its own.
    """
    groups = max(1, math.ceil(documents / group_documents))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(np.asarray(rows["length"]), SEQUENCE_TOKENS)
        ids = (np.asarray(rows["pack_group"]).astype(np.int64) << 32) + bins
        return rows.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    group = F.pmod(F.xxhash64(*dealt_by, F.lit(seed)), F.lit(groups)).cast("int")
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(
        place, f"{kinds}, `sequence_id` long, `offset` long")


def packed_pieces(docs: DataFrame, ranks_file: str, with_ids: bool = False) -> DataFrame:
    """Every piece of every document of (doc_id, text) with its place in a sequence.

    With ids, groups are bounded by their bytes, and pieces are dealt one by
    one, so that neither a long document nor a frequent id fills a group.
    """
    # The outer form: for the plain one, the planner would encode each text once more to look for empty arrays.
    pieces = docs.select("doc_id", token_pieces(F.col("text"), ranks_file, with_ids).alias("pieces")).selectExpr("doc_id", "inline_outer(pieces)")
    if not with_ids:
        return pack(pieces, docs.count())
    documents, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    group = min(20_000, max(1, documents * GROUP_BYTES // max(size, 1)))
    return pack(pieces, documents, group, dealt_by=("doc_id", "start", "ids_crc32"))


def vocabulary_file() -> str:
    """The byte-level vocabulary's rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_file())
