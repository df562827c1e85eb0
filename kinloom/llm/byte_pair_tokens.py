"""Byte-level BPE encoding and decoding of whole corpora, each distinct word encoded once.

1. Each task splits its texts into words by the vocabulary's pattern. A block of a few thousand texts keeps
   its distinct words once, and each text as the positions' references to them.
2. The blocks' words are shuffled by a hash of the word, so that all copies of a word meet. There
   it is encoded once, whatever the number of its occurrences, and its ids go back to the blocks.
3. A block joins the ids to its references and so puts every text together again by position.

Only distinct words and compressed references travel; a word that makes up a third of the corpus
is one row per block. Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are split into words before merging, as published with this kind of vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 8 << 20


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 bytes, space, id), by any path Spark can read.

    A vocabulary has a fixed number of entries, so it fits the driver and every task.
    """
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    content = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = content.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(content)
    try:
        data = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def _pack(numbers: np.ndarray | list[int]) -> bytes:
    """32-bit numbers, compressed byte plane by byte plane."""
    planes = np.asarray(numbers).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 5)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(documents: DataFrame, split: str, buckets: int | None = None) -> DataFrame:
    """Rows of whole blocks of texts: with ``buckets`` their distinct words, otherwise their references.

    References number a block's words by falling frequency. Both calls must see the same blocks, so a block's name
    has a digest of its contents.
    """

    def words(name: str, slots: dict, order: np.ndarray) -> pa.RecordBatch:
        every, parts = list(slots), defaultdict(list)
        for rank, i in enumerate(order.tolist()):
            parts[crc32(word := every[i].encode()) % buckets].append((rank, word))
        rows = [(name, home, _pack(np.diff([r for r, _ in part], prepend=0)), _pack([len(w) for _, w in part]),
                 zstandard.compress(b"".join([w for _, w in part]), 5)) for home, part in parts.items()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["block", "bucket", "ranks", "sizes", "words"])

    def block(start: str, ids: list, refs: list, slots: dict) -> Iterator[pa.RecordBatch]:
        counts, refs = np.array([len(r) for r in refs]), np.concatenate(refs)
        order = np.argsort(-np.bincount(refs, minlength=len(slots)), kind="stable")
        name = f"{start}-{crc32(refs.tobytes(), crc32(repr(ids).encode()))}"
        if buckets is None:
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([ids], pa.list_(pa.int64())), pa.array([_pack(counts)], pa.binary()),
                                              pa.array([_pack(rank[refs])], pa.binary())], ["block", "ids", "counts", "refs"])
        elif slots:
            yield words(name, slots, order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, number = regex.compile(split).findall, count()
        start = lambda: f"{TaskContext.get().partitionId()}-{next(number)}"
        ids, refs, slots, size = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(key)
                refs.append(np.fromiter(map(slots.__getitem__, find(text or "")), np.uint32))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield from block(start(), ids, refs, slots)
                    ids, refs, slots, size = [], [], defaultdict(count().__next__), 0
        if ids:
            yield from block(start(), ids, refs, slots)

    return documents.mapInArrow(run, "block string, ids array<bigint>, counts binary, refs binary" if buckets is None else
                                "block string, bucket long, ranks binary, sizes binary, words binary")


def encode(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
           split: str = SPLIT) -> DataFrame:
    """(id, n_tokens, ids) for each row; ``ids`` are little-endian unsigned 32-bit numbers.

    No special tokens are made: their strings in a text are ordinary text. A NULL or empty text has no
    tokens. Repeated rows and ids, and NULL ids, give a row each. ``documents`` is read twice, once for the
    words and once for their positions, and must give the same rows in the same partitions, as stored tables do.
    """
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    made: list[tiktoken.Encoding] = []

    def encode_bucket(table: pa.Table) -> pa.Table:
        if not made:
            made.append(tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={}))
        encode_word, known, lengths, tokens = made[0].encode_ordinary, {}, [], []
        for sizes, data in zip(table.column("sizes").to_pylist(), table.column("words").to_pylist(), strict=True):
            ends, data, found = np.cumsum(_unpack(sizes)).tolist(), zstandard.decompress(data), []
            for start, end in zip([0, *ends], ends):
                word = data[start:end]
                if word not in known:
                    known[word] = encode_word(word.decode())
                found.append(known[word])
            lengths.append(_pack([len(t) for t in found]))
            tokens.append(_pack([i for t in found for i in t]))
        return table.select(["block", "ranks"]).append_column("lengths", pa.array(lengths, pa.binary())).append_column(
            "tokens", pa.array(tokens, pa.binary()))

    def reassemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        if not texts.num_rows:
            raise ValueError("the documents changed between two reads; store them first")
        row, unpacked = texts.to_pylist()[0], lambda name: [_unpack(x) for x in words.column(name).to_pylist()] or [np.zeros(0, np.uint32)]
        rank, size, tokens = np.concatenate([np.cumsum(x) for x in unpacked("ranks")]), np.concatenate(unpacked("lengths")), np.concatenate(unpacked("tokens"))
        start, length = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        start[rank], length[rank] = np.cumsum(size, dtype=np.int64) - size, size
        refs, found, at = _unpack(row["refs"]), [], 0
        for n in _unpack(row["counts"]).tolist():
            mine = refs[at:at + n]
            many = length[mine]
            first = np.repeat(start[mine] - np.cumsum(many) + many, many)
            found.append(tokens[first + np.arange(len(first))].astype("<u4").tobytes())
            at += n
        return pa.table({"id": pa.array(row["ids"], pa.int64()), "n_tokens": pa.array([len(t) // 4 for t in found], pa.int64()),
                         "ids": pa.array(found, pa.binary())})

    words = _blocks(rows, split, buckets).groupBy("bucket").applyInArrow(encode_bucket, "block string, ranks binary, lengths binary, tokens binary")
    encoded = _blocks(rows, split).groupBy("block").cogroup(words.groupBy("block")).applyInArrow(reassemble, "id long, n_tokens long, ids binary")
    return encoded.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of each row's ids in place of ``ids_column``.

    Each batch joins its ids with the token-byte table. NULL ids give empty bytes; an id that the
    vocabulary lacks is an error.
    """
    names = [c for c in encoded.columns if c != ids_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        table = pa.array(table, pa.binary())
        for batch in batches:
            texts = []
            for ids in batch.column(len(names)).to_pylist():
                found = table.take(pa.array(np.frombuffer(ids or b"", "<u4")))
                if found.null_count:
                    raise ValueError("an id has no token")
                _, ends, data = found.buffers()
                last = int(np.frombuffer(ends, np.int32)[len(found)]) if len(found) else 0
                texts.append(data.slice(0, last).to_pybytes() if last else b"")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], [*names, to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema)
    return encoded.select(*names, ids_column).mapInArrow(run, f"{schema}, `{to}` binary")
