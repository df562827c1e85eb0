"""Token ids in binary files with a shared zstandard dictionary.

Each document's ids are compressed on their own, so one short document can be read without its
neighbours; a dictionary trained on a bounded sample of id arrays makes up for the lost context. A file is

    "KTOK1\\n" | 32-byte SHA-256 of the dictionary | one frame per document | index | length of the index (8 bytes)

The index holds, per document, its id, the end of its frame and its number of tokens (64-bit each). Files
follow each other in ascending order of document ids.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinloom.llm.files import make_folder, open_store, read_range
from kinloom.session import written

MAGIC = b"KTOK1\n"
HEAD = len(MAGIC) + 32
NO_ID = -(1 << 63)
CACHED_WORDS, LONGEST_CACHED, AT_ONCE = 500_000, 40, 2000
_MARK_AFTER_WORD = re.compile(r"([A-Za-z])([.,]) ")


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others, in order, are the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}
    return [others.get(b, chr(b)) for b in range(256)]


class SpacedEncoder:
    """Encodes texts with a tokenizer whose tokens span neither a space nor a letter and a mark, caching frequent words.

    Between two spaces the ids depend on nothing outside, so a word is encoded once and looked up
    after that. Special tokens' strings in a text count as ordinary text.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.kind = "<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[str, bytes] = {}
        # Words of letters need no splitting, so where that holds they go to the tokenizer's model at once.
        self.letters = dict(enumerate(byte_characters()))
        probe = ["Word", "another", "Über"]
        self.direct = [i for w in probe for i in self._whole([w])[0]] == [i for ids in self._letters(probe) for i in ids]

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[list[int]]:
        joined, find = " ".join(words), self.tokenizer.model.tokenize
        normal = (self.tokenizer.normalizer.normalize_str(joined) if self.tokenizer.normalizer else joined).split(" ")
        written = " ".join(normal).encode().decode("latin-1").translate(self.letters).split(self.letters[32])
        # Lower case can turn a letter into a letter and a mark.
        return [[t.id for t in find(w)] if n.isalpha() else self._whole([word])[0] for word, n, w in zip(words, normal, written, strict=True)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.direct and w.isalpha()]
        others = list(set(words).difference(plain))
        for some, encode in ((plain, self._letters), (others, self._whole)):
            for i in range(0, len(some), AT_ONCE):
                part = some[i:i + AT_ONCE]
                found = encode(part)
                data = np.fromiter(chain.from_iterable(found), self.kind).tobytes()
                ends = np.cumsum([len(ids) for ids in found]) * np.dtype(self.kind).itemsize
                self.known.update((w, data[i:j]) for w, i, j in zip(part, [0, *ends.tolist()], ends.tolist(), strict=False))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Serialised ids of each text, closed by the end id."""
        split = [_MARK_AFTER_WORD.sub(r"\1 \2 ", (t or "").replace("\n", " ")).split(" ") for t in texts]
        used = set().union(*split)
        self._learn(list(used.difference(self.known)))
        found = [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]
        if len(self.known) > CACHED_WORDS:  # what is in use now is likely to come again
            self.known = {w: self.known[w] for w in used if len(w) <= LONGEST_CACHED}
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, end_id: int) -> SpacedEncoder:
    """One encoder per process, so that its tasks share the tokenizer's memory and the words it has learnt."""
    return SpacedEncoder(tokenizer, end_id)


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int, sample: int = 2000, size: int = 112_640,
                     longest: int = 20_000) -> bytes:
    """A zstandard dictionary from at most ``sample`` texts of up to ``longest`` characters, chosen by hash.

    Hashes are compared first, so only the chosen texts come to the driver.
    """
    chance = F.xxhash64("id", "text")
    hashed = documents.where(F.length("text").between(1, longest)).select(chance.alias("chance"), "text")
    chosen = [r.chance for r in hashed.select("chance").orderBy("chance").limit(sample).collect()]
    rows = hashed.where(F.col("chance") <= chosen[-1]).limit(sample).collect() if chosen else []
    arrays = SpacedEncoder(tokenizer, end_id).encode([r.text for r in sorted(rows)])
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples to train on: their plain content serves
        return b"".join(arrays)[:size] or bytes(8)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write all documents' ids to ``folder``; returns (file, first_id, documents, start) per file.

    ``start`` is the number of ids in all earlier files. A NULL or empty text has the end id only. Rows that
    repeat an id are written each; rows with a NULL id come first, as id NO_ID.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    dictionary = train_dictionary(rows, tokenizer, end_id)
    store, path = open_store(make_folder(folder))
    digest = hashlib.sha256(dictionary).digest()
    with store.open_output_stream(f"{path}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        encoder, name, index, at, ids = shared_encoder(tokenizer, end_id), f"{uuid.uuid4().hex}.tokens", [], 0, 0
        press = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))
        width = np.dtype(encoder.kind).itemsize
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(MAGIC + digest)
            for batch in batches:
                for k in range(0, batch.num_rows, 200):
                    part = batch.slice(k, 200)
                    for key, data in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                        frame = press.compress(data)
                        out.write(frame)
                        at, ids = at + len(frame), ids + len(data) // width
                        index.append((key, at, len(data) // width))
            data = np.array(index, "<i8").tobytes()
            out.write(data + len(data).to_bytes(8, "little"))
        if index:
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": index[0][0], "documents": len(index), "ids": ids, "width": width}])

    # Range partitions in order of ids give files in that order, whatever their number.
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = written(dealt.mapInArrow(run, "file string, first_id long, documents long, ids long, width long"), "token-files")
    before = F.sum("ids").over(Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1))
    return written(files.withColumn("start", F.coalesce(before, F.lit(0))), "token-starts")


class TokenFile:
    """One token file, opened for reading single documents or all of them."""

    def __init__(self, folder: str, name: str, width: int):
        self.store, path = open_store(folder)
        self.path, self.kind = f"{path}/{name}", f"<u{width}"
        size = self.store.get_file_info(self.path).size
        length = int.from_bytes(read_range(self.store, self.path, size - 8, 8), "little")
        self.index = np.frombuffer(read_range(self.store, self.path, size - 8 - length, length), "<i8").reshape(-1, 3)
        head = read_range(self.store, self.path, 0, HEAD)
        with self.store.open_input_file(f"{path}/{head[len(MAGIC):].hex()}.dictionary") as source:
            dictionary = source.read()
        if head[:len(MAGIC)] != MAGIC or hashlib.sha256(dictionary).digest() != head[len(MAGIC):]:
            raise ValueError(f"{name} is not a token file of this dictionary")
        self.expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def read(self, key: int) -> np.ndarray:
        """Ids of one document, by binary search in the index and one range read."""
        row = int(np.searchsorted(self.index[:, 0], key))
        if row == len(self.index) or self.index[row, 0] != key:
            raise KeyError(key)
        start = int(self.index[row - 1, 1]) if row else 0
        return np.frombuffer(self.expand(read_range(self.store, self.path, HEAD + start, int(self.index[row, 1]) - start)), self.kind)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """(id, token ids) of all documents, in order."""
        at = 0
        with self.store.open_input_file(self.path) as source:
            source.seek(HEAD)
            for key, end, _ in self.index.tolist():
                yield key, np.frombuffer(self.expand(source.read(end - at)), self.kind)
                at = end


def read_token_files(files: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the files; ids are little-endian unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for key, ids in TokenFile(folder, row["file"], row["width"]):
                    rows.append((None if key == NO_ID else key, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [id_column, "start", "n_tokens", "ids"])

    parts = max(1, files.count())
    return files.repartition(parts, "file").mapInArrow(run, f"`{id_column}` long, start long, n_tokens long, ids binary")


def read_text_file(spark: SparkSession, path: str) -> str:
    """A small text file, such as a tokenizer's definition, by any path Spark can read."""
    return spark.read.text(path if ":" in path else f"file://{path}", wholetext=True).first().value
