"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Two tokenizations of a text cover the same bytes. Wherever both have a token end, they are cut into groups, and within a
group every token of the one is linked with every token of the other. Nearly all groups hold one token each, with the
same bytes. Such a link needs no pair: an array made beforehand names the second vocabulary's id for each
id of the first, and how many documents hold the link is counted in a vector as long as the vocabulary. Only the links of
irregular groups are counted as pairs of ids, in a shuffle that each block of texts enters once per pair.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.byte_pair_tokens import SPLIT
from kinloom.llm.token_files import byte_characters
from kinloom.session import written

# Characters of text in a block, and those that are aligned at once.
BLOCK_CHARS, BATCH_CHARS = 4 << 20, 1 << 20
FACTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_tokens(definition: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level tokenizer's JSON definition, without its special tokens."""
    model, byte_of = json.loads(definition), {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of each id of a sentencepiece model; control pieces, which no text gives, have none."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(i: int) -> bytes:
        if pieces.is_byte(i):
            return bytes([int(pieces.id_to_piece(i)[1:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    return [content(i) for i in range(pieces.get_piece_size())]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


class Aligner:
    """Both tokenizers, their tokens' bytes, and the array from ids of the first to same-bytes ids of the second."""

    def __init__(self, first: dict[bytes, int], second: bytes, split: str):
        self.encode_first = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=first, special_tokens={}).encode_ordinary
        self.encode_second = sentencepiece.SentencePieceProcessor(model_proto=second).encode
        self.second = piece_tokens(second)
        self.first: list[bytes] = [b""] * (max(first.values()) + 1)
        for token, i in first.items():
            self.first[i] = token
        # Of ids with the same bytes, the last is the piece; bytes of their own come before the pieces.
        known = {token: i for i, token in enumerate(self.second) if token}
        self.same = np.array([known.get(token, -1) for token in self.first])
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.first, self.second)]
        self.written = [b"%d%b" % (i, end) for tokens, ends in ((self.first, (b",", b"|")), (self.second, (b",", b";")))
                        for i in range(len(tokens)) for end in ends]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a text by both; none where one of them changes the text."""
        if not text:
            return [], []
        a, b, whole = self.encode_first(" " + text), self.encode_second(text), b" " + text.encode()
        same = all(b"".join(map(t.__getitem__, ids)) == whole for t, ids in ((self.first, a), (self.second, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For some texts: (FACTS of each; its groups, written out; then its links: text, first id, second id, how often)."""
        found = [self.tokens(t) for t in texts]
        counts = np.array([[len(a), len(b)] for a, b in found])
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64) for side in zip(*found))
        text = np.repeat(np.arange(len(texts)), counts[:, 0])
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        many_a, many_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        owner = text[np.cumsum(many_a) - 1] if len(ends) else text

        before_a, before_b = np.cumsum(many_a), np.cumsum(many_b) - many_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = 2 * a + (np.diff(group_a, append=-1) != 0)
        order[np.arange(len(b)) + before_a[group_b]] = 2 * (len(self.first) + b) + (np.diff(group_b, append=-1) != 0)
        stops = np.cumsum(counts.sum(axis=1)).tolist()
        groups = [b"".join(map(self.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip([0, *stops], stops)]
        facts = np.column_stack([counts, np.bincount(owner, minlength=len(texts)),
                                 np.bincount(owner, many_a * many_b, len(texts)).astype(np.int64)])

        one = (many_a == 1) & (many_b == 1)
        only_a, only_b = a[one[group_a]], b[one[group_b]]
        # In an irregular group, each id counts once with its number of occurrences, so a long run makes few links.
        key_a, times_a = _sums((group_a * len(self.first) + a)[~one[group_a]], np.ones(int((~one[group_a]).sum()), np.int64))
        key_b, times_b = _sums((group_b * len(self.second) + b)[~one[group_b]], np.ones(int((~one[group_b]).sum()), np.int64))
        at_a, at_b = key_a // len(self.first), key_b // len(self.second)
        begin, partners = np.searchsorted(at_b, at_a), np.searchsorted(at_b, at_a, "right") - np.searchsorted(at_b, at_a)
        left = np.repeat(np.arange(len(key_a)), partners)
        right = np.repeat(begin - np.cumsum(partners) + partners, partners) + np.arange(len(left))
        links = [np.concatenate([owner[one], owner[at_a[left]]]), np.concatenate([only_a, key_a[left] % len(self.first)]),
                 np.concatenate([only_b, key_b[right] % len(self.second)]),
                 np.concatenate([np.ones(len(only_a), np.int64), times_a[left] * times_b[right]])]
        pair, times = _sums((links[0] * len(self.first) + links[1]) * len(self.second) + links[2], links[3])
        return facts, groups, pair // len(self.second) // len(self.first), pair // len(self.second) % len(self.first), pair % len(self.second), times


def align_tokenizers(documents: DataFrame, first: dict[bytes, int], second: bytes, id_column: str = "doc_id", text_column: str = "text",
                     split: str = SPLIT, groups_as: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of ``documents``.

    ``first`` has the token bytes of a byte-level vocabulary, whose ids are its merge order; it encodes a space and the text.
    ``second`` is a sentencepiece model, which puts the space there itself. The count of two ids is the number of rows that hold
    them linked. ``n_links`` is the number of links, ``count_sum`` the sum of their counts, and ``n_best`` how many of them have the
    highest count of their first id. ``groups`` is like ``a1,a2|b1;a3|b2,b3``, or what ``groups_as`` makes of that.

    A NULL or empty text, and one that a tokenizer changes, has no tokens: all numbers are 0 and ``groups`` is ''. Repeated rows and ids,
    and NULL ids, count and return as rows of their own. Other columns are ignored.
    """
    key = documents.schema[id_column].dataType.simpleString()
    width = len(piece_tokens(second))
    vocabulary = max(first.values()) + 1

    def block(name: str, aligner: Aligner, ids: list, parts: list) -> pa.RecordBatch:
        facts, groups, text, a, b, times = zip(*parts)
        starts = np.cumsum([0] + [len(f) for f in facts])
        text = np.concatenate([t + s for t, s in zip(text, starts)])
        a, b, times = np.concatenate(a), np.concatenate(b), np.concatenate(times)
        plain = aligner.same[a] == b
        pairs, which, rows = np.unique((a * width + b)[~plain], return_inverse=True, return_counts=True)
        held = [np.bincount(text[s], minlength=starts[-1]) for s in (plain, ~plain)]
        # Plain links name the first id, the others their pair's place in the block.
        numbers = [np.concatenate(facts).ravel(), *held, a[plain], times[plain], which, times[~plain], np.bincount(a[plain], minlength=vocabulary), pairs, rows]
        packed = [_packed(n) for n in numbers]
        groups = [groups_as(g) if g else "" for some in groups for g in some]
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{name}-{crc32(packed[0])}"]), pa.array([ids]), pa.array([groups]), *(pa.array([p], pa.binary()) for p in packed)], names)

    stored = ["facts", "n_plain", "n_other", "plain", "plain_times", "other", "other_times", "plain_rows", "pairs", "pair_rows"]
    names = ["block", "ids", "groups", *stored]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, ids, parts, texts, size, waiting = Aligner(first, second, split), count(), [], [], [], 0, 0
        name = lambda: f"{TaskContext.get().partitionId()}-{next(number)}"
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                ids.append(i.as_py())
                texts.append(text.as_py())
                waiting += len(texts[-1] or "")
                if waiting >= BATCH_CHARS:
                    parts.append(aligner.align(texts))
                    size, waiting, texts = size + waiting, 0, []
                if size >= BLOCK_CHARS:
                    yield block(name(), aligner, ids, parts)
                    ids, parts, size = [], [], 0
        if texts:
            parts.append(aligner.align(texts))
        if parts:
            yield block(name(), aligner, ids, parts)

    blocks = written(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"block string, ids array<{key}>, groups array<string>, {', '.join(f'{s} binary' for s in stored)}"), "alignment")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += _unpacked(data)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["a", "rows"])

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, pairs, rows in zip(*(c.to_pylist() for c in batch.columns)):
                pairs = _unpacked(pairs)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(pairs)), pa.array(np.arange(len(pairs))), pa.array(pairs), pa.array(_unpacked(rows))],
                                                 ["block", "place", "pair", "rows"])

    plain_rows, best = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
    for row in blocks.select("plain_rows").mapInArrow(add_up, "a long, rows long").groupBy("a").agg(F.sum("rows").alias("rows")).collect():
        plain_rows[row["a"]] = row["rows"]
    pairs = blocks.select("block", "pairs", "pair_rows").mapInArrow(list_pairs, "block string, place long, pair long, rows long")
    counts = written(pairs.groupBy("pair").agg(F.sum("rows").alias("count")), "pair-counts")
    for row in counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("count").alias("best")).collect():
        best[row["a"]] = row["best"]
    best = np.maximum(best, plain_rows)

    def finish(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        of = {s: _unpacked(row[s]) for s in stored if s in row}
        rows = np.empty(len(of["pairs"]), np.int64)
        rows[pairs.column("place").to_numpy()] = pairs.column("count").to_numpy()
        count_sum, n_best = np.zeros(len(row["ids"]), np.int64), np.zeros(len(row["ids"]), np.int64)
        for kind, a, many in (("plain", of["plain"], plain_rows[of["plain"]]), ("other", of["pairs"][of["other"]] // width, rows[of["other"]])):
            text, times = np.repeat(np.arange(len(count_sum)), of[f"n_{kind}"]), of[f"{kind}_times"]
            np.add.at(count_sum, text, times * many)
            np.add.at(n_best, text, np.where(many == best[a], times, 0))
        return pa.Table.from_arrays([texts.column("ids").combine_chunks().flatten(), *map(pa.array, of["facts"].reshape(-1, len(FACTS)).T), pa.array(n_best),
                                     pa.array(count_sum), pa.array(row["groups"], pa.string())], ["id", *FACTS, "n_best", "count_sum", "groups"])

    known = pairs.select("block", "place", "pair").join(counts, "pair").select("block", "place", "count")
    kept = blocks.drop("plain_rows", "pair_rows")
    facts = ", ".join(f"{f} long" for f in [*FACTS, "n_best", "count_sum"])
    found = kept.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(finish, f"id {key}, {facts}, groups string")
    return found.withColumnRenamed("id", id_column)
