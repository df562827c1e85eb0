"""Exact top-k search by BM25 over a sharded inverted index, with whole texts as queries.

Each task indexes the documents it reads in shards: postings by term, and for every run of ``BLOCK`` documents
the most that a term adds to any of them. Document frequencies and lengths are summed over all shards first, so
scores do not depend on the sharding.

A search skips documents as block-max WAND does. Terms are taken from rare to common until the rest, with their highest
possible scores, cannot lift a document into the best k. Only documents with one of the terms taken can be found, and of
these only such are scored whose block still allows them enough. This is decided for all documents of a shard
at once. The k-th best score found so far carries over from shard to shard.

A task searches several shards for one file of queries and reads both from shared storage, so queries are
not sent to shards and nothing held in memory grows with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinloom.llm.files import open_store
from kinloom.llm.words import LOWER, word_batches
from kinloom.session import delete_scratch, scratch_path

K1, B = 1.2, 0.75
SHARD_CHARS = 32 << 20
BLOCK = 128
# Queries in one file (on average), shards that one task searches for them, and tasks at most.
QUERIES, SHARDS, TASKS = 2048, 8, 20_000
# Postings of the rarest terms that give a first guess of the best documents.
FIRST_LOOK = 2048
# Postings from which a term is added by itself instead of together with others.
LONG_LIST = 512
# Above the rounding error of scores, which are rounded to nine digits.
MARGIN = 1e-8
# Letter case (A-Z) and ASCII punctuation do not matter.
_PLAIN = bytes(32 if chr(LOWER[b]) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else LOWER[b] for b in range(256))


def _terms(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, lengths, text index, term, frequency) for runs of texts; terms are 63-bit hashes."""
    for first, counts, hashes in word_batches([t and t.translate(_PLAIN) for t in texts]):
        owner, term = np.repeat(np.arange(len(counts)), counts), (hashes >> np.uint64(1)).astype(np.int64)
        order = np.lexsort((term, owner))
        owner, term = owner[order], term[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
        yield first, counts, owner[new], term[new], np.diff(new, append=len(term))


def _index(documents: DataFrame) -> DataFrame:
    """One row per shard: its ids and lengths, its terms with their document frequency, and the postings."""

    def shard(number: int, ids: list, lengths: list, parts: list) -> pa.RecordBatch:
        ids, lengths = np.array(ids), np.concatenate(lengths)
        doc, term, frequency = (np.concatenate(p) for p in zip(*parts, strict=True))
        place = np.empty(len(ids), np.int64)
        place[order := np.argsort(ids, kind="stable")] = np.arange(len(ids))
        by_term = np.lexsort((place[doc], term))
        first = np.flatnonzero(np.diff(term[by_term], prepend=-1))
        values = {"shard": f"{TaskContext.get().partitionId()}-{number}", "ids": ids[order], "lengths": lengths[order].astype(np.int32),
                  "terms": term[by_term][first], "counts": np.diff(first, append=len(term)).astype(np.int32),
                  "docs": place[doc][by_term].astype("<i4").tobytes(), "frequencies": frequency[by_term].astype("<i4").tobytes()}
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values.values()], list(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, parts, size, number = [], [], [], 0, 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for first, counts, doc, term, frequency in _terms(texts):
                parts.append((doc + len(ids), term, frequency))
                ids += batch.column(0).slice(first, len(counts)).to_pylist()
                lengths.append(counts)
                size += int(counts.sum()) * 6
                if size >= SHARD_CHARS:
                    yield shard(number, ids, lengths, parts)
                    ids, lengths, parts, size, number = [], [], [], 0, number + 1
        if ids:
            yield shard(number, ids, lengths, parts)

    return documents.mapInArrow(run, "shard string, ids array<bigint>, lengths array<int>, terms array<bigint>, counts array<int>, "
                                     "docs binary, frequencies binary")


def _query_terms(queries: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, doc, term, _ in _terms(batch.column(1).cast(pa.binary()).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(ids[doc + first]), pa.array(term)], ["query", "term"])

    return queries.mapInArrow(run, "query long, term long")


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, start + length), one after another."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


class ShardIndex:
    """The postings of one shard, by term and by document, and each term's highest scores by block of documents."""

    def __init__(self, row: pa.RecordBatch, mean_length: float):
        numbers = lambda name: row.column(name).values.to_numpy()
        binary = lambda name: np.frombuffer(row.column(name)[0].as_buffer(), "<i4")
        self.ids, self.terms, self.count = numbers("ids"), numbers("terms"), numbers("counts").astype(np.int64)
        self.docs, frequency = binary("docs"), binary("frequencies")
        # In place where possible: a task holds one shard, and its temporary arrays would be larger than the index.
        divisor = (K1 * (1 - B + B * numbers("lengths") / mean_length))[self.docs]
        divisor += frequency
        self.parts = frequency * (K1 + 1)
        self.parts /= divisor
        del divisor
        self.start = np.cumsum(self.count) - self.count
        self.most = np.maximum.reduceat(self.parts, self.start) if len(self.start) else self.parts
        block = self.docs // BLOCK
        new = np.diff(block, prepend=-1) != 0
        new[self.start] = True
        first = np.flatnonzero(new)
        self.peak_block, self.peaks = block[first], np.maximum.reduceat(self.parts, first) if len(first) else self.parts
        self.peak_start = np.searchsorted(first, self.start)
        self.peak_count = np.diff(self.peak_start, append=len(first))
        del block, new, first
        by_doc = np.argsort(self.docs, kind="stable")
        self.doc_terms = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.count)[by_doc]
        self.doc_parts, self.doc_count = self.parts[by_doc], np.bincount(self.docs, minlength=len(self.ids))
        self.doc_start = np.cumsum(self.doc_count) - self.doc_count
        self.weight = np.zeros(len(self.terms))

    def _score(self, docs: np.ndarray) -> np.ndarray:
        count = self.doc_count[docs]
        cells = _spans(self.doc_start[docs], count)
        return np.round(np.bincount(np.repeat(np.arange(len(docs)), count), self.weight[self.doc_terms[cells]] * self.doc_parts[cells], len(docs)), 9)

    def _sum(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the given terms, from rare to common, add to each document."""
        short = int(np.searchsorted(self.count[at], LONG_LIST))
        cells = _spans(self.start[at[:short]], self.count[at[:short]])
        total = np.bincount(self.docs[cells], np.repeat(weights[:short], self.count[at[:short]]) * self.parts[cells], len(self.ids)).astype(float)
        for start, count, weight in zip(self.start[at[short:]], self.count[at[short:]], weights[short:], strict=True):
            total[self.docs[start:start + count]] += weight * self.parts[start:start + count]
        return total

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best documents for weighted terms, equal scores by id; those below ``least`` may be missing."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = np.flatnonzero(self.terms[at] == terms)
        here = here[np.argsort(self.count[at[here]], kind="stable")]
        at, weights = at[here], weights[here]
        self.weight[at] = weights
        try:
            return self._search(at, weights, k, least)
        finally:
            self.weight[at] = 0

    def _search(self, at: np.ndarray, weights: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        def raised(docs: np.ndarray, known: np.ndarray) -> float:
            """The k-th best score among the documents of which most is known is one that the result reaches."""
            return max(least, self._score(docs[np.argpartition(known, -k)[-k:]]).min()) if len(docs) >= k else least

        some = 1 + np.searchsorted(np.cumsum(self.count[at]), FIRST_LOOK)
        guess = self._sum(at[:some], weights[:some])
        seen = np.flatnonzero(guess)
        least = raised(seen, guess[seen])
        # What a document can reach without any of the terms before.
        rest = np.cumsum((weights * self.most[at])[::-1])[::-1]
        needed = int(np.count_nonzero(rest >= least - MARGIN))
        known = self._sum(at[:needed], weights[:needed])
        others = at[needed:]
        cells = _spans(self.peak_start[others], self.peak_count[others])
        allowed = np.bincount(self.peak_block[cells], np.repeat(weights[needed:], self.peak_count[others]) * self.peaks[cells], len(self.ids) // BLOCK + 1)
        docs = np.flatnonzero(known)
        possible = known[docs] + allowed[docs // BLOCK]
        docs, possible = docs[possible >= least - MARGIN], possible[possible >= least - MARGIN]
        if len(docs) > 2 * k:
            docs = docs[possible >= raised(docs, known[docs]) - MARGIN]
        if 2 * self.doc_count[docs].sum() > self.count[others].sum() and len(docs) > k:
            # The lists left are shorter than these documents: add them up, and score only the best exactly.
            whole = known[docs] + self._sum(others, weights[needed:])[docs]
            docs = docs[whole >= np.partition(whole, -k)[-k] - MARGIN]
        scores = self._score(docs)
        best = np.lexsort((docs, -scores))[:k]
        return self.ids[docs[best]], scores[best]


def _read(uri: str) -> pa.Table:
    store, path = open_store(uri)
    with store.open_input_file(path) as source:
        return pq.read_table(source).combine_chunks()


def _indexes(shard: str, mean_length: float) -> Iterator[ShardIndex]:
    """The indexes in a file, read and made one at a time; none is kept here."""
    store, path = open_store(shard)
    with store.open_input_file(path) as source:
        file = pq.ParquetFile(source)
        for group in range(file.num_row_groups):
            for row in file.read_row_group(group).combine_chunks().to_batches(max_chunksize=1):
                yield ShardIndex(row, mean_length)
                del row
            pa.default_memory_pool().release_unused()


def _search_files(queries: str, shards: list[str], k: int, n: int, mean_length: float) -> Iterator[pa.RecordBatch]:
    """The k best documents of some shards for each query of a file."""
    asked = _read(queries)
    if not len(asked):
        return
    query, lists = asked.column("query").to_numpy(), asked.column("terms").chunk(0)
    ends, terms = lists.offsets.to_numpy(), lists.values.to_numpy()
    df = asked.column("df").chunk(0).values.to_numpy()
    weights = np.log(1 + (n - df + 0.5) / (df + 0.5))
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query)

    def look_in(index: ShardIndex) -> None:
        for i, (ids, scores) in enumerate(best if len(index.terms) else []):
            a, b = ends[i], ends[i + 1]
            more = index.search(terms[a:b], weights[a:b], k, scores[-1] if len(scores) == k else 0.0)
            ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
            order = np.lexsort((ids, -scores))[:k]
            best[i] = ids[order], scores[order]

    for shard in shards:
        for index in _indexes(shard, mean_length):
            look_in(index)
            del index  # before the next one is made
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query, [len(x[0]) for x in best])), pa.array(np.concatenate([x[0] for x in best])),
                                      pa.array(np.concatenate([x[1] for x in best]))], ["query_id", "doc_id", "score"])


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): for each query id the ``k`` best of all documents, equal scores by id.

    A query is the set of all terms of its whole text. Only documents that share a term are found; NULL and empty
    texts find nothing and are not found. Rows with a NULL id take no part. Documents that repeat an id are found each for
    itself, queries that repeat one ask together. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows, asked = (x.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
                   for x in (documents, queries))
    folder = scratch_path(spark, "search")

    def stored(table: DataFrame, name: str, **options) -> DataFrame:
        table.write.options(**options).parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    shards = stored(_index(rows), "shards", maxRecordsPerFile=1)
    total = shards.agg(F.sum(F.size("ids")).alias("n"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("words")).first()
    n, mean_length = total.n or 0, max(1.0, (total.words or 0) / max(1, total.n or 0))

    entries = shards.select(F.inline(F.arrays_zip("terms", "counts"))).withColumnRenamed("terms", "term")
    terms = stored(_query_terms(asked), "query-terms")
    frequencies = entries.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("counts").alias("df"))
    whole = (terms.join(frequencies, "term").groupBy("query").agg(F.sort_array(F.collect_set(F.struct("term", "df"))).alias("t"))
             .select("query", F.col("t.term").alias("terms"), F.col("t.df").alias("df")))
    parts = stored(whole.repartition(1 + asked.count() // QUERIES, "query"), "queries").inputFiles()

    # Names of files only: one for each shard, and one for each file of queries.
    files = sorted(shards.inputFiles())
    groups = spark.createDataFrame([(files[i:i + SHARDS],) for i in range(0, len(files), SHARDS)], "shards array<string>")
    pairs = groups.crossJoin(F.broadcast(spark.createDataFrame([(x,) for x in parts], "queries string")))
    pairs = pairs.coalesce(1).repartition(min(TASKS, max(1, len(parts) * -(-len(files) // SHARDS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _search_files(row["queries"], row["shards"], k, n, mean_length)

    found = pairs.mapInArrow(run, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
    result = stored(best, "best")
    for name in ("shards", "query-terms", "queries"):
        delete_scratch(spark, f"{folder}/{name}")
    return result
