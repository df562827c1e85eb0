"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

1. Each text becomes its set of distinct word shingles, and each set a sketch: shingles are dealt
   to buckets by hash, and a bucket keeps the smallest value seen as a leading-zero count plus
   mantissa bits (16 bits instead of 64). An empty bucket borrows from a filled one.
2. Documents with equal sets form a class; only one sketch per class goes on.
3. Sketches are cut into bands. Classes that agree in a band are candidates. Within such a group
   the Jaccard similarity is estimated from the registers, less the expected chance collisions.
   In the first pass, only a spanning forest of the most similar pairs leaves a group.
4. These pairs are confirmed on the texts' full sets and joined into components. A second pass
   looks at every remaining candidate pair whose ends are still in different components, so
   no link that could join two components goes untested. It sends each text of such a pair to the
   tile where the pair meets, counts shared shingles there, and returns a spanning forest of the
   links, never the pairs.

Groups of any size are split into square tiles of about ``TILE`` rows and ``TILE_SHINGLES`` shingles
a side, so one group of near copies is compared by many tasks with bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.tables import only_ids
from kinloom.llm.words import LOWER, mix, shingle_sets, word_batches
from kinloom.operators.graph import components
from kinloom.session import written

BANDS, BAND_ROWS = 32, 5
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
SLACK = 0.13  # over four standard deviations of an estimate from REGISTERS registers
TILE = 1024
TILE_SHINGLES = 1_000_000

_BORROW = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)]).astype(np.uint8)


def sketch(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """One row of REGISTERS 16-bit registers for each text that has shingles (others are 0)."""
    bucket = (values >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    cell = owner * REGISTERS + bucket.astype(np.int64)
    low = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(low, cell, mix(values + np.uint64(1)) >> np.uint64(1))
    full = low < np.iinfo(np.uint64).max
    # The exponent of a double counts the leading zeros, and its first fraction bits are the mantissa.
    bits = (low >> np.uint64(10)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    registers = (bits & np.uint64(0xFFFF)).astype(np.uint16).reshape(texts, REGISTERS)
    full = full.reshape(texts, REGISTERS)
    todo = np.flatnonzero(full.any(1) & ~full.all(1))
    kept, have = registers[todo].copy(), full[todo]
    done = have.copy()
    for turn in range(REGISTERS):
        if done.all():
            break
        source = _BORROW[:, turn]
        take = ~done & have[:, source]
        kept[take] = registers[todo][:, source][take]
        done |= take
    registers[todo] = kept
    registers[~full.any(1)] = 0
    return registers


def sketches(documents: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers): size, 128-bit digest and sketch of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and t.translate(LOWER) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for first, counts, hashes in word_batches(texts):
                owner, values = shingle_sets(counts, hashes, width)
                size = np.bincount(owner, minlength=len(counts))
                sums = []
                for seed in (11, 23):
                    total = np.zeros(len(counts), np.uint64)
                    np.add.at(total, owner, mix(values ^ np.uint64(seed)))
                    sums.append(total.view(np.int64))
                rows = sketch(owner, values, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(size.astype(np.int64)), *map(pa.array, sums),
                     pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["id", "n_shingles", "set_a", "set_b", "registers"])

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, "id long, n_shingles long, set_a long, set_b long, registers binary")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(tile, side, band, id): members of each distinct group of classes that agree in a band.

    Of bands with the same members, the group keeps the first.
    """
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: b * F.lit(1 << 58) + F.shiftrightunsigned(
        F.xxhash64(F.substring(F.col("registers"), b * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))), 6))
    members = written(classes.select("id", "n_shingles", F.explode(keys).alias("band")), "bands")
    groups = (members.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                                          F.expr("bit_xor(xxhash64(id))").alias("x"),
                                          F.expr("bit_xor(xxhash64(id, 1))").alias("y"))
              .where("n > 1").groupBy("n", "shingles", "x", "y").agg(F.min("band").alias("band")))
    parts = F.ceil(F.greatest(F.col("n") / TILE, F.least(F.col("shingles") / TILE_SHINGLES, "n")))
    groups = written(groups.select("band", parts.cast("int").alias("parts")), "groups")
    mine = F.pmod(F.xxhash64("id", "band"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    return (members.join(groups, "band").withColumn("mine", mine)
            .select("id", "band", "mine", F.explode(others).alias("other"))
            .select("id", F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
                    F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1)
                    .otherwise(2).alias("side"),
                    F.shiftright("band", 58).cast("int").alias("band")))


def _close_pairs(tile, side, size, registers, part, least):
    """Row pairs of equal tiles whose estimated similarity reaches ``least``."""
    found = []
    longest = np.diff(np.flatnonzero(np.diff(tile, prepend=tile[0] - 1, append=tile[-1] + 1))).max()
    for step in range(1, int(longest)):
        i = np.flatnonzero((tile[:-step] == tile[step:]) & ((side[:-step] == 0) | (side[:-step] != side[step:]))
                           & (part[:-step] != part[step:]))
        j = i + step
        n, m = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
        ok = n >= least * m
        i, j, n, m = i[ok], j[ok], n[ok], m[ok]
        for k in range(0, len(i), 50_000):
            a, b, x, y = (v[k:k + 50_000] for v in (i, j, n, m))
            same = (registers[a] == registers[b]).mean(1)
            chance = 0.1699194871597391 * 2.0**-MANTISSA_BITS * 4 * (y / x) / (1 + y / x) ** 2
            near = same - chance >= least
            found.append(np.stack([a[near], b[near], (same[near] * 1e6).astype(np.int64)]))
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)


def _forest(pairs: np.ndarray) -> np.ndarray:
    """The pairs of a spanning forest that prefers the most similar ones."""
    up: dict[int, int] = {}

    def root(x):
        while (y := up.get(x, x)) != x:
            up[x] = up.get(y, y)
            x = y
        return x

    keep = []
    for k in np.argsort(-pairs[2], kind="stable"):
        a, b = root(int(pairs[0, k])), root(int(pairs[1, k]))
        if a != b:
            up[a] = b
            keep.append(k)
    return pairs[:, keep]


def _per_tile(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to all rows of one or more whole tiles at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []  # the last tile of a batch may go on in the next ones
        for batch in batches:
            if not batch.num_rows:
                continue
            tile = batch.column("tile").to_numpy()
            if rest and rest[-1].column("tile")[0].as_py() != tile[0]:
                yield work(pa.Table.from_batches(rest).combine_chunks())
                rest = []
            cut = int(np.searchsorted(tile, tile[-1]))
            if cut:
                yield work(pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks())
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield work(pa.Table.from_batches(rest).combine_chunks())

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def _near(batch: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of ``batch`` whose estimate reaches ``least``, and the rows' registers."""
    columns = [batch.column(c).to_numpy() for c in ("tile", "side", "n_shingles")]
    registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    return _close_pairs(*columns, registers, batch.column("part").to_numpy(), least), registers


def _likely_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b): a spanning forest of the candidate pairs of each tile.

    ``groups`` has the columns tile, side, id, n_shingles, registers and part.
    """

    def forest(batch: pa.Table) -> pa.RecordBatch:
        found = _forest(_near(batch, threshold - SLACK)[0])
        ids = batch.column("id").to_numpy()
        a, b = ids[found[0]], ids[found[1]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return _per_tile(groups, forest, "a long, b long").distinct()


def _undecided(groups: DataFrame, threshold: float) -> DataFrame:
    """Rows (tile, side, id, part) that have a candidate in another part in their tile.

    A pair that meets in several bands counts in the first of them only.
    """

    columns = ["tile", "side", "id", "part"]

    def rows(batch: pa.Table) -> pa.RecordBatch:
        found, registers = _near(batch, threshold - SLACK)
        band = batch.column("band").to_numpy()
        needed = np.zeros(batch.num_rows, bool)
        for k in range(0, found.shape[1], 50_000):
            a, b = found[:2, k:k + 50_000]
            agree = (registers[a] == registers[b]).reshape(-1, BANDS, BAND_ROWS).all(2)
            here = agree.argmax(1) == band[a]
            needed[a[here]] = needed[b[here]] = True
        return pa.RecordBatch.from_arrays([pa.array(batch.column(c).to_numpy()[needed]) for c in columns], columns)

    return _per_tile(groups, rows, "tile long, side int, id long, part long")


def _link_parts(side, part, owner, values, percent: int) -> list[tuple[int, int]]:
    """Row pairs of one tile that are linked and join all parts that links join.

    ``owner`` and ``values`` are the rows' shingle sets, in row order. An empty set has no links.
    """
    code = np.append(np.unique(values, return_inverse=True)[1], len(values))  # one spare entry, never marked
    size = np.bincount(owner, minlength=len(part))
    end = np.cumsum(size)
    marked = np.zeros(len(code), np.uint8)
    part, links = part.copy(), []
    for i in range(len(part) - 1):
        rest = slice(i + 1, None)
        open_ = (part[rest] != part[i]) & ((side[i] == 0) | (side[rest] != side[i]))
        open_ &= 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
        if not size[i] or not open_.any():
            continue
        mine = code[end[i] - size[i]:end[i]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[code[end[i]:]], end[i:-1] - end[i], dtype=np.int64)
        marked[mine] = 0
        for j in i + 1 + np.flatnonzero(open_ & (100 * shared >= percent * (size[rest] + size[i] - shared))):
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
    return links


def _missed_links(rows: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between parts among the ``rows`` (tile, side, id, part) of each tile.

    Shared shingles are counted on the full sets of ``documents`` (id, text).
    """
    rows = written(rows, "undecided")
    texts = only_ids(documents, written(rows.select("id").distinct(), "undecided-ids"), "id")

    def links(batch: pa.Table) -> pa.RecordBatch:
        tile, side, part, ids = (batch.column(c).to_numpy() for c in ("tile", "side", "part", "id"))
        edges = [0, *np.flatnonzero(np.diff(tile)) + 1, len(tile)]
        found = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            texts = batch.column("text").slice(start, stop - start).cast(pa.binary()).to_pylist()
            owners, sets = [], []
            for first, counts, hashes in word_batches([t.translate(LOWER) for t in texts]):
                owner, values = shingle_sets(counts, hashes, width)
                owners.append(owner + first)
                sets.append(values)
            found += [(ids[start + i], ids[start + j]) for i, j in _link_parts(
                side[start:stop], part[start:stop], np.concatenate(owners), np.concatenate(sets), percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _per_tile(rows.join(texts, "id"), links, "a long, b long")


def confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose full shingle sets reach the similarity.

    ``documents`` has one row (id, text) for each id. Texts are read once, and only those of
    documents in a pair travel.
    """
    pairs = written(pairs, "pairs")
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    texts = only_ids(documents, ids, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [t.translate(LOWER) for c in (2, 3) for t in batch.column(c).cast(pa.binary()).to_pylist()]
            sets = []
            for _, counts, hashes in word_batches(both):
                owner, values = shingle_sets(counts, hashes, width)
                sets += np.split(values, np.cumsum(np.bincount(owner, minlength=len(counts)))[:-1])
            n = batch.num_rows
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(sets[:n], sets[n:], strict=True)]
            linked = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(shared, sets[:n], sets[n:], strict=True)]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``documents``.

    Documents are linked when ``100 * shared >= percent * union`` over their distinct shingles of
    ``width`` words (A-Z lower-cased). ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it. A NULL, empty or blank text has no shingles and is
    linked with nothing. Rows that repeat an id count as one document if their texts are equal. A
    row with a NULL id keeps a NULL component unless an equal text has an id. Other columns
    are ignored, whatever their names.
    """
    rows = written(sketches(documents, id_column, text_column, width), "sketches")
    some = rows.where("n_shingles > 0 and id is not null")
    classes = written(some.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "n_shingles", "registers")).alias("c"))
                      .select("set_a", "set_b", "c.*"), "classes")
    texts = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .where("id is not null and text is not null"))

    groups = written(_candidate_groups(classes).join(classes.select("id", "n_shingles", "registers"), "id"), "tiles")
    first = _likely_links(groups.withColumn("part", F.col("id")), percent / 100)
    links = written(confirmed(first, texts, width, percent), "links")
    known = written(components(links, "a", "b"), "parts")

    parts = groups.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "part", F.coalesce("component", "id")).drop("component")
    second = _missed_links(_undecided(parts, percent / 100), texts, width, percent)
    known = written(components(links.union(second), "a", "b"), "parts")

    named = written(classes.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")), "named")
    blank = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (rows.where("n_shingles > 0").join(named, ["set_a", "set_b"], "left")
            .select("id", "n_shingles", "component_id").union(blank)
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
