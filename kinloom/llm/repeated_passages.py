"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Words are compared by their hashes, so letter case (A-Z) and white space do not matter. The occurrence in the lowest
document id, and there the first, is kept. Later ones are removed where neighbouring repeated words add up to a passage of
``min_words`` words; short phrases that many documents share stay.

Three kinds of unit are hashed and grouped over all documents:

* whole texts: a copy of an earlier document goes and is not looked into;
* lines of at least ``min_words`` words;
* for passages that are no whole lines, short units at places that the words themselves choose. A place is taken if its
  unit has the least hash of any in some stretch of ``min_words`` words, so a passage of that length has a
  unit at the same place wherever it stands. From there a match is extended word by word, in both directions, against
  the occurrence that is kept. Where that one ends too early, the stretches around the unit are compared with those
  of its other occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinloom.llm.words import _BASE, LOWER, hash_words, mix
from kinloom.session import delete_scratch, scratch_path

# Number of ids that may be sent to every task.
_FEW = 2_000_000
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def lines(text: bytes, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, hash) of each line with words, from the positions and hashes of the text's words."""
    if not len(starts):
        return starts, starts, hashes
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    first = np.flatnonzero(np.diff(np.searchsorted(ends, starts), prepend=-1))
    length = np.diff(first, append=len(starts))
    power = np.cumprod(np.full(length.max(), _BASE))
    inside = np.arange(len(starts)) - np.repeat(first, length)
    return first, length, mix(np.add.reduceat(hashes * power[inside], first))


def _sequences(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on."""
    if len(hashes) < width:
        return hashes[:0]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(np.full(len(hashes), _BASE)))])
    return mix((total[width:] - total[:-width]) * np.cumprod(np.full(len(hashes) - width + 1, _INVERSE)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each value on."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def short_units(hashes: np.ndarray, size: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the units of ``size`` words that are the least in a stretch of ``min_words`` words."""
    width = min_words - size + 1
    values = _sequences(hashes, size)
    if len(values) < width:
        return np.zeros(0, np.int64), hashes[:0]
    # The greatest of the least values of all stretches around a place.
    at = np.flatnonzero(~_least(~np.pad(_least(values, width), width - 1), width) == values)
    return at, values[at]


def _around(hashes: np.ndarray, at: np.ndarray, size: int, reach: int, outside: int) -> np.ndarray:
    """Short hashes of the ``reach`` words before each unit, nearest first, and of those after it."""
    words = np.pad(hashes.astype(np.uint32), reach, constant_values=outside)
    step = np.arange(reach)
    return words[at[:, None] + reach + np.concatenate([-1 - step, size + step])]


def _whole_copies(source: DataFrame) -> DataFrame:
    """Ids of documents whose text an earlier one has in full (all their texts, if an id is repeated)."""
    texts = source.select("id", F.unhex(F.md5("text")).alias("digest"))
    shared = texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (texts.join(shared, "digest", "left").groupBy("id").agg(F.bool_and(F.coalesce(F.col("id") > F.col("first"), F.lit(False))).alias("copy"))
            .where("copy").select("id"))


def _unit_rows(source: DataFrame, size: int, min_words: int) -> DataFrame:
    """(id, first word, hash) of all long lines and short units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                starts, words = hash_words(text.translate(LOWER))
                first, length, whole = lines(text, starts, words)
                at, values = short_units(words, size, min_words)
                places.append(np.concatenate([first[length >= min_words], at]))
                found.append(np.concatenate([whole[length >= min_words], values]))
            if places:
                ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in places])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(places).astype(np.int32)),
                                                  pa.array(np.concatenate(found).view(np.int64))], ["id", "place", "hash"])

    return source.mapInArrow(run, "id long, place int, hash long")


def _split_list(column: pa.ListArray) -> Iterator[pa.StructArray]:
    """The elements of each list, none for NULL."""
    every, at = column.flatten(), 0
    for n in column.value_lengths().fill_null(0).to_pylist():
        yield every.slice(at, n)
        at += n


def _surroundings(kept: DataFrame, size: int, reach: int) -> DataFrame:
    """(hash, words around it) of the short units among the kept places of (id, text, places)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, near = [], []
            for text, places in zip(batch.column(1).cast(pa.binary()).to_pylist(), _split_list(batch.column(2)), strict=True):
                words = hash_words(text.translate(LOWER))[1]
                at, wanted = places.field(0).to_numpy(), places.field(1).to_numpy()
                values = _sequences(words, size).view(np.int64)
                here = np.flatnonzero(at < len(values))
                here = here[values[at[here]] == wanted[here]]
                units.append(wanted[here])
                near += [x.tobytes() for x in _around(words, at[here], size, reach, 0)]
            if units:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(units)), pa.array(near, pa.binary())], ["hash", "near"])

    return kept.mapInArrow(run, "hash long, near binary")


def _matches(words: np.ndarray, found: pa.StructArray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, words before that match too, words after) of each repeated short unit of a text."""
    found = found.filter(found.field(2).is_valid())
    at, values = found.field(0).to_numpy(), _sequences(words, size).view(np.int64)
    here = np.flatnonzero(at < len(values))
    here = here[values[at[here]] == found.field(1).to_numpy()[here]]
    at = at[here].astype(np.int64)
    kept = np.frombuffer(b"".join(found.field(2).take(pa.array(here)).to_pylist()), np.uint32).reshape(-1, 2 * reach)
    same = kept == _around(words, at, size, reach, 1)
    return at, np.cumprod(same[:, :reach], axis=1).sum(axis=1), np.cumprod(same[:, reach:], axis=1).sum(axis=1)


def _open_windows(matched: DataFrame, size: int, min_words: int) -> DataFrame:
    """Stretches of ``min_words`` words whose least unit is repeated, but not with all the words around it.

    They may still be a copy of another place than the one that is kept of the unit. Whether a stretch is listed
    depends on its words alone, so all its copies are.
    """
    reach = min_words - size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, hashes = [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), _split_list(batch.column(2)), strict=True):
                words = hash_words(text.translate(LOWER))[1]
                at, before, after = _matches(words, found, size, reach)
                values, step = _sequences(words, size), np.arange(reach + 1)
                least = _least(values, reach + 1) if len(values) > reach else values[:0]
                start = at[:, None] - step
                inside = (start >= 0) & (start < len(least))
                inside[inside] = least[start[inside]] == np.broadcast_to(values[at][:, None], start.shape)[inside]
                whole = (before[:, None] >= step) & (after[:, None] >= reach - step)
                start = np.setdiff1d(start[inside & ~whole], start[inside & whole])
                places.append(start)
                hashes.append(_sequences(words, min_words)[start] if len(start) else words[:0])
            if places:
                ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in places])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(places).astype(np.int32)),
                                                  pa.array(np.concatenate(hashes).view(np.int64))], ["id", "place", "hash"])

    return matched.mapInArrow(run, "id long, place int, hash long")


def _repeated_words(text: bytes, starts: np.ndarray, words: np.ndarray, found: pa.StructArray, size: int, min_words: int) -> np.ndarray:
    """Whether each word of a text belongs to a repeated line or stretch or to an extended match of a short unit."""
    change = np.zeros(len(words) + 1, np.int64)
    at, before, after = _matches(words, found, size, min_words - size)
    np.add.at(change, at - before, 1)
    np.add.at(change, at + size + after, -1)
    others = found.filter(found.field(2).is_null())
    if len(others):
        at, wanted = others.field(0).to_numpy(), others.field(1).to_numpy()
        first, length, whole = lines(text, starts, words)
        windows = _sequences(words, min_words)
        for start, many, values in ((first, length, whole), (np.arange(len(windows)), np.full(len(windows), min_words), windows)):
            again = np.isin(start, at) & np.isin(values.view(np.int64), wanted)
            np.add.at(change, start[again], 1)
            np.add.at(change, start[again] + many[again], -1)
    return np.cumsum(change)[:-1] > 0


def _repeated(rows: DataFrame) -> DataFrame:
    """(hash, first place) of the hashes that occur more than once."""
    return rows.groupBy("hash").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = 30) -> DataFrame:
    """``documents`` with the repeated passages cut from their texts, plus two columns.

    ``removed`` lists the character positions [start, end) of each cut in the original text, and
    ``removed_words`` counts their words (columns of these names are replaced). Every row and every other column is kept. A row without id
    or text takes no part and stays as it is. Rows that repeat an id count as one document.
    """
    documents = documents.drop("removed", "removed_words")
    source = documents.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spark = documents.sparkSession
    folder = scratch_path(spark, "passages")
    size = max(1, 2 * min_words // 5)
    reach = min_words - size  # a passage has a unit within this many words of either end

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    copies = stored(_whole_copies(source), "copies")
    source = source.join(F.broadcast(copies) if copies.count() <= _FEW else copies, "id", "left_anti")
    rows = stored(_unit_rows(source, size, min_words), "units")
    first = stored(_repeated(rows), "first")
    kept = first.groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct("first.place", "hash")).alias("places"))
    near = stored(_surroundings(source.join(kept, "id").select("id", "text", "places"), size, reach), "near")
    again = stored(rows.join(first, "hash").where("struct(id, place) > first").join(near, "hash", "left").select("id", "place", "hash", "near"), "again")
    by_text = lambda places: places.groupBy("id").agg(F.collect_list(F.struct("place", "hash", "near")).alias("_found"))
    windows = stored(_open_windows(source.join(by_text(again.where("near is not null")), "id").select("id", "text", "_found"), size, min_words), "windows")
    more = windows.join(stored(_repeated(windows), "first-windows"), "hash").where("struct(id, place) > first").select("id", "place", "hash")
    later = stored(by_text(again.unionByName(more, allowMissingColumns=True)).withColumn("_copy", F.lit(False))
                   .unionByName(copies.withColumn("_copy", F.lit(True)), allowMissingColumns=True), "later")
    for name in ("copies", "units", "first", "near", "again", "windows", "first-windows"):
        delete_scratch(spark, f"{folder}/{name}")
    joined = documents.join(later.withColumnRenamed("id", "_repeated_id"),
                            F.col(id_column).cast("long") == F.col("_repeated_id"), "left").drop("_repeated_id")
    names = documents.columns
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts, words = batch.column(at).cast(pa.binary()).to_pylist(), [], []
            for i, (found, copy) in enumerate(zip(_split_list(batch.column(len(names))), batch.column(len(names) + 1).to_pylist(), strict=True)):
                spans, gone, kept, last = [], 0, [], 0
                if texts[i] and (copy or len(found)):
                    text = texts[i]
                    starts, hashes = hash_words(text.translate(LOWER))
                    repeated = np.ones(len(starts), bool) if copy else _repeated_words(text, starts, hashes, found, size, min_words)
                    starts = np.append(starts, len(text))
                    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
                    for a, b in edges[edges[:, 1] - edges[:, 0] >= min_words].tolist():
                        start, end = int(starts[a]), int(starts[b])
                        kept.append(text[last:start])
                        begin = len(text[:start].decode())
                        spans.append({"start": begin, "end": begin + len(text[start:end].decode())})
                        gone, last = gone + b - a, end
                    texts[i] = b"".join([*kept, text[last:]])
                cuts.append(spans)
                words.append(gone)
            columns = batch.columns[:-2]
            columns[at] = pa.array(texts, pa.binary()).cast(batch.column(at).type)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cuts, spans_type), pa.array(words, pa.int64())],
                                             [*names, "removed", "removed_words"])

    schema = T.StructType([*documents.schema.fields, T.StructField("removed", _SPANS), T.StructField("removed_words", T.LongType())])
    return joined.mapInArrow(run, schema)
