"""A byte-level convolutional network that scores whole documents for quality.

Filters look at ``WIDTH`` consecutive bytes. Their responses are max-pooled over chunks of 256 window
positions that overlap by half and cover the whole text; the chunk vectors are pooled once more over the
document (mean and maximum), and two dense layers turn them into one probability. Everything is
plain numpy: training takes a bounded sample of labelled texts, scoring runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTH, FILTERS, HIDDEN = 6, 24, 16
HALF = 128
_PIECE = 64 * HALF


def _start(shape: tuple[int, ...], scale: float, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, scale, shape).astype(np.float32)


@dataclass
class ByteNetwork:
    """Weights of the network; ``score`` gives the probability for one text."""

    filters: np.ndarray = field(default_factory=lambda: _start((WIDTH, 256, FILTERS), 0.3, 1))
    hidden: np.ndarray = field(default_factory=lambda: _start((2 * FILTERS + 2, HIDDEN), 0.2, 2))
    out: np.ndarray = field(default_factory=lambda: _start((HIDDEN + 1,), 0.2, 3))

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each window position of byte rows (last axis: position)."""
        n = data.shape[-1] - WIDTH + 1
        total = self.filters[0].take(data[..., :n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(data[..., k:k + n], axis=0)
        return total

    def paired(self) -> list[np.ndarray]:
        """Summed responses to each two neighbouring bytes, which halves the look-ups of scoring."""
        return [(self.filters[k + 1][:, None] + self.filters[k][None]).reshape(1 << 16, -1) for k in range(0, WIDTH, 2)]

    def score(self, text: bytes, paired: list[np.ndarray]) -> float:
        """Probability that the text is good, from all of its bytes. An empty text has a score too."""
        data = np.frombuffer(text + bytes(max(0, WIDTH - len(text))), np.uint8).astype(np.uint16)
        both = data[:-1] | data[1:] << 8
        halves = []
        for at in range(0, len(data) - WIDTH + 1, _PIECE):
            n = min(_PIECE, len(data) - WIDTH + 1 - at)
            found = paired[0].take(both[at:at + n], axis=0)
            for k in range(1, WIDTH // 2):
                found += paired[k].take(both[at + 2 * k:at + 2 * k + n], axis=0)
            halves.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF), axis=0))
        pooled = np.maximum(np.concatenate(halves), 0)
        if len(pooled) > 1:
            pooled = np.maximum(pooled[1:], pooled[:-1])
        vector = np.concatenate([pooled.mean(0), pooled.max(0), [min(len(text), 2 * HALF) / (2 * HALF), 1]]).astype(np.float32)
        inner = np.append(np.maximum(vector @ self.hidden, 0), 1)
        return float(1 / (1 + np.exp(-np.clip(inner @ self.out, -30, 30))))


def _chunks(text: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and positions of ``count`` chunks spread evenly over the text (short texts repeat theirs)."""
    size = 2 * HALF + WIDTH - 1
    at = np.linspace(0, max(0, len(text) - size), count).astype(int) // HALF * HALF
    data = np.frombuffer(text + bytes(size), np.uint8)
    return data[at[:, None] + np.arange(size)], at


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 450, chunks: int = 8, batch: int = 64, rate: float = 3e-3) -> ByteNetwork:
    """Train by gradient descent (Adam) on labelled texts, each seen through chunks spread over it."""
    net = ByteNetwork()
    weights = [net.filters, net.hidden, net.out]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    rng, step = np.random.default_rng(7), 0
    cut = [_chunks(t, chunks) for t in texts]
    data, starts = np.stack([c[0] for c in cut]), np.stack([c[1] for c in cut])
    full = np.array([[min(len(t), 2 * HALF) / (2 * HALF)] for t in texts], np.float32)
    sizes = np.array([max(1, len(t) - WIDTH + 1) for t in texts])
    for _ in range(max(3, -(-steps * batch // len(texts)))):
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            x, y = data[rows], labels[rows].astype(np.float32)
            found = net.respond(x)
            outside = starts[rows][..., None] + np.arange(found.shape[2]) >= sizes[rows][:, None, None]
            found[outside] = -1
            best = found.argmax(2)
            pooled = np.take_along_axis(found, best[:, :, None], 2)[:, :, 0]
            active = np.maximum(pooled, 0)
            top = active.argmax(1)
            vector = np.concatenate([active.mean(1), active.max(1), full[rows], np.ones((len(rows), 1), np.float32)], 1)
            inner = np.maximum(vector @ net.hidden, 0)
            inner1 = np.concatenate([inner, np.ones((len(rows), 1), np.float32)], 1)
            error = (1 / (1 + np.exp(-np.clip(inner1 @ net.out, -30, 30))) - y) / len(rows)
            back = error[:, None] * net.out[:-1] * (inner > 0)
            back_vector = back @ net.hidden.T
            back_pooled = np.repeat(back_vector[:, None, :FILTERS] / chunks, chunks, 1)
            i, f = np.indices(top.shape)
            back_pooled[i, top, f] += back_vector[:, FILTERS:2 * FILTERS]
            back_pooled *= pooled > 0
            grads = [np.zeros_like(net.filters), vector.T @ back, error @ inner1]
            i, c, f = np.indices(best.shape)
            for k in range(WIDTH):
                np.add.at(grads[0][k], (x[i, c, best + k], f), back_pooled)
            step += 1
            for w, g, a, b in zip(weights, grads, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def train_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", sample: int = 4000, longest: int = 200_000) -> ByteNetwork:
    """Fit the network on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Texts of over ``longest`` characters are not used for training. Rows without id, text or label are
    skipped. ``labels`` holds one row per id. Without any labelled document, the network gives every text 0.5.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = known.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(2 * sample)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id").limit(sample).select("text", "label").collect()
    if not rows:
        return ByteNetwork(out=np.zeros(HIDDEN + 1, np.float32))
    return fit([r.text.encode() for r in rows], np.array([int(r.label) for r in rows]))


def score_quality(documents: DataFrame, model: ByteNetwork, text_column: str = "text", to: str = "score") -> DataFrame:
    """``documents`` with the score (0 to 1) of each text in column ``to``, which it replaces if present.

    A NULL text scores as an empty one.
    """
    rows = documents.drop(to)
    at = rows.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paired = model.paired()
        for batch in batches:
            scores = [model.score(t or b"", paired) for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, to])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(to, T.DoubleType())]))
