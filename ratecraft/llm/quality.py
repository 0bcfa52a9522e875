"""Quality of documents by a byte-level convolutional network.

Filters read every few neighbouring bytes of a text, and whether these repeat
bytes shortly before them. A filter's response is
averaged over overlapping chunks, and the chunk with the largest average
speaks for the document, so that a bad part shows in a text of any length. A
logistic unit combines the filters into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAPS = 4
FILTERS = 12
#: Bytes back, at most, to what counts as repeated.
REPEAT_WITHIN = 20
#: Bytes of half a chunk; neighbouring chunks share a half.
HALF_CHUNK = 128
#: Labelled documents that the network learns from, at most.
TRAINING_ROWS = 2_000
EPOCHS = 6


@dataclass
class Network:
    """Filter weights by tap and byte, and for repeats, filter biases, output weights with their bias last."""

    taps: np.ndarray
    repeats: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (TAPS, 256, FILTERS)).astype("f4"), rng.normal(0, 0.3, FILTERS).astype("f4"),
                   np.zeros(FILTERS, "f4"),
                   np.append(rng.normal(0, 0.3, FILTERS), 0).astype("f4"))

    def respond(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Largest chunk average of each filter, its chunk's first and last byte, and all responses."""
        n = len(data) - TAPS + 1
        z = self.taps[0].take(data[:n], axis=0)
        for t in range(1, TAPS):
            z += self.taps[t].take(data[t:t + n], axis=0)
        z += self.bias
        z[repeated(data)] += self.repeats
        np.maximum(z, 0, out=z)
        starts = np.arange(0, n, HALF_CHUNK)
        sums, sizes = np.add.reduceat(z, starts), np.diff(starts, append=n)
        if len(starts) > 1:
            sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
        means = sums / sizes[:, None]
        best = means.argmax(0)
        return means[best, np.arange(FILTERS)], starts[best], starts[best] + sizes[best], z

    def probability(self, pooled: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.out[:-1] + self.out[-1], -60, 60))))

    def score(self, text: str | None) -> float:
        return self.probability(self.respond(as_bytes(text))[0])


def as_bytes(text: str | None) -> np.ndarray:
    """A text's bytes, with zeros behind so that its last byte meets every tap."""
    return np.frombuffer((text or "").encode() + bytes(TAPS), np.uint8)


def repeated(data: np.ndarray) -> np.ndarray:
    """Places, of those where all taps fit, whose bytes equal those at one distance of up to ``REPEAT_WITHIN`` before."""
    n = len(data) - TAPS + 1
    grams = sum(data[t:t + n].astype(np.uint32) << np.uint32(8 * t) for t in range(TAPS))
    found = np.zeros(n, bool)
    for back in range(1, min(REPEAT_WITHIN + 1, n)):
        found[back:] |= grams[back:] == grams[:-back]
    return np.flatnonzero(found)


def fit(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, batch: int = 16, rate: float = 0.01) -> Network:
    """Learn a network from labelled texts, by Adam on the log loss."""
    net, rng = Network.new(), np.random.default_rng(1)
    parts = [net.taps, net.bias, net.out, net.repeats]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    data, step = [as_bytes(t) for t in texts], 0
    repeats = [repeated(d) for d in data]
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in parts]
            for i in order[at:at + batch]:
                pooled, first, last, z = net.respond(data[i])
                error = (net.probability(pooled) - labels[i]) / batch
                grads[2] += error * np.append(pooled, 1).astype("f4")
                for f in range(FILTERS):
                    active = np.flatnonzero(z[first[f]:last[f], f]) + first[f]
                    slope = error * net.out[f] / (last[f] - first[f])
                    grads[1][f] += slope * len(active)
                    grads[3][f] += slope * len(np.intersect1d(active, repeats[i], assume_unique=True))
                    for t in range(TAPS):
                        grads[0][t, :, f] += slope * np.bincount(data[i][active + t], minlength=256)
            step += 1
            for p, g, (m, v) in zip(parts, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit a network to the texts of at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality, 0 or 1; rows with other values are left
    out. The documents are those whose ids have the smallest hashes. Without
    any, the network gives every text a probability of about a half.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(rows).collect()
    return fit([r["text"] for r in found], [r["quality"] for r in found])


def quality_score(text: Column, net: Network) -> Column:
    """Probability, from 0 to 1, that a text is good; null and empty texts have that of no bytes."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
