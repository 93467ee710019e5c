"""A learned quality score: multiple-instance learning with gated attention.

A document is a bag of passages of 1,000 bytes, but only whole documents have labels.  Every
passage is encoded: its byte frequencies and how little it repeats itself go through a
learned layer.  Learned gated attention (tanh and sigmoid branches) weighs the passages, and
the weighted sum is scored.  So one bad stretch can decide over a long document.

The small network is trained on the driver from all passages of a bounded sample of labelled
documents (``SAMPLE`` of either label, chosen by hash; fewer if they are very long); scoring runs where the documents are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASSAGE = 1000
FEATURES = 258
HIDDEN, GATES = 24, 12
#: Documents of each label to learn from, and passages from which on no further one is added.
SAMPLE, ENOUGH_PASSAGES = 2000, 50_000
STEPS, BAGS = 500, 128
SEED = 7


def passages(text: bytes) -> np.ndarray:
    """One row of features for each passage of a text; one row for an empty text."""
    raw = np.frombuffer(text or b" ", np.uint8)
    n = -(-len(raw) // PASSAGE)
    out = np.empty((n, FEATURES), np.float32)
    for first in range(0, n, 1000):  # keeps memory low for very long texts
        part = raw[first * PASSAGE : (first + 1000) * PASSAGE]
        rows = -(-len(part) // PASSAGE)
        at = np.arange(len(part), dtype=np.int64) // PASSAGE
        sizes = np.bincount(at, minlength=rows)[:, None]
        counts = np.bincount(at * 256 + part, minlength=rows * 256).reshape(rows, 256)
        h = part.astype(np.uint32)
        grams = h.copy()
        for k in range(1, 8):
            grams[:-k] = grams[:-k] * np.uint32(31) + h[k:]
        bins = (grams * np.uint32(2654435761)) >> np.uint32(22)
        different = (np.bincount(at * 1024 + bins, minlength=rows * 1024).reshape(rows, 1024) > 0).sum(1, keepdims=True)
        expected = 1024 * (1 - np.exp(-sizes / 1024))
        out[first : first + rows] = np.hstack([np.sqrt(counts / sizes), different / expected, np.log1p(sizes) / 7])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the network; ``shift`` moves the score to the labels' true shares."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    shift: float = 0.0

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, s = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = np.exp(np.clip((t * s) @ w["attend"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "y": z @ w["score"] + w["score0"], "sizes": sizes}

    def scores(self, texts: list[bytes]) -> list[float]:
        bags = [passages(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        y = self.forward((np.vstack(bags) - self.mean) * self.scale, starts)["y"]
        return _sigmoid(y + self.shift).tolist()


def fit(bags: list[np.ndarray], labels: np.ndarray, positive_share: float) -> AttentionModel:
    """Train on bags of passage features with labels 0 and 1, by Adam on the log loss."""
    rng = np.random.default_rng(SEED)
    every = np.vstack(bags)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    w = {
        "encode": draw(FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN, np.float32), "tanh": draw(HIDDEN, GATES),
        "gate": draw(HIDDEN, GATES), "attend": draw(GATES), "score": draw(HIDDEN), "score0": np.zeros(1, np.float32),
    }
    model = AttentionModel(w, every.mean(0), 1 / (every.std(0) + 0.02))
    bags = [(b - model.mean) * model.scale for b in bags]
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    share = np.clip(positive_share, 1e-3, 1 - 1e-3)
    if not all(map(len, groups)):  # one label only, or none: its share is all there is to learn
        for v in w.values():
            v[...] = 0
        model.shift = float(np.log(share / (1 - share)))
        return model
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        picked = np.concatenate([rng.choice(g, BAGS // 2) for g in groups])
        x = np.vstack([bags[i] for i in picked])
        sizes = np.array([len(bags[i]) for i in picked])
        f = model.forward(x, np.cumsum(sizes) - sizes)
        dy = ((_sigmoid(f["y"]) - labels[picked]) / len(picked)).astype(np.float32)
        dz = np.repeat(dy[:, None] * w["score"], sizes, 0)
        da = (dz * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["a"] * da, np.cumsum(sizes) - sizes), sizes)
        de = (f["a"] * (da - mean))[:, None] * w["attend"]
        dt, ds = de * f["s"] * (1 - f["t"] ** 2), de * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + ds @ w["gate"].T) * (1 - f["h"] ** 2)
        grads = {
            "encode": x.T @ dh, "encode0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ ds,
            "attend": (f["t"] * f["s"]).T @ (f["a"] * (da - mean)), "score": f["z"].T @ dy, "score0": dy.sum(keepdims=True),
        }
        for k, g in grads.items():
            g = g + 1e-4 * w[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] -= 0.005 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.shift = float(np.log(share / (1 - share)))
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn ``labels.quality`` (0 or 1) from documents that are not held out.

    Rows without an id or a label are passed over; of several labels of one document the
    smallest counts.  Without any labels every document scores 0.5.
    """
    known = (
        labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    picked = known.where("quality = 0").orderBy(order).limit(SAMPLE).unionByName(
        known.where("quality = 1").orderBy(order).limit(SAMPLE)
    )

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t or b"").astype(np.float16).tobytes() for t in texts.to_pylist()], pa.binary())

    before = Window.partitionBy("quality").orderBy(order, "doc_id", "x").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
        .select("doc_id", "quality", encoded("text").alias("x"))
        .withColumn("before", F.coalesce(F.sum(F.length("x")).over(before), F.lit(0)))
        .where(F.col("before") < ENOUGH_PASSAGES * FEATURES * 2).select("doc_id", "quality", "x").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    bags = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    return fit(bags or [passages(b"")], np.array([r["quality"] for r in rows] or [-1]), share)


def score(model: AttentionModel, text: Column) -> Column:
    """The model's score of a text column, from 0 to 1; a null text counts as empty."""
    from .batches import slices

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, texts], ["a", "b"])
        return pa.array([s for part in slices(batch) for s in model.scores(part.column(0).to_pylist())], pa.float64())

    return scored(text.cast("string").cast("binary"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) for every document.

    Only texts are looked at.  Each input row gives one row, repeated rows and rows without
    an id too; null and empty texts get the same score.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), score(train(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
