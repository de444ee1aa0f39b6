"""Score documents for quality with random-indexing word vectors and a small network.

Every term has a fixed random index vector; its word vector is the sum of the index
vectors of its neighbours in the training sample. A document is the mean of its terms'
vectors, with their length and the share of different words. A network with one hidden
layer scores it, and a temperature fitted on a part of the sample kept aside makes the
scores probabilities. Terms are words and the last two bytes of each word, so that
glued-on marks and capitals are seen on words that are new.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.labelled_sample import adam, is_held_out, labelled_terms, sigmoid
from feedframe.llm.words import WHITE_SPACE, hash_words, pieces

WIDTH = 16
WORD_SLOTS = 1 << 16
HIDDEN = 24


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words and endings in turn, and where each text's begin."""
    hashes, bounds = hash_words(texts, WHITE_SPACE)
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = WHITE_SPACE[data]
    last = np.flatnonzero(~gap[:-1] & gap[1:])
    both = np.empty(2 * len(hashes), np.int64)
    both[0::2] = hashes >> np.uint64(48)
    both[1::2] = WORD_SLOTS + data[last].astype(np.int64) * 256 + data[last - 1]
    return both, 2 * bounds


def word_vectors(sample: list[np.ndarray], seed: int = 1) -> np.ndarray:
    """Unit vectors by random indexing; terms that aren't in the sample get zeros."""
    index = np.random.default_rng(seed).choice([-1.0, 0, 0, 0, 1.0], (2 * WORD_SLOTS, WIDTH))
    vectors = np.zeros((2 * WORD_SLOTS, WIDTH))
    left = np.concatenate([t[:-1] for t in sample] or [np.zeros(0, int)])
    right = np.concatenate([t[1:] for t in sample] or [np.zeros(0, int)])
    for d in range(WIDTH):
        vectors[:, d] = (np.bincount(left, index[right, d], len(vectors)) + np.bincount(right, index[left, d], len(vectors)))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(numbers: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean vectors of words and endings, their lengths, and the share of different words."""
    out = np.zeros((len(bounds) - 1, 2 * WIDTH + 3))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            words = numbers[a:b:2]
            out[i, :WIDTH] = vectors[words].mean(0)
            out[i, WIDTH:2 * WIDTH] = vectors[numbers[a + 1:b:2]].mean(0)
            out[i, -1] = np.count_nonzero(np.bincount(words)) / len(words) ** 0.8
    out[:, -3] = np.linalg.norm(out[:, :WIDTH], axis=1)
    out[:, -2] = np.linalg.norm(out[:, WIDTH:2 * WIDTH], axis=1)
    return out


def fit(sample: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Word vectors, network and temperature. Without both labels every score is their mean (0.5 if none)."""
    vectors = word_vectors(sample)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in sample]))).astype(int)
    x = pooled(np.concatenate([*sample, np.zeros(0, np.int32)]).astype(int), bounds, vectors)
    if len(set(labels)) < 2:
        return {"vectors": vectors, "constant": np.array(labels.mean() if len(labels) else 0.5)}
    centre, spread = x.mean(0), x.std(0) + 1e-3
    x, rng = (x - centre) / spread, np.random.default_rng(2)
    aside = np.arange(len(x)) % 5 == 0
    train, y = x[~aside], labels[~aside]

    def gradient(p: dict) -> dict:
        hidden = np.tanh(train @ p["w1"] + p["b1"])
        error = (sigmoid(hidden @ p["w2"] + p["b2"]) - y) / len(y)
        back = np.outer(error, p["w2"]) * (1 - hidden**2)
        return {"w1": train.T @ back + 1e-4 * p["w1"], "b1": back.sum(0), "w2": hidden.T @ error + 1e-4 * p["w2"], "b2": error.sum()}

    start = {"w1": rng.normal(0, 0.2, (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN), "w2": rng.normal(0, 0.2, HIDDEN), "b2": np.array(0.0)}
    net = adam(start, gradient, 500, 0.02)
    raw = np.tanh(x[aside] @ net["w1"] + net["b1"]) @ net["w2"] + net["b2"]

    def loss(t: float) -> float:
        p = np.clip(sigmoid(raw / t), 1e-6, 1 - 1e-6)
        return -(labels[aside] * np.log(p) + (1 - labels[aside]) * np.log(1 - p)).mean()

    temperature = min(np.geomspace(0.5, 5, 40), key=loss) if aside.any() else 1.0
    return net | {"vectors": vectors, "centre": centre, "spread": spread, "temperature": np.array(temperature)}


def scores(texts: list[bytes], model: dict[str, np.ndarray]) -> np.ndarray:
    if "constant" in model:
        return np.full(len(texts), float(model["constant"]))
    x = (pooled(*terms(texts), model["vectors"]) - model["centre"]) / model["spread"]
    return sigmoid((np.tanh(x @ model["w1"] + model["b1"]) @ model["w2"] + model["b2"]) / model["temperature"])


def quality_scores(documents: DataFrame, labels: DataFrame, sample_size: int = 6000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``documents(doc_id, text)``.

    The model is fitted on at most ``sample_size`` documents labelled in
    ``labels(doc_id, quality)`` and then scores every whole text, null and empty ones as
    texts without words. Repeated rows get the same score. Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(*labelled_terms(documents, labels, "quality", sample_size, terms)))

    def scored(batches):
        for batch, texts in pieces(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(texts, model.value))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
            .select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
