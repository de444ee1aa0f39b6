"""Score documents for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms. The factorization machine also
gives each term a small vector, and two terms that occur together add the product of
theirs: an insult weighs more beside the mention of a person or group than alone.

A term has a weight if its presence differs between the labels in the training sample by
more than chance. After a first fit, all pairs of terms are tested for what the machine
still gets wrong, and the terms of telling pairs join, though each may say nothing alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.labelled_sample import adam, is_held_out, labelled_terms, sigmoid
from feedframe.llm.words import NOT_ALPHANUMERIC, hash_words, pieces

SLOTS = 1 << 20
FACTORS = 4
#: Standard errors by which a term's share has to differ between the labels, and by which
#: a pair has to explain the remaining error. There are far more pairs, so chance goes further.
TERM_LIMIT, PAIR_LIMIT = 4.5, 7.0


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, and where each text's begin."""
    hashes, bounds = hash_words(texts, NOT_ALPHANUMERIC)
    return (hashes >> np.uint64(44)).astype(np.int64), bounds


def presence(numbers: np.ndarray, bounds: np.ndarray, column: np.ndarray) -> np.ndarray:
    """One row per text and one column per term of the model: 1 if the text has it."""
    out = np.zeros((len(bounds) - 1, column.max(initial=-1) + 1), np.float32)
    known = column[numbers]
    at = np.flatnonzero(known >= 0)
    out[np.searchsorted(bounds, at, side="right") - 1, known[at]] = 1
    return out


def telling_terms(present: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Slots of the terms that differ between the labels."""
    with_term = [np.bincount(np.concatenate([t for t, y in zip(present, labels) if y == k]), minlength=SLOTS) for k in (0, 1)]
    total = np.array([(labels == k).sum() for k in (0, 1)])
    share = (with_term[0] + with_term[1]) / total.sum()
    noise = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / total[0] + 1 / total[1]))
    strength = np.abs(with_term[1] / total[1] - with_term[0] / total[0]) / noise
    return np.flatnonzero((strength > TERM_LIMIT) & (with_term[0] + with_term[1] >= 5))


def telling_pairs(present: list[np.ndarray], labels: np.ndarray, fitted: np.ndarray, block: int = 512) -> np.ndarray:
    """Slots of the terms in pairs that explain what is left between ``labels`` and ``fitted``.

    This is the score test for one more product in a logistic model. Terms that too few
    documents have, or lack, can't pass it and are left out before.
    """
    count = np.bincount(np.concatenate(present), minlength=SLOTS)
    slots = np.flatnonzero(np.minimum(count, len(labels) - count) >= PAIR_LIMIT**2)
    has = np.zeros((len(labels), len(slots)), bool)
    for row, t in zip(has, present):
        row[np.searchsorted(slots, t[np.isin(t, slots, assume_unique=True)])] = True
    mean = has.mean(0, dtype=np.float32)
    error, variance = (labels - fitted).astype(np.float32)[:, None], (fitted * (1 - fitted)).astype(np.float32)[:, None]
    found = np.zeros(len(slots), bool)
    for i in range(0, len(slots), block):
        a = has[:, i:i + block] - mean[i:i + block]
        for j in range(i, len(slots), block):
            b = has[:, j:j + block] - mean[j:j + block]
            # Half a document is added to the variance, as nearly certain scores leave almost none.
            strong = np.abs((a * error).T @ b) > PAIR_LIMIT * np.sqrt((a**2 * variance).T @ b**2 + 0.5)
            if i == j:
                np.fill_diagonal(strong, False)
            found[i:i + block] |= strong.any(1)
            found[j:j + block] |= strong.any(0)
    return slots[found]


def machine(x: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """Raw scores of rows of zeros and ones."""
    return p["b"] + x @ p["w"] + 0.5 * ((x @ p["v"]) ** 2 - x @ p["v"] ** 2).sum(1)


def trained(sample: list[np.ndarray], labels: np.ndarray, slots: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The machine over the terms in ``slots``, and its scores of the sample."""
    column = np.full(SLOTS, -1, np.int32)
    column[slots] = np.arange(len(slots))
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in sample]))).astype(int)
    x = presence(np.concatenate(sample).astype(int), bounds, column)

    def gradient(p: dict) -> dict:
        error = ((sigmoid(machine(x, p)) - labels) / len(labels)).astype(np.float32)
        pulled = error @ x
        return {"b": error.sum(), "w": pulled + 1e-4 * p["w"],
                "v": x.T @ ((x @ p["v"]) * error[:, None]) - pulled[:, None] * p["v"] + 1e-3 * p["v"]}

    start = {"b": np.float32(0), "w": np.zeros(len(slots), np.float32),
             "v": np.random.default_rng(3).normal(0, 0.05, (len(slots), FACTORS)).astype(np.float32)}
    model = adam(start, gradient, 400, 0.05)
    return model | {"column": column}, sigmoid(machine(x, model))


def fit(sample: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """The machine's weights. Without both labels every score is their mean (0.5 if none)."""
    if len(set(labels)) < 2:
        return {"constant": np.array(labels.mean() if len(labels) else 0.5)}
    present = [np.unique(t) for t in sample]
    single = telling_terms(present, labels)
    model, fitted = trained(present, labels, single)
    both = np.union1d(single, telling_pairs(present, labels, fitted))
    return model if len(both) == len(single) else trained(present, labels, both)[0]


def scores(texts: list[bytes], model: dict[str, np.ndarray]) -> np.ndarray:
    if "constant" in model:
        return np.full(len(texts), float(model["constant"]))
    return sigmoid(machine(presence(*terms(texts), model["column"]), model).astype(float))


def toxicity_scores(documents: DataFrame, labels: DataFrame, sample_size: int = 8000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``documents(doc_id, text)``.

    The model is fitted on at most ``sample_size`` documents labelled in
    ``labels(doc_id, toxic)`` and then scores every whole text, null and empty ones as
    texts without terms. Repeated rows get the same score. Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(*labelled_terms(documents, labels, "toxic", sample_size, terms)))

    def scored(batches):
        for batch, texts in pieces(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(texts, model.value))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
            .select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
