"""A bounded sample of labelled texts for fitting a classifier, and the held-out rule."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.llm.words import pieces


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, whose label no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_terms(documents: DataFrame, labels: DataFrame, label: str, size: int,
                   terms: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Term numbers and labels of at most ``size`` labelled documents that aren't held out.

    Documents are chosen by a hash of their id, so the sample is the same every time.
    Labels other than 0 and 1 are skipped. Only the sample's term numbers reach the driver.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))

    def convert(batches):
        for batch, texts in pieces(batches, "text"):
            numbers, bounds = terms(texts)
            rows = [numbers[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(convert, f"doc_id {kind}, label int, terms binary").orderBy("doc_id").collect())
    return [np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.label for r in rows], float)


def adam(parameters: dict[str, np.ndarray], gradient: Callable[[dict], dict], steps: int, rate: float) -> dict[str, np.ndarray]:
    """Minimise by Adam with full gradients."""
    first = {k: np.zeros_like(v) for k, v in parameters.items()}
    second = {k: np.zeros_like(v) for k, v in parameters.items()}
    for t in range(1, steps + 1):
        for k, g in gradient(parameters).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            step = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
            parameters[k] = parameters[k] - rate * step
    return parameters


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
