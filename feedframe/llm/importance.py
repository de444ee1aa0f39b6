"""Draw documents so that their words are spread like those of a target corpus.

Words and word pairs are hashed into a fixed number of buckets. A bucket's *gain* says how
much more often the target has it than the documents; a document's weight is the mean gain
of its features. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their likelihood under the target.

The buckets are CRC-32 checksums of the features' bytes. A task computes them for all
distinct features of one length at once, as a matrix of bytes that is worked off column
by column.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedframe.llm.storage import stored
from feedframe.llm.words import NOT_ALPHANUMERIC, distinct, find_words, pieces, runs, spaced


@dataclass(frozen=True)
class Draw:
    """``percent`` of the documents with ``min_words`` words are drawn; ``seed`` fixes the noise."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7
    buckets: int = 10_000


def _byte_steps() -> np.ndarray:
    """What CRC-32 makes of each byte value: eight halvings by the reflected polynomial."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
    return crc


_STEPS = _byte_steps()


def checksums(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice ``data[begin:begin + size]``.

    Lengths with fewer slices than bytes, such as one very long word, are done slice by slice.
    """
    found = np.empty(len(begin), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, at = np.unique(size[order], return_index=True)
    for length, own in zip(lengths.tolist(), np.split(order, at[1:]) if len(at) else ()):
        if len(own) < length:
            found[own] = [zlib.crc32(data[b:b + length]) for b in begin[own]]
            continue
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in data[begin[own] + np.arange(length)[:, None]]:
            crc = _STEPS[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[own] = ~crc
    return found


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every word and pair of neighbouring words, and each text's number of words."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    data, offsets = spaced(words)
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), n_words)
    pair = np.flatnonzero(text[1:] == text[:-1])
    number, first = distinct(np.concatenate((words.hashes, runs(words.hashes, 2)[pair])))
    begin = np.concatenate((np.arange(len(text)), pair))[first]
    end = begin + np.where(first < len(text), 1, 2)
    crc = checksums(data, offsets[begin], offsets[end] - 1 - offsets[begin])
    return np.concatenate((text, text[pair])), (crc % np.uint32(buckets))[number].astype(np.int64), n_words


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole column ``text`` fall in each bucket."""

    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for _, texts in pieces(batches, "text"):
            total += np.bincount(feature_buckets(texts, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:  # one for each bucket at most
        counts[row.bucket] = row.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the documents."""
    s, t = float(documents.sum()) + len(documents), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(documents.tolist(), target.tolist())])


def _noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the document's id."""
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8)
    u = (F.conv(digest, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(u)))


def importance_ranks(documents: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of each row of ``documents(doc_id, text)``.

    ``rank`` counts the drawn documents from the highest score on, ties by doc_id; it is null
    for all others. Null and empty texts have no features and the weight 0. Rows without a
    doc_id have no score and are never drawn. Repeated rows are scored and drawn one by one.
    An empty ``target`` leaves only the smoothing, so that rare words weigh more.
    """
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    gain = gains(bucket_counts(docs, draw.buckets), bucket_counts(target, draw.buckets))

    def weighed(batches):
        for batch, texts in pieces(batches, "text"):
            text, bucket, n_words = feature_buckets(texts, draw.buckets)
            n = np.bincount(text, minlength=len(texts))
            order = np.argsort(text, kind="stable")
            upto = np.concatenate(([0], np.cumsum(gain[bucket[order]])))
            ends = np.cumsum(n)
            weight = (upto[ends] - upto[ends - n]) // np.maximum(n, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(weight), pa.array(n_words >= draw.min_words)], ["doc_id", "n_features", "weight", "long"])

    scored = stored(docs.mapInArrow(weighed, f"doc_id {kind}, n_features long, weight long, long boolean")
                    .withColumn("score", F.col("weight") + _noise("doc_id", draw.seed)), "importance")
    able = F.col("long") & F.col("score").isNotNull()
    # A row for each whole score, some ten thousand however many documents there are.
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.desc("score")))
    limit = F.floor(F.sum("n").over(Window.partitionBy()) * draw.percent / 100)
    cut = counts.select(F.col("score").alias("at"), (upto - F.col("n")).alias("above"), limit.alias("limit")).where("above < limit")
    high = scored.join(F.broadcast(cut), (F.col("score") == F.col("at")) & able, "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = high.where("above is not null").withColumn("rank", rank)
    columns = ["doc_id", "n_features", "weight", "score"]
    return (drawn.select(*columns, F.when(F.col("rank") <= F.col("limit"), F.col("rank")).alias("rank"))
            .union(high.where("above is null").select(*columns, F.lit(None).cast("long"))))
