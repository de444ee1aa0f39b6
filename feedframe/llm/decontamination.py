"""Find passages of benchmark items in documents, by winnowed fingerprints.

Of every ``window - GRAM + 1`` consecutive GRAM-word hashes the smallest is a
fingerprint. Documents and items choose by the same rule, so each window of ``window``
shared words has a fingerprint in common. A filter of fixed size over the items'
fingerprints drops nearly all of the documents' before they leave their task; the rest
are joined with the items and extended word by word on both sides. Items shorter than
a window are looked up as a whole, by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import hash_filter, maybe_in, stored
from feedframe.llm.words import NOT_ALPHANUMERIC, hash_words, pieces, runs

GRAM = 5
SEEDS = "array<struct<fingerprint: long, at: int, length: int, around: array<long>>>"


def fingerprints(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Word positions at which a chosen GRAM-word run begins, over all texts."""
    grams = runs(hashes, GRAM)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))  # words up to the text's end
    begins = np.flatnonzero(left >= window)
    best, chosen = grams[begins], begins.copy()
    for j in range(1, window - GRAM + 1):
        other = grams[begins + j]
        chosen = np.where(other <= best, begins + j, chosen)
        best = np.minimum(best, other)
    return np.unique(chosen)


def _seed_lists(hashes: np.ndarray, bounds: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, int]],
                window: int, outside: int) -> pa.Array:
    """The seeds of each text: fingerprint, position, length, and the word hashes around it."""
    at = np.concatenate([f[0] for f in found])
    prints = np.concatenate([f[1] for f in found])
    length = np.concatenate([np.full(len(f[0]), f[2], np.int32) for f in found])
    order = np.argsort(at, kind="stable")
    at, prints, length = at[order], prints[order], length[order]
    text = np.searchsorted(bounds, at, side="right") - 1
    reach = window - GRAM
    near = at[:, None] + np.arange(-reach, GRAM + reach)
    inside = (near >= bounds[text][:, None]) & (near < bounds[text + 1][:, None])
    around = np.where(inside, hashes[np.clip(near, 0, max(0, len(hashes) - 1))] if len(hashes) else 0, np.uint64(outside))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * near.shape[1], pa.int32()),
                                     pa.array(around.ravel().view(np.int64)))
    seeds = pa.StructArray.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array((at - bounds[text]).astype(np.int32)), pa.array(length), lists],
        ["fingerprint", "at", "length", "around"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), seeds)


def _matching(side: str, other: str, positions: list[int]) -> Column:
    """How many of the words at these positions agree before the first that doesn't."""
    count = F.lit(len(positions))
    for i, p in reversed(list(enumerate(positions))):
        count = F.when(F.col(side)[p] != F.col(other)[p], i).otherwise(count)
    return count


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items, contaminated``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an
    item, or of all words of a shorter item. ``items`` lists the ids of the items with
    such an occurrence as strings, sorted. Words are runs of letters and digits;
    A-Z count as a-z and every character beyond ASCII is a letter. Null and empty texts
    have no words and no hits, and items without words occur nowhere. Documents with
    the same doc_id (also null) share their hits, repeated items count once, and
    other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text")

    def item_seeds(batches):
        for batch, texts in pieces(batches, "text"):
            hashes, bounds = hash_words(texts, NOT_ALPHANUMERIC)
            at = fingerprints(hashes, bounds, window)
            found = [(at, runs(hashes, GRAM)[at], window)]
            sizes = np.diff(bounds)
            for n in range(1, window):
                at = bounds[:-1][sizes == n]
                found.append((at, runs(hashes, n)[at], n))
            yield pa.record_batch([batch.column("item_id"), _seed_lists(hashes, bounds, found, window, 1)], ["item_id", "seeds"])

    item_type = items.schema["item_id"].dataType.simpleString()
    known = stored(items.mapInArrow(item_seeds, f"item_id {item_type}, seeds {SEEDS}")
                   .where("item_id is not null").select("item_id", F.inline("seeds")).drop("at").distinct(), "benchmark_fingerprints")
    short = sorted(r.length for r in known.where(F.col("length") < window).select("length").distinct().collect())
    listed = hash_filter(known.select("fingerprint"))

    def document_seeds(batches):
        for batch, texts in pieces(batches, "text"):
            hashes, bounds = hash_words(texts, NOT_ALPHANUMERIC)
            at = fingerprints(hashes, bounds, window)
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
            found = []
            for n, places in [(window, at), *((n, np.flatnonzero(left >= n)) for n in short)]:
                prints = runs(hashes, GRAM if n == window else n)[places]
                keep = maybe_in(prints, listed.value)
                found.append((places[keep], prints[keep], n))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds)),
                                   _seed_lists(hashes, bounds, found, window, 0)], ["doc_id", "n_words", "seeds"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.mapInArrow(document_seeds, f"doc_id {id_type}, n_words long, seeds {SEEDS}"), "document_fingerprints")

    reach = window - GRAM
    spans = (described.select("doc_id", F.inline("seeds"))
             .join(known.withColumnRenamed("around", "item_around"), ["fingerprint", "length"])
             .withColumn("before", F.when(F.col("length") < window, 0)
                         .otherwise(_matching("around", "item_around", list(range(reach - 1, -1, -1)))))
             .withColumn("after", F.when(F.col("length") < window, F.col("length") - GRAM)
                         .otherwise(_matching("around", "item_around", list(range(reach + GRAM, 2 * reach + GRAM)))))
             .where(F.col("before") + GRAM + F.col("after") >= F.col("length"))
             .select("doc_id", "item_id", F.struct((F.col("at") - F.col("before")).alias("begin"),
                                                   (F.col("at") + GRAM + F.col("after")).alias("end")).alias("span")))
    hits = (spans.groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("spans"),
                                        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select(F.col("doc_id").alias("hit_id"), "items", _covered("spans").alias("n_hit")))
    return (described.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def _covered(spans: str) -> Column:
    """Words in the union of sorted spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], state["upto"]))
        return F.struct((state["words"] + new).alias("words"), F.greatest(state["upto"], span["end"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda s: s["words"])
