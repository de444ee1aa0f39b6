"""Near copies by SimHash: fingerprints of word shingles that differ in a few bits.

Fingerprints within ``radius`` bits agree on one of ``radius + 1`` parts of the 64 bits. So
distinct fingerprints meet in groups by the value of each part, and inside a group all are
compared. The comparison is bit-sliced: one machine word holds the same bit of 64
fingerprints, and bitwise counters add up 64 distances at a time. A block of 64 goes as
soon as all its distances are beyond the radius.

A group gives one link for each fingerprint to the first one of its part, not all pairs.
Groups beyond a fixed size are dealt into chunks, and each pair of chunks is a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import narrow_side, stored
from feedframe.llm.words import pieces
from feedframe.operators.graph import component_labels

SEED = 42
#: Fingerprints in a group on average, as long as there are enough values of a part.
GROUP = 4096
#: Largest number of fingerprints of a chunk.
CHUNK = 16_384
#: Pairs of fingerprints that are compared at a time.
TILE = 1 << 22
_SHINGLES_AT_ONCE = 1 << 16
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, n: int = 3) -> int:
    """Bit ``i`` is set if over half of the text's shingles of ``n`` words have it in their hash.

    A text with fewer words is one shingle, and one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, _SHINGLES_AT_ONCE):
        some = words[at:min(at + _SHINGLES_AT_ONCE, last) + n - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def close_pairs(prints: np.ndarray, radius: int):
    """Pairs ``i < j`` of fingerprints that differ in at most ``radius`` bits, as arrays, tile by tile."""
    n = len(prints)
    width = -(-n // 64)
    sliced = np.zeros((64, width * 8), np.uint8)
    for bit in range(64):
        column = np.packbits((prints >> np.uint64(bit) & np.uint64(1)).astype(bool), bitorder="little")
        sliced[bit, :len(column)] = column
    sliced = sliced.view(np.uint64)
    rows = max(1, TILE // (64 * width))
    for top in range(0, n, rows):
        query = prints[top:top + rows]
        left = top // 64
        row = np.repeat(np.arange(len(query)), width - left)
        block = np.tile(np.arange(left, width), len(query))
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        beyond = np.zeros(len(row), np.uint64)
        for bit in range(0, 64, 2):
            x, y = (sliced[i][block] ^ (np.uint64(0) - (query >> np.uint64(i) & np.uint64(1)))[row] for i in (bit, bit + 1))
            # A full adder takes two bits into the lowest counter and carries one on.
            low = counters[0] ^ x
            carry = (counters[0] & x) | (low & y)
            counters[0] = low ^ y
            for i in range(1, len(counters)):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            beyond |= carry
            if bit % 8 == 6:
                near = beyond != _ALL
                if not near.all():
                    row, block, beyond = row[near], block[near], beyond[near]
                    counters = [c[near] for c in counters]
        at, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8), bitorder="little").reshape(-1, 64))
        i, j = top + row[at], block[at] * 64 + bit
        later = (j > i) & (j < n)
        i, j = i[later], j[later]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= radius  # a radius below the counters' range
        yield i[close], j[close]


def first_of_part(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the smallest index in its part, linked by ``close_pairs``."""
    first = np.arange(len(prints))
    for i, j in close_pairs(prints, radius):
        while len(i):
            x, y = first[i], first[j]
            apart = x != y
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first != first[first]).any():
                first = first[first]
    return first


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``src, dst`` from ``prints(id, fingerprint)``: links that join the same parts as all close pairs."""
    kind = prints.schema["id"].dataType.simpleString()
    size = 64 // (radius + 1)
    used = min(size, max(0, math.ceil(math.log2(max(1, prints.count()) / GROUP))))
    keys = [F.shiftrightunsigned("fingerprint", i * size).bitwiseAND(F.lit((1 << used) - 1)) * (radius + 1) + i for i in range(radius + 1)]
    members = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = (members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CHUNK)
             .select("key", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    dealt = (members.join(narrow_side(stored(large, "large_groups")), "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .where((F.col("own") != F.col("other")) | (F.col("chunks") == 1))
             .select("id", "fingerprint", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def linked(group: pa.Table) -> pa.Table:
        ids = group.column("id").combine_chunks()
        first = first_of_part(group.column("fingerprint").to_numpy().view(np.uint64), radius)
        joined = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"src": ids.take(pa.array(joined)), "dst": ids.take(pa.array(first[joined]))})

    return dealt.groupBy("key", "a", "b").applyInArrow(linked, f"src {kind}, dst {kind}")


def simhash_classes(documents: DataFrame, radius: int = 3, n: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row of ``documents(doc_id, text)``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id that
    links of at most ``radius`` differing bits reach. Null and empty texts have the fingerprint
    zero, which is linked like any other. Rows without a doc_id have no component and link
    nothing; repeated rows stay.
    """
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def printed(batches):
        for batch, texts in pieces(batches, "text"):
            found = np.array([fingerprint(t, n) for t in texts], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = stored(docs.mapInArrow(printed, f"doc_id {kind}, fingerprint long"), "fingerprints")
    prints = stored(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last")), "distinct_fingerprints")
    labels = component_labels(stored(fingerprint_links(prints.select("id", "fingerprint"), radius), "fingerprint_links"))
    shared = (prints.join(labels, "id", "left").where("component is not null or id < last")
              .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return (rows.join(narrow_side(stored(shared, "shared_fingerprints")), "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
