"""Exact Jaccard self-join of documents on their word n-grams, as connected classes.

Two documents whose n-gram sets differ in at most ``d`` n-grams must agree on one of
``d + 1`` parts of the universe. Each set is therefore dealt into segments by hash
range; how many follows from the sizes a *band* covers. Every segment's content gives
one signature. For small sets, whose segments would hold one or two n-grams and meet
by chance, segments are fewer and also indexed with each one n-gram left out: such a
segment survives one difference and so counts twice. ``Band`` picks the cheaper mix.

1. All signatures are counted once; those of two or more different sets go into a
   filter of fixed size. Copies have one set and one node, however many there are.
2. A second pass over the texts keeps each document's repeated signatures and a
   512-bit parity sketch, whose Hamming distance never exceeds the sets' difference.
3. In each bucket, every set is compared with the most connected one only. That joins
   large groups of near copies without listing their pairs. Buckets are rows of two
   numbers; sketches are looked up for the pairs that are left.
4. What is still in different parts is compared pairwise within its bucket, but only
   against sets outside the bucket's main part.
5. Pairs that the sketches can't rule out are compared by longer ones, which grow with
   the sets, and then verified on the full sets.

No candidate is left out, so the classes are exact, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import filter_bits, hash_filter, maybe_in, narrow_side, split_by_id, stored
from feedframe.llm.words import WHITE_SPACE, hash_words, mix, pieces, runs
from feedframe.operators.graph import component_labels

#: Sizes of one band grow by this factor.
BAND_GROWTH = 1.4
#: Units of agreement beyond the least number, so that empty segments can be left out.
SPARE = 0.05
#: Cost of comparing by chance, in signatures, and the share of text that unrelated documents have in common.
CHANCE_COST, COMMON_SHARE = 30, 0.5
SKETCH = [f"s{i}" for i in range(8)]


@dataclass(frozen=True)
class Similarity:
    """Linked: ``100 * intersection >= percent * union`` of the ``words``-word n-grams."""

    words: int = 5
    percent: int = 80

    def difference(self, sizes: int) -> int:
        """Most n-grams that two linked sets with ``sizes`` n-grams in all may differ in."""
        return (100 - self.percent) * sizes // (100 + self.percent)


@dataclass(frozen=True)
class Band:
    """How sets whose smaller partner has a size within one band are cut into segments."""

    key: int
    largest: int
    deleted: int
    whole: int

    @staticmethod
    @functools.cache
    def of(key: int, rule: Similarity) -> Band:
        largest = math.ceil(BAND_GROWTH ** (key + 1))
        units = rule.difference(largest + largest * 100 // rule.percent) + 1
        if units > 1:
            units += math.ceil(SPARE * units)

        def cost(deleted: int) -> float:
            segments = units - deleted if 2 * deleted <= units else deleted
            width = largest / segments
            if deleted:  # all segments with deletions
                return segments * (1 + width) + CHANCE_COST * segments * COMMON_SHARE ** (width - 1)
            return segments + CHANCE_COST * segments * COMMON_SHARE ** width

        half = math.ceil(units / 2)
        deleted = half if units > 1 and cost(half) < cost(0) else 0
        return Band(key, largest, deleted, 0 if deleted else units)


def band_keys(size: int, rule: Similarity) -> range:
    """Bands in which a set of this size can have partners, as the smaller or the larger one."""
    step = math.log(BAND_GROWTH)
    least = max(1, -(-size * rule.percent // 100))
    return range(int(math.log(least) / step), int(math.log(size) / step) + 1)


def signatures(grams: np.ndarray, rule: Similarity) -> np.ndarray:
    """Signatures of a set, given as sorted distinct 64-bit hashes."""
    size, found = len(grams), []
    mixed = mix(grams + np.uint64(77))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))
    for key in band_keys(size, rule):
        band = Band.of(key, rule)
        count = band.deleted + band.whole
        borders = (np.arange(1, count) * (2.0**64 / count)).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(grams, borders), [size]))
        width = np.diff(at)
        total = sums[at[1:]] - sums[at[:-1]]
        salt = mix(np.arange(count, dtype=np.uint64) + np.uint64((key + 1) << 32))
        own, filled = [total + salt], [width > 0]
        if band.deleted:
            segment = np.repeat(np.arange(count), width)
            own.append((total - 0)[segment] - mixed + salt[segment])
            filled.append(width[segment] > 1)
        own, filled = np.concatenate(own), np.concatenate(filled)
        partner = max(size * 100 // rule.percent if size <= band.largest else 0, min(size, band.largest))
        agree = np.minimum(width, 2 if band.deleted else 1).sum()
        if agree > rule.difference(size + partner):  # enough segments to do without the empty ones
            own = own[filled]
        found.append(own)
    return mix(np.concatenate(found))


def gram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted; a shorter text is one n-gram as a whole."""
    hashes, bounds = hash_words(texts, WHITE_SPACE)
    grams = runs(hashes, words)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        count = int(end - begin)
        if count >= words:
            own = np.sort(grams[begin:end - words + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield runs(hashes[begin:end], count) if count else hashes[:0]


def node_of(grams: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def sketch(grams: np.ndarray) -> np.ndarray:
    """512 parity bits: bit ``b`` says whether an odd number of n-grams hash to ``b``."""
    odd = np.bincount((mix(grams + np.uint64(5)) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> bytes:
    """Parity bits as in ``sketch``, but two to four for each n-gram."""
    bits = 64 << (len(grams) // 32).bit_length()
    odd = np.bincount((mix(grams + np.uint64(5)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """At least so many n-grams are in only one of the sets with these long sketches.

    The halves of a sketch, added up, are the sketch of half the length.
    """
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def jaccard_classes(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id that can be reached over links. Words are
    separated by ASCII white space and A-Z count as a-z. Null, empty and blank texts
    have no n-grams and no links. Repeated rows come back as often as they occur, in
    one class. Rows without a doc_id take part in no class (null). Other columns of
    ``documents`` are ignored.
    """
    docs = documents.select("doc_id", "text")
    percent, words = rule.percent, rule.words

    def all_signatures(batches):
        for _, texts in pieces(batches, "text"):
            nodes, found = [], []
            for grams in gram_sets(texts, words):
                if len(grams):
                    found.append(signatures(grams, rule))
                    nodes.append(np.full(len(found[-1]), node_of(grams)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))],
                                      ["signature", "node"])

    repeated = stored(docs.select("text").mapInArrow(all_signatures, "signature long, node long")
                      .groupBy("signature").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                      .where("a < b").select("signature"), "ngram_join_signatures")
    known = hash_filter(repeated, filter_bits(repeated.count()))

    def described(batches):
        for batch, texts in pieces(batches, "text"):
            rows = []
            for grams in gram_sets(texts, words):
                shared = signatures(grams, rule) if len(grams) else grams
                shared = np.unique(shared[maybe_in(shared, known.value)]).view(np.int64)
                rows.append((len(grams), node_of(grams) if len(grams) else None, shared if len(shared) else None,
                             *(sketch(grams).tolist() if len(shared) else [None] * len(SKETCH))))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.int64()] * len(SKETCH)]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "node", "shared", *SKETCH])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described_docs = stored(docs.mapInArrow(described, f"doc_id {id_type}, n_shingles long, node long, shared array<long>, "
                                            + ", ".join(f"{c} long" for c in SKETCH)), "ngram_join_sets")

    candidates = stored(described_docs.where("shared is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), *(F.first(c).alias(c) for c in ("n_shingles", "shared", *SKETCH))), "ngram_join_candidates")
    members = (candidates.withColumn("weight", F.size("shared") / F.col("n_shingles"))
               .select("doc", "weight", F.explode("shared").alias("signature")))
    sketches = candidates.select("doc", "n_shingles", *SKETCH)

    links = _verified(docs, _hub_pairs(members, sketches, rule), words, percent)
    parts = component_labels(links).select(F.col("id").alias("doc"), "component")
    more = _verified(docs, _pairs_between_parts(members, sketches, parts, rule), words, percent)
    parts = component_labels(links.union(more))

    first = (described_docs.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
             .join(narrow_side(parts), "id", "left")
             .select("node", F.coalesce("component", "id").alias("part")))
    # Nodes of a single document need no lookup: only repeated sets and linked ones are joined.
    moved = stored(first.join(described_docs.select("node", "doc_id"), "node")
                   .where(F.col("part") != F.col("doc_id")).select("node", "part").distinct(), "ngram_join_classes")
    return (described_docs.join(narrow_side(moved), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id")).alias("component_id")))


def _may_link(rule: Similarity, one: str, other: str):
    """False only if the sketches prove that the two sets differ in too many n-grams."""
    apart = sum((F.bit_count(F.col(f"{one}.{c}").bitwiseXOR(F.col(f"{other}.{c}"))) for c in SKETCH), F.lit(0))
    sizes = F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")
    return (100 + rule.percent) * apart <= (100 - rule.percent) * sizes


def _hub_pairs(members: DataFrame, sketches: DataFrame, rule: Similarity) -> DataFrame:
    """Each set (``src``) with the most connected set of its buckets (``dst``).

    A text that others were copied from shares more of its segments than any copy
    does, so that it comes first in all of them.
    """
    hubs = (members.groupBy("signature").agg(F.max(F.struct("weight", "doc")).alias("hub"), F.min("doc").alias("a"), F.max("doc").alias("b"))
            .where("a < b").select("signature", F.col("hub.doc").alias("dst")))
    pairs = (members.select("signature", F.col("doc").alias("src")).join(hubs, "signature")
             .where("src <> dst").select("src", "dst").distinct())
    return (pairs.join(sketches.alias("m"), F.col("src") == F.col("m.doc")).join(sketches.alias("h"), F.col("dst") == F.col("h.doc"))
            .where(_may_link(rule, "m", "h")).select("src", "dst").distinct())


def _pairs_between_parts(members: DataFrame, sketches: DataFrame, parts: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs of one bucket that aren't connected yet."""
    members = members.join(narrow_side(parts), "doc", "left").withColumn("part", F.coalesce("component", "doc")).drop("component")
    mixed = (members.groupBy("signature").agg(F.max(F.struct("weight", "doc", "part")).alias("hub"),
                                              F.min("part").alias("a"), F.max("part").alias("b"))
             .where("a < b").select("signature", F.col("hub.part").alias("main")))
    rows = members.drop("weight").join(mixed, "signature").join(sketches, "doc")
    return (rows.where("part <> main").alias("o").join(rows.alias("m"), "signature")
            .where((F.col("o.part") != F.col("m.part")) & _may_link(rule, "o", "m"))
            .select(F.greatest("o.doc", "m.doc").alias("src"), F.least("o.doc", "m.doc").alias("dst")).distinct())


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that are linked, by their full n-gram sets.

    Sets are larger than texts. They are made where the texts are read and sent once, the
    one of ``src`` for each of its pairs, to the task that has the set of ``dst``. Long
    sketches, a small part of that size, go the same way before and leave few pairs.
    """
    pairs = stored(pairs, "ngram_join_pairs")
    ends = pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst"))
    docs, _ = split_by_id(docs, ends)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def sketches(batches):
        for batch, texts in pieces(batches, "text"):
            sets = list(gram_sets(texts, words))
            yield pa.record_batch([batch.column("src"), batch.column("dst"), pa.array([len(g) for g in sets], pa.int64()),
                                   pa.array([long_sketch(g) for g in sets], pa.binary())], ["src", "dst", "size", "sketch"])

    def full_sets(batches):
        for batch, texts in pieces(batches, "text"):
            sets = [g.view(np.int64) for g in gram_sets(texts, words)]
            yield pa.record_batch([batch.column("src"), batch.column("dst"), pa.array(sets, pa.list_(pa.int64()))], ["src", "dst", "grams"])

    def close(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("a_size", "b_size", "a_sketch", "b_sketch"))
            yield batch.select(["src", "dst"]).filter(pa.array(
                [(100 + percent) * least_difference(a, b) <= (100 - percent) * (m + n) for m, n, a, b in zip(*columns)], pa.bool_()))

    def side_by_side(pairs: DataFrame, made, columns: str) -> DataFrame:
        """``src, dst`` with what is ``made`` of both texts, as columns that begin with ``a_`` and ``b_``."""
        def made_of(column: str, pairs: DataFrame, name: str) -> DataFrame:
            rows = (docs.join(narrow_side(pairs), F.col("doc_id") == F.col(column)).select("src", "dst", "text")
                    .mapInArrow(made, f"src {doc_type}, dst {doc_type}, {columns}"))
            return rows.toDF("src", "dst", *(f"{name}_{c}" for c in rows.columns[2:]))

        hubs = stored(pairs.select("dst").distinct().select(F.col("dst").alias("src"), "dst"), "ngram_join_ends")
        return made_of("src", pairs, "a").join(made_of("dst", hubs, "b").drop("src").dropDuplicates(["dst"]).hint("merge"), "dst")

    pairs = stored(side_by_side(pairs, sketches, "size long, sketch binary").mapInArrow(close, f"src {doc_type}, dst {doc_type}"), "ngram_join_close_pairs")
    both = side_by_side(pairs, full_sets, "grams array<long>").withColumn("common", F.size(F.array_intersect("a_grams", "b_grams")))
    return stored(both.where(100 * F.col("common") >= percent * (F.size("a_grams") + F.size("b_grams") - F.col("common")))
                  .select("src", "dst"), "ngram_join_links")
