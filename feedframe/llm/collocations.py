"""Frequent phrases whose words attract each other, per language.

The texts are read as paths through a weighted de Bruijn graph: a node is a run of words,
an edge is the run of ``longest`` words that joins two of them, and its weight is how often
it occurs. Only edges are counted in the texts, one for each word: the run that begins
there, cut short where its piece of text ends. A shorter phrase's count is the flow through
its node: the weights of all edges that go on from it, and the runs that end with it.

A node whose flow runs along a single edge is the inside of a longer phrase. Such unary
paths are compacted: only the longer phrase stays.

A first pass finds the pairs of words that are frequent enough. No frequent phrase contains
any other pair, so a rare pair ends a piece of text too, and most runs stay short.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedframe.llm.storage import hash_filter, maybe_in, narrow_side, stored
from feedframe.llm.words import distinct, find_words, mix, pieces, runs, spaced

#: Between pieces of text; phrases do not cross them.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True


#: Bytes of text in work at a time. Each needs some hundred bytes of memory.
AT_ONCE = 1 << 19


@dataclass(frozen=True)
class Phrases:
    """Phrases of 2 to ``longest`` words that occur ``least`` times; the ``top`` of each language."""

    longest: int = 5
    least: int = 100
    top: int = 2000


class _Runs:
    """The words of some texts and their pairs: which words have a next one in their piece."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.words = words = find_words(texts, SEPARATORS)
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        passed = np.cumsum(BREAKS[words.data])
        piece = passed[words.begin]
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.salt = np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)[self.text]
        self.pairs = mix(runs(words.hashes, 2) + self.salt[:-1])


def _with_lang(batches):
    for batch, texts in pieces(batches, "text", AT_ONCE):
        yield texts, batch.column("lang").to_pylist()


def frequent_pairs(docs: DataFrame, least: int) -> DataFrame:
    """Hashes of the pairs of neighbouring words that occur ``least`` times in their language."""

    def counted(batches):
        for texts, langs in _with_lang(batches):
            found = _Runs(texts, langs)
            pairs = found.pairs[found.joined]
            number, first = distinct(pairs)
            yield pa.record_batch([pa.array(pairs[first].view(np.int64)), pa.array(np.bincount(number, minlength=len(first)))], ["pair", "n"])

    return docs.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair")


def edges(docs: DataFrame, options: Phrases) -> DataFrame:
    """``lang, size, phrase, n``: the longest run that begins at each word, and how often."""
    known = hash_filter(frequent_pairs(docs, options.least))

    def counted(batches):
        for texts, langs in _with_lang(batches):
            found = _Runs(texts, langs)
            hashes = found.words.hashes
            on = np.concatenate((found.joined & maybe_in(found.pairs, known.value), [False]))[:len(hashes)]
            size, key, more = np.ones(len(hashes), np.int64), mix(hashes + found.salt), on
            for k in range(1, options.longest):
                at = np.flatnonzero(more)
                size[at] += 1
                key[at] = mix(key[at] * np.uint64(31) + hashes[at + k])
                more = np.zeros_like(on)
                more[at] = on[at + k]
            number, first = distinct(key)
            data, offsets = spaced(found.words)
            begin = offsets[first]
            length = offsets[first + size[first]] - 1 - begin
            ends = np.concatenate(([0], np.cumsum(length)))
            source = np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])
            phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[source]))
            yield pa.record_batch([pa.array(langs, pa.string()).take(pa.array(found.text[first])), pa.array(size[first].astype(np.int32)),
                                   phrases.cast(pa.string()), pa.array(np.bincount(number, minlength=len(first)))], ["lang", "size", "phrase", "n"])

    return (docs.mapInArrow(counted, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(found: DataFrame, options: Phrases) -> DataFrame:
    """``lang, size, phrase, n`` of every phrase that occurs ``least`` times, from all ``edges``.

    From the longest phrases down, each node adds up the edges that go on from it and the
    runs that end with it.
    """
    level = found.where(F.col("size") == options.longest)
    counts = level.where(F.col("n") >= options.least)
    for size in range(options.longest - 1, 0, -1):
        on = level.select("lang", F.lit(size).alias("size"), F.substring_index("phrase", " ", size).alias("phrase"), "n")
        level = stored(on.union(found.where(F.col("size") == size)).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")), "phrase_nodes")
        counts = counts.union(level.where(F.col("n") >= options.least))
    return counts


def _rest(phrase: str, words: int) -> F.Column:
    """The phrase without its first ``words`` words."""
    return F.expr(f"substring({phrase}, length(substring_index({phrase}, ' ', {words})) + 2)")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame, longest: int) -> DataFrame:
    """Each phrase with the cut of the lowest score."""
    cuts = F.array(*[F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("first"), _rest("phrase", k).alias("rest")))
                     for k in range(1, longest)])
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.filter(cuts, lambda x: x.isNotNull())).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut.*")
    part = counts.select("lang", "phrase", "n")
    cut = (cut.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
           .join(narrow_side(stored(totals, "language_sizes")), "lang"))
    # Decimals: the products pass 64 bits. They are exact up to 10**15 for each count.
    exact = F.expr("(1000 * cast(a as decimal(15)) * cast(n as decimal(16))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    lowest = F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("found")
    return cut.withColumn("score", exact).groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "found.*")


def collocations(documents: DataFrame, options: Phrases = Phrases()) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases by score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words. The score is
    1000 * a * n / (l * r), rounded down, of the cut for which it is lowest. Phrases that
    occur only inside a longer one are left out. A null lang counts as ``und``; null and empty
    texts have no words; repeated rows count each time. Equal words are told by 64-bit hashes
    when rare pairs are left out, and by their text when they are counted.
    """
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = stored(edges(docs, options), "phrase_edges")
    totals = found.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = stored(phrase_counts(found, options), "phrase_counts")
    longer = counts.where("size > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), _rest("phrase", 1))).alias("phrase"), F.col("n").alias("edge"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("edge").alias("edge"))
    kept = (counts.where("size > 1").join(inside, ["lang", "phrase"], "left")
            .where("edge is null or edge < n").select("lang", "size", "phrase", "n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(kept, counts, totals, options.longest).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= options.top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
