"""Drop lines that follow a template which earlier documents already had.

Lines are parsed like log messages, by a tree of fixed depth: first by their number of
words, then by their leading words, in which all digits are equal. Lines of one leaf that share
most words place by place follow one template; the places where they differ are its
variable fields. A place's word belongs to a template if enough documents have it there,
and shorter lines need more documents, as they recur by chance.

Short lines also go with their neighbours: a run of lines whose leaves follow each other
in an earlier document too, and whose words were all there before, counts as one passage.

The first document with a template keeps its line, and all others lose theirs. A
document goes as a whole only if it loses lines and has none of its own.

Leaves are counted first. Lines of a leaf that has the same words everywhere are copies
and count as a whole. Only lines of leaves with several documents and different words are
taken apart, and their words are counted with partial sums, so that a line of a million
documents is a few rows per task.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import hash_filter, maybe_in, split_by_id, stored
from feedframe.llm.words import WHITE_SPACE, hash_words, mix, pieces

LEADING = 3
DIGITS = re.compile(rb"[0-9]+")


def leaves(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of all texts: text, place in it, leaf, and their words' hashes with bounds.

    Digits are equal in the leaf only. Lines with other numbers thus meet, but don't count as the same.
    """
    lines = [t.split(b"\n") for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(x) for x in lines])
    place = np.concatenate([np.arange(len(x)) for x in lines])
    hashes, bounds = hash_words([x for own in lines for x in own], WHITE_SPACE)
    leading, begin = hash_words([DIGITS.sub(b"0", b" ".join(x.split(None, LEADING)[:LEADING])) for own in lines for x in own], WHITE_SPACE)
    size = np.diff(bounds)
    leaf = size.astype(np.uint64)
    for i in range(LEADING):
        word = np.where(size > i, leading[np.minimum(begin[:-1] + i, max(0, len(leading) - 1))] if len(leading) else 0, np.uint64(i))
        leaf = mix(leaf * np.uint64(31) + word)
    return text, place, leaf, hashes, bounds


def placed(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each word together with its place in its line, for lines of so many words."""
    at = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
    return mix(hashes + at.astype(np.uint64))


def passages(text: np.ndarray, leaf: np.ndarray, size: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, last line and hash of the shortest runs of two or more lines with so many ``words``.

    Each line begins one run and ends one, where its text is long enough. Any longer run
    is thus covered by runs inside it. Blank lines must be left out before.
    """
    upto = np.concatenate(([0], np.cumsum(size)))
    line = np.arange(len(size))
    first = np.concatenate((line, np.searchsorted(upto, upto[1:] - words, side="right") - 1))
    last = np.concatenate((np.searchsorted(upto, upto[:-1] + words) - 1, line))
    inside = (first >= 0) & (last < len(size)) & (first < last)
    first, last = first[inside], last[inside]
    first, last = np.unique(np.stack((first, last))[:, text[first] == text[last]], axis=1)
    total = np.full(len(first), words, np.uint64)
    for i in range((last - first).max(initial=-1) + 1):
        more = first + i <= last
        total[more] = mix(total[more] * np.uint64(31) + leaf[first[more] + i])
    return first, last, total


def shared_fields(docs: DataFrame, evidence: int) -> DataFrame:
    """``doc_id, line, last, size, words, field``: what lines and runs may have in common with other documents.

    A line whose leaf has variants gives a row for each of its words, any other line one row
    for all its ``words``. Their ``last`` is -1. A run gives one row with its last line, and
    the number of its lines as ``size``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def key_rows(batches):
        for batch, texts in pieces(batches, "text"):
            text, _, leaf, hashes, bounds = leaves(texts)
            size = np.diff(bounds)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(placed(hashes, size))))
            filled = size > 0
            text, leaf, content = text[filled], leaf[filled], (sums[bounds[1:]] - sums[bounds[:-1]])[filled]
            first, _, run = passages(text, leaf, size[filled], evidence)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(np.concatenate((text, text[first])))),
                                   pa.array(np.concatenate((leaf, run)).view(np.int64)),
                                   pa.array(np.concatenate((content, np.zeros(len(run), np.uint64))).view(np.int64))], ["doc_id", "key", "content"])

    shared = stored(docs.mapInArrow(key_rows, f"doc_id {kind}, key long, content long").groupBy("key")
                    .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.min("content") < F.max("content")).alias("varied"))
                    .where("a < b").select("key", "varied"), "shared_lines")
    known, varied = hash_filter(shared.select("key")), hash_filter(shared.where("varied").select("key"))

    def field_rows(batches):
        for batch, texts in pieces(batches, "text"):
            text, place, leaf, hashes, bounds = leaves(texts)
            size = np.diff(bounds)
            filled = np.flatnonzero(size > 0)
            chosen = filled[maybe_in(leaf[filled], known.value)]
            apart = maybe_in(leaf[chosen], varied.value)
            whole, taken = chosen[~apart], np.zeros(len(size), bool)
            taken[chosen[apart]] = True
            words = np.repeat(taken, size)
            line = np.concatenate((np.repeat(np.arange(len(size)), size)[words], whole))
            field = np.concatenate((mix(leaf[line[:len(line) - len(whole)]] + placed(hashes, size)[words]), leaf[whole]))
            weight = np.concatenate((np.ones(len(line) - len(whole), np.int64), size[whole]))
            first, last, run = passages(text[filled], leaf[filled], size[filled], evidence)
            common = maybe_in(run, known.value)
            first, last, run = first[common], last[common], run[common]
            begin = np.concatenate((line, filled[first]))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(text[begin])), pa.array(place[begin].astype(np.int32)),
                                   pa.array(np.concatenate((np.full(len(line), -1), place[filled[last]])).astype(np.int32)),
                                   pa.array(np.concatenate((size[line], last - first + 1)).astype(np.int32)),
                                   pa.array(np.concatenate((weight, np.ones(len(run), np.int64))).astype(np.int32)),
                                   pa.array(np.concatenate((field, run)).view(np.int64))], ["doc_id", "line", "last", "size", "words", "field"])

    return docs.mapInArrow(field_rows, f"doc_id {kind}, line int, last int, size int, words int, field long")


def repeated_lines(documents: DataFrame, evidence: int = 40, share: float = 0.8) -> DataFrame:
    """``doc_id, dropped, seen``: numbers of the lines to drop, and of all that earlier documents had.

    Lines are counted from 0. A line was seen if at least ``share`` of its words were at
    their places in a document with a smaller doc_id. It goes if that holds for words which
    at least ``evidence / words of the line`` documents, and two, have there, or if it is in
    a run of seen lines with ``evidence`` words that an earlier document has as well. Blank
    lines always stay. Documents that lose no line are left out.
    """
    docs = documents.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Read from the texts twice and joined by a shuffle at every size: the rows grow with the texts.
    rows = shared_fields(docs, evidence)
    fields = rows.groupBy("field").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = rows.join(fields.hint("merge"), "field").where(F.col("first") < F.col("doc_id")).withColumn("common", F.col("n") * F.col("size") >= evidence)
    found = (later.groupBy("doc_id", "line", "last").agg(F.sum("words").alias("n"), F.sum(F.when(F.col("common"), F.col("words")).otherwise(0)).alias("n_common"), F.first("size").alias("size"))
             .where((F.col("last") >= 0) | (F.col("n") >= share * F.col("size")))
             .select("doc_id", F.struct("line", "last", "size", (F.col("n_common") >= share * F.col("size")).alias("common")).alias("found")))

    def judged(batches):
        for batch in batches:
            lines = [_judge(*(np.array([r[k] for r in own]) for k in ("line", "last", "size", "common"))) for own in batch.column("found").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array([x[i] for x in lines], pa.list_(pa.int32())) for i in (0, 1))], ["doc_id", "dropped", "seen"])

    return (found.groupBy("doc_id").agg(F.collect_list("found").alias("found"))
            .mapInArrow(judged, f"doc_id {kind}, dropped array<int>, seen array<int>").where(F.size("dropped") > 0))


def _judge(line: np.ndarray, last: np.ndarray, size: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines to drop and lines seen of one document, from its seen lines (``last`` is -1) and shared runs."""
    single = last < 0
    order = np.argsort(line[single])
    seen, gone = line[single][order], common[single][order]
    begin, end = np.searchsorted(seen, line[~single]), np.searchsorted(seen, last[~single], side="right")
    whole = end - begin == size[~single]
    edges = np.bincount(begin[whole], minlength=len(seen) + 1) - np.bincount(end[whole], minlength=len(seen) + 1)
    return seen[gone | (np.cumsum(edges)[:-1] > 0)], seen


def without_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without the lines of ``repeated_lines`` and without documents made of them.

    All columns stay; only ``text`` changes. A document that loses lines goes as a whole if
    every other line of it is blank or was seen in earlier documents. Documents without
    repeated lines, among them null and empty texts, are returned as they are. Rows with the
    same doc_id count as one document and lose the same lines; rows without a doc_id are
    left alone.
    """
    found = stored(repeated_lines(documents, **options).select("doc_id", F.col("dropped").alias("_dropped"), F.col("seen").alias("_seen")), "repeated_lines")
    maybe, others = split_by_id(documents, found)
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    own = F.exists(F.filter(lines, lambda x, i: ~F.array_contains("_seen", i)), lambda x: x.rlike(r"[^ \t-\r]"))
    changed = (maybe.join(found.hint("merge"), "doc_id", "left").where(F.col("_dropped").isNull() | own)
               .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(left)))
    return others.unionByName(changed.select(*documents.columns))
