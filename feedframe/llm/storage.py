"""Small shared steps: stored intermediate tables, bounded broadcasts, hash filters."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.session import run_dir

#: Rows of two or three numbers, so at most about 25 MB.
BROADCAST_ROWS = 1_000_000
#: Least and most bits of a hash filter, as powers of two: 8 to 32 MB wherever it is kept.
FILTER_BITS, MOST_FILTER_BITS = 26, 28


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and go on from the copy.

    The folder is new for each call. Later passes neither recompute ``df`` nor depend
    on the executors that made it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of a few numeric columns for broadcast if it is small.

    Every row has the same small width, so the row count bounds the bytes. A larger
    table stays as it is and Spark joins it with a shuffle.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _place(hashed: Column, bits: int) -> tuple[Column, Column]:
    """Word and bit of a filter with ``2 ** bits`` bits that stand for a 64-bit hash."""
    slot = F.shiftrightunsigned(hashed, 64 - bits)
    return F.shiftright(slot, 6), (slot % 64).cast("int")


def _filter_words(hashes: DataFrame, bits: int) -> DataFrame:
    """The words of a filter that have a bit set, as ``_word, _bits``."""
    word, bit = _place(F.col(hashes.columns[0]), bits)
    return (hashes.select(word.alias("_word"), bit.alias("_bit"))
            .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A filter of fixed size over the 64-bit hashes in the only column of ``hashes``.

    Bit ``h >> (64 - bits)`` is set for each hash ``h``. It lets tasks drop most
    hashes that occur nowhere in ``hashes`` before a shuffle; an exact join has to
    follow. With very many hashes it fills up and drops less, but stays correct.
    """
    words = _filter_words(hashes, bits).toArrow()
    filled = np.zeros(1 << (bits - 6), np.int64)
    filled[words.column("_word").to_numpy()] = words.column("_bits").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(filled.view(np.uint64))


def filter_bits(count: int) -> int:
    """Size of a filter of which so many hashes fill a sixteenth, within the limits."""
    return min(MOST_FILTER_BITS, max(FILTER_BITS, (16 * count).bit_length()))


def maybe_in(hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the table that the filter was made of."""
    slot = hashes >> np.uint64(64 - (len(filled) * 64).bit_length() + 1)
    return (filled[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def split_by_id(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose doc_id may be among ``ids``, and the rows whose doc_id is not.

    A join with ``ids`` then has to shuffle the first part only, and few others with it.
    Rows without a doc_id may be in either part. The filter is joined as a table of at
    most a million words, so that rows are told apart without leaving the JVM.
    """
    words = F.broadcast(stored(_filter_words(ids.select(F.xxhash64("doc_id")), FILTER_BITS), "id_filter"))
    word, bit = _place(F.xxhash64(documents["doc_id"]), FILTER_BITS)
    listed = (word == words["_word"]) & (F.call_function("shiftright", words["_bits"], bit).bitwiseAND(F.lit(1)) == 1)
    return documents.join(words, listed, "left_semi"), documents.join(words, listed, "left_anti")


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` whose doc_id is not among those of ``ids``; rows without a doc_id stay."""
    ids = stored(ids.select("doc_id").distinct(), "dropped_ids")
    maybe, others = split_by_id(documents, ids)
    return others.unionByName(maybe.join(ids.hint("merge"), "doc_id", "left_anti").select(*documents.columns))
