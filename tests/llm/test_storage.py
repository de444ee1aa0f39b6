"""Telling rows apart by a filter over ids, and the size of filters."""

import numpy as np
from pyspark.sql import functions as F

from feedframe.llm.storage import FILTER_BITS, MOST_FILTER_BITS, filter_bits, hash_filter, maybe_in, split_by_id, without_ids


def test_rows_are_told_apart_without_python(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).union(spark.createDataFrame([(None, "y")], "doc_id long, text string"))
    ids = spark.range(0, 3000, 7).withColumnRenamed("id", "doc_id")
    maybe, others = split_by_id(docs, ids)
    assert maybe.count() + others.count() == 3001
    assert not {r.doc_id for r in others.collect()} & set(range(0, 3000, 7))
    left = without_ids(docs, ids)
    assert "Python" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [i for i in range(3000) if i % 7]
    assert left.where("doc_id is null").count() == 1


def test_filters_grow_with_their_hashes(spark):
    assert filter_bits(1000) == FILTER_BITS < filter_bits(10_000_000) == MOST_FILTER_BITS
    hashes = spark.range(5000).select(F.xxhash64("id").alias("h"))
    values = np.array([r.h for r in hashes.collect()]).view(np.uint64)
    for bits in (FILTER_BITS, MOST_FILTER_BITS):
        filled = hash_filter(hashes, bits).value
        assert len(filled) == 1 << (bits - 6)
        assert maybe_in(values, filled).all() and maybe_in(values + np.uint64(1 << 50), filled).mean() < 0.01
