"""All-pairs comparisons between a modest number of entities, spread over tasks.

Comparing every topic with every other (profile similarity, stop-set overlap) is
quadratic in the number of topics. Instead of a cross join, or a self-join that
emits every pair sharing a key, each entity is hashed into one of ``blocks``
blocks and copied to the ``blocks`` block pairs it belongs to. Each block pair is
one group of an ``applyInPandas`` call that compares its two blocks with
vectorised code and emits only the results asked for. Group size is about
``2 * entities / blocks``, and the copy factor is ``blocks``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(entities: DataFrame, key: str, blocks: int,
                compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Run ``compare(left, right)`` over every pair of entity blocks.

    ``compare`` receives the two blocks' rows (the same frame twice for a block paired
    with itself) and returns rows of ``schema``. Each unordered pair of entities is
    seen by exactly one call.
    """
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks))
    tagged = entities.withColumn("_blk", b)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    copies = tagged.select("*", other).select(
        "*", F.least("_blk", "_other").alias("_pa"), F.greatest("_blk", "_other").alias("_pb"))
    copies = copies.drop("_other")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pa, pb = int(pdf["_pa"].iloc[0]), int(pdf["_pb"].iloc[0])
        left = pdf[pdf["_blk"] == pa].drop(columns=["_pa", "_pb", "_blk"]).reset_index(drop=True)
        if pa == pb:
            return compare(left, left)
        right = pdf[pdf["_blk"] == pb].drop(columns=["_pa", "_pb", "_blk"]).reset_index(drop=True)
        return compare(left, right)

    return copies.groupBy("_pa", "_pb").applyInPandas(run, schema)
