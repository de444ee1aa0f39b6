"""Topic-to-topic comparisons: crowding-profile similarity and stop-set overlap.

Both are all-pairs questions over topics; ``pairs.block_pairs`` spreads the pairs
over tasks and each task compares its two blocks with numpy or Python sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedframe.operators.pairs import block_pairs

SIMILAR_SCHEMA = "topic string, other_topic string, similarity double, shared long"


def _top3(sim: np.ndarray, shared: np.ndarray, rows: list[str], cols: list[str],
          same: bool) -> list[tuple]:
    out = []
    for i, t in enumerate(rows):
        cands = []
        for j, o in enumerate(cols):
            if (same and i == j) or t == o or np.isnan(sim[i, j]):
                continue
            cands.append((-sim[i, j], o, int(shared[i, j])))
        cands.sort()
        out.extend((t, o, -s, n) for s, o, n in cands[:3])
    return out


def _cosine_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    keys = sorted({k for ks in pd.concat([left["keys"], right["keys"]]) for k in ks})
    pos = {k: i for i, k in enumerate(keys)}

    def dense(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        vals = np.zeros((len(frame), len(keys)))
        mask = np.zeros((len(frame), len(keys)))
        for r, (ks, ls) in enumerate(zip(frame["keys"], frame["levels"])):
            for k, v in zip(ks, ls):
                vals[r, pos[k]] = v
                mask[r, pos[k]] = 1.0
        return vals, mask

    a, ma = dense(left)
    b, mb = dense(right)
    dot = a @ b.T
    na = np.sqrt((a * a) @ mb.T)
    nb = np.sqrt(ma @ (b * b).T)
    shared = ma @ mb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        # Rounded, as the last digits depend on a profile's place in the block: equal profiles must tie.
        sim = np.where((shared > 0) & (na > 0) & (nb > 0), np.round(dot / (na * nb), 12), np.nan)
    lt, rt = list(left["topic"]), list(right["topic"])
    same = left is right
    rows = _top3(sim, shared, lt, rt, same)
    if not same:
        rows += _top3(sim.T, shared.T, rt, lt, False)
    return pd.DataFrame(rows, columns=["topic", "other_topic", "similarity", "shared"])


def profile_similarity(lp: DataFrame, blocks: int = 8) -> DataFrame:
    """For each topic, the three topics with the most alike current profiles (cosine over
    shared (day, band) keys), ranked by similarity then smaller topic name."""
    v = lp.where(F.col("level").isNotNull()).select(
        "topic", F.concat_ws("|", "day", "timeBand").alias("k"),
        F.col("level").cast("double").alias("v"))
    vec = v.groupBy("topic").agg(F.collect_list(F.struct("k", "v")).alias("e")).select(
        "topic", F.col("e.k").alias("keys"), F.col("e.v").alias("levels"))
    cands = block_pairs(vec, "topic", blocks, _cosine_block, SIMILAR_SCHEMA)
    w = Window.partitionBy("topic").orderBy(F.col("similarity").desc(), "other_topic")
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select("topic", F.col("rank").cast("int"), "other_topic", "similarity", "shared")


OVERLAP_SCHEMA = "topic_a string, topic_b string, shared long, jaccard double"


def _overlap_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    rows = []
    same = left is right
    lsets = [set(x) for x in left["ids"]]
    rsets = lsets if same else [set(x) for x in right["ids"]]
    for i, (ta, sa) in enumerate(zip(left["topic"], lsets)):
        for j, (tb, sb) in enumerate(zip(right["topic"], rsets)):
            if (same and j <= i) or ta == tb:
                continue
            n = len(sa & sb)
            if n:
                a, b = (ta, tb) if ta < tb else (tb, ta)
                rows.append((a, b, n, n / len(sa | sb)))
    return pd.DataFrame(rows, columns=["topic_a", "topic_b", "shared", "jaccard"])


def topic_overlap(topic_ids: DataFrame, blocks: int = 8) -> DataFrame:
    """Pairs of topics whose stop sets share ids, with the shared count and Jaccard index.

    ``topic_ids`` has one row per distinct (topic, naptanId).
    """
    sets = topic_ids.groupBy("topic").agg(F.collect_list("naptanId").alias("ids"))
    return block_pairs(sets, "topic", blocks, _overlap_block, OVERLAP_SCHEMA)
