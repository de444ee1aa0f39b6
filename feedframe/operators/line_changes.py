"""Fewest changes between any two lines of the stop network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.session import materialize

#: Joined rows for each pair found so far up to which a search takes its longest step.
LONG_STEP = 8


def fewest_changes(pairs: DataFrame) -> DataFrame:
    """``line_a, line_b, changes`` for all lines that chains of the given pairs join, ``line_a < line_b``.

    A breadth-first search from all lines at once. Pairs that are ``m`` changes apart are
    extended by pairs that are up to ``step`` changes apart, which settles everything up to
    ``m + step``. With the longest step, ``m``, a chain of any length takes a few rounds. In a
    dense network, where that would join far more rows than it finds, the step is 1.
    """
    links = pairs.where("line_a <> line_b").select("line_a", "line_b")
    found = materialize(links.union(links.select("line_b", "line_a")).distinct().toDF("a", "b").withColumn("changes", F.lit(1)))
    far = 1
    while True:
        edge = found.where(F.col("changes") == far)
        meetings = edge.groupBy("b").agg(F.count("*").alias("n")).join(found.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("m")), "b")
        joined, known = meetings.agg(F.sum(F.col("n") * F.col("m"))).first()[0], found.count()
        if not joined:
            return found.where("a < b").select(F.col("a").alias("line_a"), F.col("b").alias("line_b"), "changes")
        step = far if joined <= LONG_STEP * known else 1
        onward = found.where(F.col("changes") <= step).toDF("b", "c", "more")
        reached = (edge.join(onward, "b").where("a <> c").groupBy("a", F.col("c").alias("b"))
                   .agg((F.min("more") + far).alias("changes")))
        found = found.union(materialize(reached.join(found, ["a", "b"], "left_anti")))
        far += step
