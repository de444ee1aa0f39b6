"""Reject documents whose text statistics lie far from those of their language and source.

Two fixed rules come first (length and repeated word windows). For the rest, each
document has a vector of transformed statistics. Per language and source, the minimum
covariance determinant finds the half of the documents that lies closest together: from
medians, concentration steps fit mean and covariance to the nearest half again and
again, which never raises the determinant. Up to half of a source may be junk without
moving the estimates. A document is rejected if its robust Mahalanobis distance is
beyond a cutoff.

All of it is DataFrame expressions and map-side combined aggregates. Each step
reduces a stored table of a few numbers per document to one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import narrow_side, stored

SYMBOLS = "[#*$%&|<>]"
MARKS = "[!?#*$%&|<>=_~^]"
#: The transformed statistics, and the least spread taken for each: nearly constant ones would reject anything.
SPREAD = {"word_length": 0.06, "symbols": 0.05, "repeats": 0.12, "marks": 0.06}
#: Median of the chi-square distribution with as many degrees of freedom.
CHI2_MEDIAN = 3.3567
STEPS = 4


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules use; null and blank texts have no words.

    Neighbouring words and windows are paired by zipping shifted arrays, which is far
    cheaper than looking elements up by position inside a function over the array.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.replace(text, F.lit("\n"), F.lit(" "))
    plain = F.when(spaced.rlike("[\t-\r]|  |^ | $"), F.btrim(F.regexp_replace(spaced, "[ \t-\r]+", " "))).otherwise(spaced)
    rows = (documents.withColumn("_plain", plain).withColumn("_words", F.transform(F.split("_plain", " "), lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.when(F.col("_plain") == "", 0).otherwise(F.size("_words")).cast("long"))
            .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))))
    three = F.arrays_zip(F.slice("_words", F.lit(1), F.size("_words") - 2).alias("a"),
                         F.slice("_words", F.lit(2), F.size("_words") - 2).alias("b"), F.slice("_words", F.lit(3), F.size("_words") - 2).alias("c"))
    windows = F.arrays_zip(F.transform(three, lambda w: F.xxhash64(w)).alias("hash"),
                           F.sequence(F.lit(0), F.size("_words") - 3).alias("at"))
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= 3, F.sort_array(windows)))
    pairs = F.filter(F.arrays_zip(F.col("_windows").alias("a"), F.slice("_windows", F.lit(2), F.size("_windows") - 1).alias("b")),
                     lambda p: p["a"]["hash"] == p["b"]["hash"])
    places = F.array_sort(F.flatten(F.transform(pairs, lambda p: F.array(p["a"]["at"], p["b"]["at"]))))

    def cover(state: Column, at: Column) -> Column:
        return F.struct((state["words"] + at + 3 - F.greatest(at, state["upto"])).alias("words"), (at + 3).alias("upto"))

    covered = F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")), cover, lambda s: s["words"])
    return rows.select(
        *documents.columns, "n_words",
        F.when(F.col("n_words") > 0, F.length("_plain") - F.col("n_words") + 1).otherwise(0).cast("long").alias("word_chars"),
        _occurrences(text, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _occurrences(text, MARKS).alias("n_marks"))


def _occurrences(text: Column, characters: str) -> Column:
    """How many characters of the text are in a regular expression's class."""
    return F.when(text.rlike(characters), F.length(text) - F.length(F.regexp_replace(text, characters, ""))).otherwise(0).cast("long")


def quality_verdicts(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                     cutoff: float = 40.0, min_group: int = 200) -> DataFrame:
    """One row per row of ``documents(doc_id, text, lang, source)`` with its counts and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in three-word windows that occur twice or more. ``kept``: neither that nor
    ``distance`` (squared, scaled to chi-square) over ``cutoff``. Sources with fewer
    than ``min_group`` documents of a language are pooled within the language, and small
    languages with each other; if even those are too few, they are compared with all
    documents. Languages that are pooled count word lengths from their own median.
    Null languages and sources are groups like others. Null, empty and blank texts fail
    the base rules. Repeated rows are judged alike, and columns other than the four
    named are ignored.
    """
    counts = text_statistics(documents.select("doc_id", "text", "lang", "source")).drop("text")
    counts = counts.withColumn("base_failed", (F.col("n_words") < min_words)
                               | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rows = stored(counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.xxhash64("lang", "source").alias("own"), F.xxhash64("lang").alias("language"),
        F.log(chars / words).alias("word_length"), F.sqrt(F.col("n_symbols") / chars).alias("symbols"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
        F.sqrt(F.col("n_marks") / chars).alias("marks")), "quality_statistics")

    good = rows.where(~F.col("base_failed"))
    for key, wider in (("own", F.col("language")), ("language", F.lit(0))):
        large = stored(good.groupBy(key).count().where(F.col("count") >= min_group).select(key, F.lit(True).alias(f"{key}_large")),
                       "quality_groups")
        rows = rows.join(narrow_side(large), key, "left")
        good = good.join(narrow_side(large), key, "left_anti") if key == "own" else good
    rows = rows.withColumn("group", F.when(F.col("own_large"), F.xxhash64("own", F.lit(1)))
                           .when(F.col("language_large"), F.xxhash64("language", F.lit(2))).otherwise(F.lit(0)))
    usual = stored(rows.where(~F.col("base_failed")).groupBy("language").agg(F.percentile_approx("word_length", 0.5).alias("usual")), "quality_languages")
    rows = rows.join(narrow_side(usual), "language", "left")
    pooled = F.coalesce(F.col("word_length") - F.col("usual"), F.lit(0.0))
    good = rows.where(~F.col("base_failed"))
    rows = rows.withColumn("word_length", F.when(F.col("group") == 0, pooled).otherwise(F.col("word_length")))
    members = rows.where(~F.col("base_failed")).select("group", *SPREAD)
    if members.where("group = 0").limit(min_group).count() < min_group:
        everything = good.withColumn("word_length", pooled).select(F.lit(0).cast("long").alias("group"), *SPREAD)
        members = members.where("group <> 0").unionByName(everything)
    fit = _robust_fit(stored(members, "quality_members"), min_group)
    return (rows.join(fit, "group", "left").withColumn("distance", _distance() / F.col("scale"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance"))


def _robust_fit(rows: DataFrame, min_group: int) -> DataFrame:
    """Per group: mean (``m_*``), Cholesky factor of the covariance (``l_*_*``), and scale of the distances.

    Groups under ``min_group`` rows have their medians and the least spreads.
    """
    names = list(SPREAD)
    start = rows.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(c, 0.5).alias(f"m_{c}") for c in names))
    # The first distances are taken from the medians, each statistic in units of its least spread.
    start = stored(start.select("group", "n", *(f"m_{c}" for c in names), *(
        F.lit(SPREAD[a] if a == b else 0.0).alias(f"l_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1])), "quality_start")
    small = start.where(F.col("n") < min_group).drop("n").withColumn("scale", F.lit(1.0))
    fit = start.where(F.col("n") >= min_group).drop("n")
    for step in range(STEPS + 1):
        fit = narrow_side(stored(fit, "quality_fit"))
        near = rows.join(fit, "group").withColumn("distance", _distance())
        half = near.groupBy("group").agg(F.percentile_approx("distance", 0.5, 10_000).alias("half"))
        if step == STEPS:
            # The least spreads are in the covariance already, so texts that hardly vary don't narrow the distances further.
            scaled = fit.join(half.withColumn("scale", F.greatest(F.col("half") / CHI2_MEDIAN, F.lit(1.0))), "group").drop("half")
            return narrow_side(stored(scaled.unionByName(small), "quality_fit"))
        closest = near.join(narrow_side(stored(half, "quality_half")), "group").where("distance <= half")
        moments = closest.groupBy("group").agg(
            *(F.avg(c).alias(f"m_{c}") for c in names),
            *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1]))
        fit = _cholesky(moments, names)


def _cholesky(moments: DataFrame, names: list[str]) -> DataFrame:
    """Factor each group's covariance, with the least spreads added on the diagonal."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"c_{a}_{b}") - sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[:j]), F.lit(0.0))
            moments = moments.withColumn(f"l_{a}_{b}", F.sqrt(rest + SPREAD[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}"))
    return moments.drop(*(f"c_{a}_{b}" for i, a in enumerate(names) for b in names[:i + 1]))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    solved: list[tuple[str, Column]] = []
    for a in SPREAD:
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{a}_{b}") * y for b, y in solved), F.lit(0.0))
        solved.append((a, rest / F.col(f"l_{a}_{a}")))
    return sum((y * y for _, y in solved), F.lit(0.0))
