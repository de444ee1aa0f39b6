import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedframe.llm.collocations import Phrases, _scored, collocations


def expected(docs, options):
    """The same phrases, from counts of every run of words."""
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, options.longest + 1) for i in range(len(words) - k + 1))
    phrases = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= options.least}
    rows = {}
    for (lang, words), a in phrases.items():
        longer = (n for (other, w), n in phrases.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w))))
        if any(100 * n >= 100 * a for n in longer):
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, b" ".join(words), counts[lang, words[:k]], counts[lang, words[k:]]))
    return [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, own in rows.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:options.top], 1)]


def test_phrases_equal_counts_of_all_runs(spark):
    rng = np.random.default_rng(2)
    words = np.array(["New", "york", "the", "été", "of", "a", "city-hall", "日本", "x.", "y\n", "q?!", "z\t", "in spite of the", "New york city"])
    docs = [(["en", "fr", None, "und"][i % 4], " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(200)]
    docs += [("en", None), ("en", ""), ("fr", " .. "), ("en", "every word, every word " * 20_000), (None, "word")]
    for options in (Phrases(5, 8, 40), Phrases(3, 3, 1000)):
        table = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 as n", "'p' as phrase", "2 as size")
        found = [tuple(r) for r in collocations(table, options).collect()]
        assert sorted(found) == sorted(expected(docs, options)) and found


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**14
    counts = spark.createDataFrame([("en", 1, "a", 3 * big), ("en", 1, "b", 7 * big + 1), ("en", 2, "a b", 2 * big + 3)], "lang string, size int, phrase string, n long")
    totals = spark.createDataFrame([("en", 9 * 10 * big + 7)], "lang string, n long")
    row = _scored(counts.where(F.col("size") == 2), counts, totals, 5).first()
    assert row.score == 1000 * (2 * big + 3) * (90 * big + 7) // (3 * big * (7 * big + 1))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
