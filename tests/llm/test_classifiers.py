"""Held-out accuracy of both classifiers on made-up texts, and odd rows."""

import random

from feedframe.llm.quality_model import quality_scores
from feedframe.llm.toxicity import toxicity_scores


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(500)]
    docs, labels = [], []
    for i in range(1000):
        words, poor, toxic = rng.choices(vocabulary, k=rng.randrange(20, 120)), i % 4 == 0, i % 5 == 0
        if toxic:  # made-up insults
            words[rng.randrange(len(words))] = rng.choice(["Zonk,", "zibbel"])
        docs.append((i, " ".join(w + "%%%" if poor else w for w in words), 0.5))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(2000, None, None), (2001, "", None), (2001, "", None), (None, "abc", None)]
    labels += [(2000, None, 1), (3000, 1, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((quality_scores, "quality"), (toxicity_scores, "toxic")):
        got = score(docs, labels).collect()
        assert len(got) == 1004 and all(0 <= r.score <= 1 for r in got)
        truth = {r.doc_id: r[column] for r in labels.collect()}
        held_out = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 1000]
        assert sum(r.predicted == truth[r.doc_id] for r in held_out) >= 0.95 * len(held_out) > 100
        assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
        assert score(docs.limit(0), labels).collect() == []


def test_only_a_pair_of_terms_is_telling(spark):
    """Made-up texts are toxic if they have both of two words or neither; each alone says nothing."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(400)]
    docs, labels = [], []
    for i in range(2000):
        zonk, plim = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(vocabulary, k=rng.randrange(20, 90)) + ["zonk"] * zonk + ["plim"] * plim
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(zonk == plim)))
    got = toxicity_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held_out = [r for r in got.collect() if r.held_out]
    assert sum(r.predicted == labels[r.doc_id][1] for r in held_out) >= 0.9 * len(held_out) > 250
