"""Text statistics and verdicts, against plain Python counts on made-up texts."""

import random
import re
from collections import Counter

from feedframe.llm.quality_rules import quality_verdicts, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    count = Counter(windows)
    covered = {i + j for i, x in enumerate(windows) if count[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\t\n", "a", "a b", "a a a a", "a b c\na b c", "x y  z\r\n \n x", " lead", "trail \n", "é|ß <b> 𝄞"]
    texts += ["".join(rng.choices(["a", "b", "c", " ", " ", " ", "\n", "\t", "|", "\x0b", "é"], k=rng.randrange(400))) for _ in range(200)]
    texts.append("word other " * 30_000)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[2:7] for r in text_statistics(rows).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text), (i, text and text[:100])


def test_verdicts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60, 500))), "en", f"s{i % 2}", 1.0) for i in range(900)]
    docs = [(i, t.replace(" ", "%%% ") if i % 10 == 3 else t, *x) for i, t, *x in docs]
    docs += [(1000, None, None, None, 1.0), (1001, "few words", "en", "s0", None), (1002, docs[1][1], "xx", None, None)]
    docs += [docs[0]]
    rows = spark.createDataFrame(docs, "doc_id int, text string, lang string, source string, distance double")
    got = quality_verdicts(rows).collect()
    assert len(got) == len(docs)
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(900) if i % 10 == 3} | {1000, 1001}
    assert quality_verdicts(rows.limit(0)).collect() == []


def test_junk_among_varied_texts(spark):
    rng = random.Random(5)
    docs = []
    for i in range(800):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(200)]
        for k in rng.sample(range(200), rng.randrange(60)):  # texts with few or many marks
            words[k] += rng.choice("|!")
        at = rng.randrange(30)
        words[100:100 + at] = words[:at]
        docs.append((i, " ".join(w + "%%%" if i % 10 == 3 else w for w in words), "en", "s"))
    got = quality_verdicts(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(800) if i % 10 == 3}


def test_small_groups_are_judged(spark):
    rng = random.Random(6)

    def text(least, end=" "):
        return end.join("".join(rng.choices("abcdefgh", k=rng.randrange(least, least + 7))) for _ in range(200))

    rare = [(1000 + i, text(12, "%%% " if i == 3 else " "), "rare", "s") for i in range(9)]  # a language of long words
    for n in (90, 400):
        docs = [(i, text(2, "%%% " if i % 10 == 3 else " "), "en", "s") for i in range(n)] + rare
        got = quality_verdicts(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string")).collect()
        assert {r.doc_id for r in got if not r.kept} == {i for i in range(n) if i % 10 == 3} | {1003}
        assert all(r.distance is not None for r in got)
