"""Lines shared by made-up documents: templates with variable fields, copies, and odd rows."""

from feedframe.llm.line_dedup import shared_fields, without_repeated_lines


def test_repeated_lines(spark):
    passage = " ".join(f"p{chr(97 + i % 26)}{i % 7}" for i in range(60))
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + k % 23)}{chr(97 + i // 26)}x" for k in range(45))
    docs = [(i, f"{own(i)}\nLast changed on day {i} by editor {own(i)[:3]} with thanks to all\n{own(i + 60)}" + (f"\n{passage}" if i % 10 == 0 else ""))
            for i in range(40)]
    docs += [(100, docs[1][1]), (101, None), (102, ""), (103, "\n\n"), (104, "short line"), (105, "short line"), (None, docs[1][1])]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    got = {r.doc_id: r.text for r in without_repeated_lines(rows).collect()}
    assert got[0] == docs[0][1]
    for i in range(1, 40):
        assert got[i] == f"{own(i)}\n{own(i + 60)}"
    assert 100 not in got
    assert [got[i] for i in (101, 102, 103, 104, 105, None)] == [None, "", "\n\n", "short line", "short line", docs[1][1]]
    assert without_repeated_lines(rows.limit(0)).collect() == []


def test_passage_in_short_lines(spark):
    verse = [f"verse {chr(97 + i)} has {chr(98 + i)}x words" for i in range(12)]
    filler = [" ".join(f"{c}{chr(97 + k)}own" for k in range(26)) for c in "stuvw"]
    docs = [(1, [filler[0], *verse]), (2, [*verse[:6], "", *verse[6:], filler[1]]), (3, [filler[2], *verse[:4], filler[3]]),
            (4, [*verse, ""]), (5, [verse[7], verse[2], filler[4], verse[9], verse[5], verse[0], verse[11], verse[3], verse[8], verse[1]])]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in docs], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(rows).collect()}
    assert got == {1: "\n".join(docs[0][1]), 2: "\n" + filler[1], 3: "\n".join(docs[2][1]), 5: "\n".join(docs[4][1])}


def test_own_lines_of_a_partial_copy_stay(spark):
    passage = " ".join(f"l{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400))
    rows = spark.createDataFrame([(1, passage), (2, f"{passage}\nA note of its own"), (3, passage)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(rows).collect()} == {1: passage, 2: "A note of its own"}


def test_tables_of_other_numbers_stay(spark):
    """Tables with the same layout and words, but other numbers, are no copies."""
    table = lambda k: "\n".join(["Station readings"] + [" ".join(f"{(i * 37 + j * 11 + k * 101) % 997}.{k}" for j in range(12)) for i in range(9)])
    docs = {i: table(i) for i in range(4)} | {9: table(2)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(rows).collect()} == {i: docs[i] for i in range(4)}


def test_copied_lines_count_as_a_whole(spark):
    """Only a line with variants is taken apart into words."""
    copied, varied = (" ".join(f"{c}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)) for c in "cv")
    docs = [(i, f"{copied}\n{varied} {'xyz'[i]}") for i in range(3)]
    rows = shared_fields(spark.createDataFrame(docs, "doc_id long, text string"), 40).where("last < 0").groupBy("doc_id", "line").agg({"words": "sum", "*": "count"})
    assert sorted(map(tuple, rows.select("doc_id", "line", "sum(words)", "count(1)").collect())) == [
        x for i in range(3) for x in ((i, 0, 300, 1), (i, 1, 301, 301))]
