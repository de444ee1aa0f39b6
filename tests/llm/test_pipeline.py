"""Each stage of the corpus pipeline on made-up documents, with odd rows in every one."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, kept string, component_id string, hash string"


def own(i: int, n: int = 60) -> str:
    """A text of words that no other document has."""
    return " ".join(f"{chr(97 + i % 26)}{chr(97 + k % 26)}{chr(97 + (k * 7 + i) % 23)}{chr(97 + i // 26)}{chr(97 + k // 26)}" for k in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [("b1", own(500, 20)), (None, own(501, 20)), ("b3", None), ("b4", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, "x", "y", "z") for i, text in rows], SCHEMA)


ODD = [(900, None), (901, ""), (None, own(90)), (None, None)]


def result(stage, spark, rows, folder):
    docs = documents(spark, rows)
    got = stage(spark, docs, folder)
    assert got.schema.fieldNames() == docs.schema.fieldNames()
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_quality_stage(spark, tables):
    good = [(i, own(i, 80)) for i in range(30)]
    rows = [*good, good[3], (50, "too short"), (51, "again and " * 60), *ODD]
    assert result(pipeline.drop_low_quality, spark, rows, tables) == sorted([*good, good[3]], key=str)


def test_line_stage(spark, tables):
    rows = [(1, f"{own(1)}\n{own(2)}"), (2, f"{own(1)}\n{own(3)}"), (3, own(2)), (4, own(4)), (4, own(4)), *ODD]
    expected = [rows[0], (2, own(3)), *rows[3:]]
    assert result(pipeline.drop_repeated_lines, spark, rows, tables) == sorted(expected, key=str)


def test_near_copy_stage(spark, tables):
    long = own(5, 100) + " " + own(6, 100)
    rows = [(1, long), (2, long + " end"), (3, own(7)), (4, long), (5, own(7, 30)), (3, own(7)), *ODD]
    expected = [rows[0], rows[2], rows[4], rows[5], *ODD]
    assert result(pipeline.drop_near_copies, spark, rows, tables) == sorted(expected, key=str)


def test_benchmark_stage(spark, tables):
    rows = [(1, own(8)), (2, f"{own(9)} {own(500, 20)} {own(10)}"), (3, own(11)), (3, own(11)), *ODD]
    assert result(pipeline.drop_benchmark_text, spark, rows, tables) == sorted([rows[0], *rows[2:]], key=str)


def test_all_stages(spark, tables, tmp_path):
    rows = [(i, own(i, 80)) for i in range(20)]
    folder = str(tmp_path)
    documents(spark, [*rows, (30, rows[4][1]), *ODD]).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r.doc_id for r in pipeline.run(spark, folder).collect()) == list(range(20))
