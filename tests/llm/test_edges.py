"""Empty tables, nulls in every column, blank and repeated rows, and columns with names that the operators use."""

import pytest

import corpus_pipeline
from parcelspark.llm import mixing, quality, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, size int"
# Rows made up for the test.
ODD = [(1, None, None, None, None, "x", 1), (2, "", "en", "a", 0, None, None), (3, " \n\t", None, "a", 3, None, 2),
       (4, "one two", "en", None, 7, "y", 3), (4, "one two", "en", None, 7, "y", 3), (None, "one two", None, "b", 7, None, 4),
       (5, "x" * 300_000, "en", "b", 300_000, "z", 5), (6, "ONE two", "en", "c", 7, None, 6)]


@pytest.fixture(params=["empty", "odd"])
def stored(request, spark, tmp_path):
    full = request.param == "odd"
    tables = {"documents": (ODD, DOCS), "labels": ([(4, 1), (6, 0), (5, None), (None, 1)], "doc_id long, quality int"),
              "pages": ([(1, None, None), (2, "", ""), (3, "http://a.com/x", "<p>Unclosed <b>text"), (3, "http://a.com/x", "<p>Unclosed <b>text"),
                         (None, "http://a.com/y", "<p>No id")],
                        "page_id long, url string, html string"),
              "embeddings": ([(0, None), (50, [1.0, None]), (1, [1.0, 2.0]), (100, [0.5]), (100, [0.5]), (2, [float("nan")])],
                             "vec_id long, embedding array<float>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows if full else [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), full


@pytest.mark.parametrize("name, rows", [
    ("archived_pages", 5), ("near_duplicate_documents", 8), ("mixed_documents", 8), ("tokenized_documents", 8),
    ("nearest_vectors", 1), ("page_texts", 5), ("unrepeated_documents", 8), ("duplicate_documents", 8),
    ("judged_urls", 5), ("scored_documents", 8), ("near_duplicate_vectors", 6), ("whitened_vectors", 3)])
def test_query(spark, stored, name, rows):
    tables, full = stored
    assert len(getattr(queries, name)(spark, tables).collect()) == (rows if full else 0)


def test_stages_keep_the_columns(spark, stored):
    docs = spark.read.parquet(f"{stored[0]}/documents.parquet")
    given = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, stored[0])
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} <= given
    encoded = corpus_pipeline.encode(spark, docs, stored[0]).collect()
    assert sorted(r.n_tokens for r in encoded)[:3] == ([0, 0, 2] if given else [])


def test_stages_leave_columns_with_their_own_names_alone(spark):
    names = ["score", "_score", "size", "_size", "row", "target", "source_size", "copies", "name", "id", "key"]
    docs = spark.createDataFrame([(i, f"text {i} of many words", "a", *[f"{n} {i}" for n in names]) for i in range(5)],
                                 ["doc_id", "text", "source", *names])
    model = quality.QualityModel(b"text of many words", b"spam and more of it", 0.0, 1.0)
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in mixing.mix_sources(docs).collect()} == given
    assert {tuple(r) for r in quality.score_quality(docs, model, out_col="new").drop("new").collect()} == given


def test_exact_copies_leave_one_row_of_each_text(spark):
    # Rows made up for the test: a repeated row, one id with two texts, and rows without an id.
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "C"), (3, "B"), (None, "c"), (None, "d"), (None, "D"), (4, "e")],
        "doc_id long, text string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left) == [(0, "d"), (1, "a"), (2, "c"), (3, "b"), (4, "e")]


def test_near_copies_are_told_apart_where_ids_are_shared_or_missing(spark):
    # Texts made up for the test: near copies differ in their last word.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    docs = spark.createDataFrame(
        [(1, a), (2, f"{a} x"), (2, b), (None, f"{b} x"), (None, c), (None, f"{c} x"), (3, f"{b} y"), (4, d)],
        "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "c"), (1, "a"), (2, "b"), (4, "d")]
