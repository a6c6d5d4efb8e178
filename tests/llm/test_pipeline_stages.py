"""Stages of the corpus pipeline on made-up documents."""

import corpus_pipeline

from .conftest import prose

COLUMNS = "doc_id long, text string, n_chars long, source string"


def documents(spark, rows):
    return spark.createDataFrame([(doc_id, text, len(text), "src") for doc_id, text in rows], COLUMNS)


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, and copies with and without doc_id."""
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = documents(spark, [(None, a), (7, a), (5, a), (5, a), (None, b), (None, b), (5, c), (6, c + " end")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(row.doc_id, row.text) for row in kept.collect()} == {(5, a), (None, b), (5, c)} and kept.count() == 3


def test_passages_are_cut_from_documents_without_id(spark):
    shared, own = prose(4, 50), prose(5, 50)
    docs = documents(spark, [(None, own + "#" + shared), (3, shared)])
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted((row.text, row.doc_id, row.n_chars, row.source) for row in found) == sorted(
        [(own + "#", None, len(own) + 1, "src"), (shared, 3, len(shared), "src")])


def test_only_characters_at_the_edges_of_cuts_go(spark):
    """Made-up damaged text: replacement characters that were there before stay."""
    shared, own = prose(6, 50), prose(7, 50)
    docs = documents(spark, [(1, shared + "é"), (2, shared + "è\ufffd" + own), (3, "a\ufffdb")])
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: shared + "é", 2: "\ufffd" + own, 3: "a\ufffdb"}


def test_columns_named_like_the_stages_own_stay(spark):
    docs = documents(spark, [(1, prose(1, 80)), (2, prose(2, 80))]).selectExpr("*", "doc_id * 11 as row_number")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {(row.doc_id, row.row_number) for row in kept.collect()} == {(1, 11), (2, 22)}
