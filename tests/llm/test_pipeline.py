"""Each stage of the corpus pipeline on small made-up documents, with repeated and missing ids."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own_id string"
ITEM = "which river crosses the old town of the northern province"


def text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, ITEM), (2, "mild green tea"), (3, None), (None, "w1")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, tables, name, rows):
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "clash") for i, t in rows], SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert result.columns == corpus_pipeline.COLUMNS
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def test_one_document_of_each_group_stays(spark, tables):
    rows = [(1, text(1)), (2, text(1)), (3, text(3)), (3, text(4)), (3, text(4)), (None, text(1)), (None, text(5)), (None, text(5)), (6, None), (7, "")]
    expected = [(1, text(1)), (3, text(3)), (3, text(4)), (None, text(5)), (6, None)]
    assert stage(spark, tables, "SimHash near-dedup", rows) == sorted(expected, key=str)


def test_passages_leave_documents_that_share_an_id(spark, tables):
    passage = text(9, 60)
    rows = [(1, f"{text(1)} {passage}"), (5, f"{text(2)} {passage}"), (5, text(3)), (None, f"{passage} {text(4)}"), (6, None)]
    expected = [(1, f"{text(1)} {passage}"), (5, text(2)), (5, text(3)), (None, text(4)), (6, None)]
    assert stage(spark, tables, "substring dedup", rows) == sorted(expected, key=str)


def test_only_rows_with_a_benchmark_item_go(spark, tables):
    rows = [(1, text(1)), (2, f"{text(2)} {ITEM} {text(3)}"), (3, f"{text(4)} Mild green tea {text(5)}"), (3, text(6)), (None, f"{ITEM}?"), (None, f"{text(7)} {ITEM}"), (4, f"{text(8)} mild tea green"), (5, None)]
    expected = [rows[i] for i in (0, 3, 6, 7)]
    assert stage(spark, tables, "benchmark decontamination", rows) == sorted(expected, key=str)


def test_rejected_documents_go_and_the_rest_is_encoded(spark, tables):
    prose = "The harbour was quiet when we came back, and nobody had moved the small boats since the storm of last week had passed over them."
    rows = [(1, prose), (1, "too short"), (None, None)]
    assert stage(spark, tables, "quality rules", rows) == [(1, prose)]
    docs = spark.createDataFrame([(1, prose, "en", "made up", len(prose), "")], SCHEMA)
    (row,) = corpus_pipeline.bpe_encoding(spark, docs, tables).collect()
    assert row["doc_id"] == 1 and len(row["ids"]) > 20


def test_empty_tables_pass_through(spark, tables):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, tables, name, []) == []
