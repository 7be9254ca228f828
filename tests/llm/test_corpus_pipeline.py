"""The stages of corpus preparation on small tables; all texts are made up."""

import pytest

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(spark, folder, rows, stages):
    """Ids and texts after the first ``stages`` stages, each stored and read again."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:stages]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_without_id_or_with_a_shared_one_are_judged_alone(spark, folder):
    good, leaked = [prose(i, 80) for i in range(6)], prose(7, 80) + " " + prose(900, 12)
    rows = [(None, good[0]), (None, good[1]), (None, "too short"), (None, leaked),
            (5, good[2]), (5, "also too short"), (6, good[3]), (6, leaked + " end"), (7, good[4]), (7, good[5])]
    expected = [(None, good[0]), (None, good[1]), (5, good[2]), (6, good[3]), (7, good[4]), (7, good[5])]
    assert kept(spark, folder, [(*r, "web") for r in rows], 3) == sorted(expected, key=str)


def test_one_row_of_each_near_duplicate_group(spark, folder):
    same = [prose(i, 80) for i in range(4)]
    rows = [(3, same[0]), (3, same[0]), (4, same[0]), (None, same[1]), (None, same[1]), (None, same[2]), (9, same[2]), (8, same[2]), (1, same[3])]
    assert kept(spark, folder, [(*r, "web") for r in rows], 2) == sorted([(3, same[0]), (None, same[1]), (8, same[2]), (1, same[3])], key=str)


def test_whole_run_without_ids(spark, folder):
    spark.createDataFrame([(None, prose(i, 80), "web") for i in range(5)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()] == [None] * 5


def test_mixing_keeps_columns_of_any_name(spark, folder):
    names = ["s", "b", "before", "shard", "mix", "col", "words"]
    docs = spark.createDataFrame([(i, prose(i, 80), "web", *range(i, i + len(names))) for i in range(5)],
                                 SCHEMA + "".join(f", {n} int" for n in names))
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect()) == sorted(docs.collect())
