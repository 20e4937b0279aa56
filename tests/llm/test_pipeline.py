"""The corpus pipeline on small made-up folders, with odd rows and with empty tables."""

import pytest

import corpus_pipeline
from strata.llm.scratch import staged
from tests.llm.corpus import documents, passages, texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose, shouted junk, copies and near copies, a benchmark passage, and rows without id, text or source."""
    out = str(tmp_path_factory.mktemp("corpus"))
    values = texts() + [f"{text.upper().replace(' ', '!! ')}!!" for text in passages(8, 40, 50)]
    docs = documents(spark, values)
    odd = spark.createDataFrame([(None, None, None, None, None, None), (None, values[12], "en", "a", "p", "r")], docs.schema)
    docs.unionByName(odd).write.parquet(f"{out}/documents.parquet")
    labels = [(r["doc_id"], int("!!" not in (r["text"] or "!!")), 0) for r in docs.collect()]
    spark.createDataFrame([*labels, (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, values[14]), (None, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, values[14]


def test_stages_keep_columns_and_take_effect(spark, folder):
    source, passage = folder
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, source))
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "quality classifier":
            assert docs.where("text LIKE '%!!%'").count() == 0
        if name == "benchmark decontamination":
            assert docs.where(docs["text"].contains(passage)).count() == 0
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] > 0
    assert sorted(map(str, corpus_pipeline.run(spark, source).collect())) == sorted(map(str, docs.collect()))


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0
