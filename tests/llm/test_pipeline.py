import corpus_pipeline
from pricetide.llm.corpus import read_table


def test_stages_narrow_the_corpus(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() < before


def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
    assert packed.count() > 50
