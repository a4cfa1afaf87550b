"""The document pipeline: what each stage removes and what it leaves alone."""

import corpus_pipeline
from logloom.sources.tables import read_table


def test_stages_keep_clean_documents(spark, data_root):
    d = f"{data_root}/sf0.01"
    docs = before = read_table(spark, d, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, d)
        assert docs.columns == before.columns, name
    left = docs.count()
    assert 0.8 * before.count() < left < before.count()
    encoded = corpus_pipeline.run(spark, d)
    assert encoded.count() == left
    assert encoded.where("n_pieces = 0").count() <= docs.where("text = ''").count()


def test_stages_take_odd_rows(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


def test_benchmark_stage_tells_rows_with_one_id_apart(spark, scratch):
    """Made-up texts; one item of ten words."""
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(5, f"x {item}"), (5, "clean"), (None, item), (None, "clean too"), (6, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, "clean"), (None, "clean too"), (6, None)], key=str)
    assert corpus_pipeline.without_benchmarks(spark, docs.limit(0), scratch).collect() == []
