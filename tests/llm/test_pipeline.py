import os
from collections import Counter

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if number < 4:
            assert docs.columns == columns, name
            assert 0.5 * left < docs.count() <= left, name
            left = docs.count()
    assert docs.columns == [*columns, "epoch"] and docs.count()
    assert docs.where("text rlike 'AKIA[A-Z0-9]{12}'").count() == 0


def test_run_on_an_empty_folder(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mix_keeps_rows_without_id_and_does_not_multiply_repeated_ones(spark):
    rows = [(None, f"text {k} of a row", "en", None) for k in range(50)] + [(7, "the same text", "en", None)] * 20
    rows += [(8, "one id", "en", None), (8, "for two texts", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = Counter(tuple(r) for r in corpus_pipeline.mix(spark, docs, "").collect())
    # one leaf whose budget is the whole corpus: every row once
    assert got == Counter((*r, 0) for r in rows)
