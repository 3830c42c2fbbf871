"""The corpus pipeline on the odd tables: what each stage keeps."""

from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(docs.count())
        assert name == "encoding" or docs.columns == columns
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] == kept[5] > 0.8 * kept[0]
    assert docs.where("not exact").count() == 0
    files = sorted(tmp_path.glob("mixing/*.parquet"))
    mixed = [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()]
    assert len(files) > 1 and [r["doc_id"] for r in docs.orderBy("mixed_file", "mixed_row").collect()] == mixed
