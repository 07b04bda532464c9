import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_token_files(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, total = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small).checkpoint()
        if name != "token_files":
            assert docs.dtypes == columns
        if name == "benchmark_decontamination":
            assert 0.5 * total < docs.count() < total
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and docs.count() > 0.4 * total
