"""The pipeline's stages on documents made up for the test."""

import corpus_pipeline as pipeline

ITEM = "which of these seven rivers flows north through two deserts before it ends in an inland lake"


def test_each_decision_takes_effect(spark, tmp_path):
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    toxic = [(1000 + i, f"{text(i)} you vile{'' if i % 2 else ' brute'}") for i in range(40)]
    clean = [(i, text(i + 100)) for i in range(60)]
    special = [
        (2000, clean[3][1] + " more"), (2001, f"{text(900)} {ITEM} {text(901)}"),
        (2002, text(902) + " write to someone@mail.example"), (2003, None), (2004, ""), (5, clean[5][1]),
    ]
    rows = [(i, t, None, "s", 1) for i, t in toxic + clean + special]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in clean]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, ITEM), (8, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(found)
    assert sorted(found) == [*range(60), 2002, 2003, 2004]
    assert found[2002].text.endswith("write to [EMAIL]") and found[2002].n_chars == len(found[2002].text)
    assert found[0].n_tokens * 4 == len(found[0].token_ids) > 0 == found[2003].n_tokens


def test_columns_with_names_of_the_stages(spark, tmp_path):
    rows = [(1, "write to someone@mail.example", 7, "b", "s", 9, "d", 0), (None, None, None, None, None, None, None, None)]
    schema = "doc_id long, text string, text_key int, base string, spans string, n_tokens long, decoded string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    clean = pipeline.replace_personal_data(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    out = pipeline.encode(spark, clean, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(out[1])[:6] == (1, "write to [EMAIL]", 7, "b", "s", 16)
    assert out[1].n_tokens == len(out[1].token_ids) // 4 > 0 and "EMAIL" in out[1].decoded.upper()
    assert out[0].text is None and out[0].n_tokens == 0


def test_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
