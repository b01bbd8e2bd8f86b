"""Every stage of the corpus pipeline on the table copy with nulls and repeated rows."""

import corpus_pipeline


def test_stages(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        counts.append(docs.count())
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1, name
    assert counts == sorted(counts, reverse=True) and counts[1] > 0.95 * counts[0] and counts[-1] > 0.8 * counts[0]
    assert counts[-1] == counts[-2] and docs.filter("text IS NULL").count() == 0


def test_own_text_stays_beside_long_repeats(spark):
    passage = "\n".join(f"line {k} of a passage that several documents share" for k in range(60))
    docs = spark.createDataFrame([(1, passage, 0), (2, f"{passage}\nwords found nowhere else", 0), (3, f"{passage}\n ", 0)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in got} == {1: passage, 2: "words found nowhere else"}
