"""The whole way from documents to sequences; all texts are made up for the tests."""

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    item = "a benchmark question about seven tall trees that grow behind the small red house"
    rows = [(0, line), (1, line), (2, None), (3, "123 456"), (4, "before " + item + " after"), (5, "write to a.b@example.org soon"), (6, ""), (5, "write to a.b@example.org soon")]
    documents = spark.createDataFrame([(i, t, "en" if i != 1 else None, None, 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 4, 5, 5], [0, 4, 5], [0, 5], [0, 5]]
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}[5] == ("write to <EMAIL> soon", 21)
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(pieces.doc_id) == {0, 5}
    assert all(np.frombuffer(own.sort_values("start").ids.iloc[-1], "<u4")[-1] == 1 for _, own in pieces.groupby("doc_id"))


def test_unlabelled_documents_stay(spark):
    rows = [(0, "plain words"), (1, "\u0436"), (2, None), (3, "123 456"), (4, "")]
    for lang in (None, "und"):
        documents = spark.createDataFrame([(i, t, lang) for i, t in rows], "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, documents, "")
        assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_columns_of_the_documents_survive_all_names(spark, scratch):
    documents = spark.createDataFrame([(0, "write to a.b@example.org", "en", 0.5, "mine", "x", "y")],
                                      "doc_id long, text string, lang string, score double, private_data string, lang_pred string, document string")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.mask_private_data):
        kept = stage(spark, documents, scratch)
        assert kept.columns == documents.columns
        assert [r[1] and tuple(r)[2:] for r in kept.collect()] == [("en", 0.5, "mine", "x", "y")]
