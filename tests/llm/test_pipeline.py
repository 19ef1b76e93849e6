import corpus_pipeline
from tests.llm.rows import DOCUMENTS, documents
from tests.llm.test_similar_texts import brute_force


def test_stages_keep_what_they_should(spark, tmp_path):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    columns = docs.columns
    text = {r[0]: r[1] for r in rows}
    left = set(text)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        kept = {r["doc_id"] for r in docs.collect()}
        assert kept <= left
        if name == "language":
            assert kept == {i for i in left if any(c.isalpha() for c in text[i] or "")}
        if name == "exact copies":
            texts = ["".join(text[i].split()) for i in kept]
            assert len(set(texts)) == len(texts) and set(texts) == {"".join(text[i].split()) for i in left}
        if name == "near copies":
            groups = brute_force([r for r in rows if r[0] in left], 5, 80)
            assert kept == {i for i, (_, group) in groups.items() if i == group}
        left = kept


def test_whole_run(spark, tmp_path):
    spark.createDataFrame(documents(), DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and {"doc_id", "sequence_id", "offset"} <= set(found[0].asDict())
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)


def test_documents_without_labels_stay(spark):
    rows = [(i, text, None, source, n) for i, text, _, source, n in documents()]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert {r["doc_id"] for r in kept} == {r[0] for r in rows if any(c.isalpha() for c in r[1] or "")}


def test_extra_columns_and_repeated_rows(spark):
    rows = [r for r in documents() if r[0] < 70]
    names = ["chosen_id", "mixed_id", "turns", "turn", "digest", "place"]
    docs = spark.createDataFrame(rows + rows[:20], DOCUMENTS).selectExpr("*", *[f"'{n}' as {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        found = docs.collect()
        assert found and all(r[n] == n for r in found for n in names)
        if name == "exact copies":
            assert len({r["doc_id"] for r in found}) == len(found)
