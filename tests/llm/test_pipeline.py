"""The corpus pipeline on a small folder of made-up documents whose fate is known."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioustrnlmpd") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    question, clean = prose(30), prose(200)
    texts = [None, "", "too short", "again " * 500, clean, clean + " end", prose(90) + " " + question, prose(100) + " ann@mail.example.com", prose(5000)]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left == [[4, 5, 6, 7, 8], [4, 6, 7, 8], [4, 7, 8], [4, 7, 8]]
    masked = docs.filter("doc_id = 7").first()
    assert masked.text.endswith(" <email>") and masked.n_chars == len(masked.text)

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {4, 7, 8}
