"""The corpus pipeline's decisions on a small made-up table."""

import random

import corpus_pipeline


def test_pipeline_rejects_and_keeps(spark, tmp_path):
    # Texts and the insult, which both languages use, are made up for this test.
    rng = random.Random(6)
    known = {"en": "the old house where key under green tree stands and waits".split(), "de": "das alte Haus wo Schlüssel unter dem grünen Baum steht".split()}
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        words = [rng.choice(known[lang]) for _ in range(40)]
        if i % 5 == 0:
            words[9] = "grolk"
        rows.append((i, " ".join(words), None if i % 20 == 1 else lang, "web"))
    copies = [(1000 + i, rows[i][1] + " end", "de", "web") for i in (1, 3, 7)]
    unread = [(2000, "12 — 7", None, "web"), (2001, None, "en", None), (2002, "", "en", "web")]
    spark.createDataFrame([*rows, *copies, *unread], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, clean = spark.read.parquet(f"{tmp_path}/documents.parquet"), {i for i in range(240) if i % 5}
    expected = [set(range(240)) | {1001, 1003, 1007}, clean | {1001, 1003, 1007}, clean]
    for (_, stage), wanted in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert sorted(r.doc_id for r in docs.collect()) == sorted(wanted)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
    assert {r.lang for r in docs.where("doc_id % 20 = 1").collect()} == {"de"}
