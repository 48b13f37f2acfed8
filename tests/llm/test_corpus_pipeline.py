"""The whole pipeline on a small table with planted copies, junk, personal data, nulls and repeats."""

import random

import corpus_pipeline


def test_documents_pass_all_stages(spark, tmp_path):
    """The texts, names and addresses are made up for this test."""
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("stone", "river", "light", "green", "paper", "house") for b in ("s", "ed", "ing", "ly", "er", "")]

    def good() -> str:
        return ". ".join(" ".join(draw.choice(words) for _ in range(9)).capitalize() for _ in range(12)) + "."

    rows = [(i, good() if i % 3 else "$$$ ### click | click <> " * 20) for i in range(300)]
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    whole = rows[1][1]
    rows += [(400, whole), (401, f"{whole} End"), (402, f"{good()} Write to ann.example@mail.test now"), (403, None), (404, ""), (402, None)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    folder, seen = str(tmp_path), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good_ids = {i for i in range(300) if i % 3}
    assert len(good_ids & set(seen["quality rules"])) >= 0.95 * len(good_ids)
    assert not set(seen["quality rules"]) & ({i for i in range(300) if i % 3 == 0} | {403, 404})
    kept = set(seen["near-duplicates"])
    assert not kept & {400, 401} and set(seen["quality rules"]) - kept <= {400, 401}
    assert "ann.example" in seen["near-duplicates"][402] and "ann.example" not in seen["personal data"][402]

    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept
