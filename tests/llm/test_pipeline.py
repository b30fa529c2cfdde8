"""The corpus pipeline on tables whose columns are named like its own working columns. All texts are made up."""

import random

import corpus_pipeline


def test_stages_hand_on_all_columns(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(3, 9)))
    text = lambda: " ".join(word() for _ in range(80))
    story = text()
    key = "password=Xk29dlQ0zzT"  # an invented credential
    texts = {i: text() for i in range(120)} | {200: story, 201: story, 202: story + " again", 203: None, 204: "", 205: f"{text()} {key} end"}
    columns = ["row", "_row", "group", "spans", "score", "_rest", "predicted", "n_shingles", "a.b", "_found", "_size", "component_id"]
    rows = [(i, t, "en", f"s{i % 5}", len(t or ""), *[f"{c}-{i}" for c in columns]) for i, t in texts.items()]
    names = ["doc_id", "text", "lang", "source", "n_chars", *columns]
    kinds = ["long", "string", "string", "string", "long", *["string"] * len(columns)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 7 == 0)) for i in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == names
        after = docs.collect()
        for r in after:
            same = [c for c in names if name != "secrets" or c not in ("text", "n_chars")]
            assert [r[c] for c in same] == [before[r.doc_id][c] for c in same]
            assert r.n_chars == len(r.text or "")
        if name == "near_duplicates":
            assert {r.doc_id for r in after} & {200, 201, 202} <= {200} or 200 not in before
        if name == "secrets" and 205 in before:
            assert "[secret]" in next(r.text for r in after if r.doc_id == 205)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in after}
