"""The whole pipeline on a small folder; all texts are made up for the test."""

import corpus_pipeline


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark, scratch_dir):
    plain = {i: " ".join(f"topic{i} word{i * 37 + j}" for j in range(30)) for i in range(40)}
    toxic = {i: f"you vile fool number{i} vile vile" for i in range(40, 60)}
    item = " ".join(f"question{i}" for i in range(30))
    texts = {**plain, **toxic, 60: plain[1], 61: plain[2] + " end", 62: "see " + item, 63: plain[3] + " mail ann@mail.example", 64: None, 65: "", 66: "yes"}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "yes")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {row.doc_id: row.n_tokens for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not kept.keys() & (toxic.keys() | {62})
    for copies in ({1, 60}, {2, 61}, {3, 63}):
        assert len(kept.keys() & copies) == 1
    assert kept.keys() >= plain.keys() - {1, 2, 3} | {64, 65, 66}
    assert kept[64] == kept[65] == 0 < kept[66]
