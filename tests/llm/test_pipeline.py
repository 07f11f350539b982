"""The corpus pipeline from end to end, on made-up documents."""

import corpus_pipeline
from tests.llm.rows import edited, prose


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    good = {i: prose(i, 80 + i % 90) for i in range(300)}
    copies = {500 + i: good[i] if i % 2 else edited(good[i], i, 1) for i in range(20)}
    junk = {1000 + i: (prose(i, 1) + "$$$ ") * 60 for i in range(200)}
    leaks = {2000 + i: f"{prose(3000 + i, 60)} {prose(9000 + i, 25)} {prose(4000 + i, 60)}" for i in range(10)}
    texts = good | copies | junk | leaks | {3000: None, 3001: ""}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in good | junk]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(f"b{i}", prose(9000 + i, 25)) for i in range(10)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [r["id"] if "id" in r else r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert not set(kept) & {*copies, *junk, *leaks}
    assert len(set(kept) & set(good)) >= 0.98 * len(good)
