import random
from pathlib import Path

import corpus_pipeline
from shelfwise.session import work_root

from .corpora import documents, sentence, texts


def test_stages_do_their_work_and_keep_clean_documents(spark, scratch):
    rng = random.Random(12)
    good = [sentence(rng, 80).capitalize() + "." for _ in range(150)]
    poor = [" | ".join(sentence(rng, 1) + "$$$" for _ in range(60)) for _ in range(60)]
    passage = sentence(rng, 30)
    shared = [sentence(rng, 60) + "\nAll rights reserved by nobody" for _ in range(12)]
    rows = [*good, *poor, good[0], good[1] + " ", good[2] + " " + passage, *shared]
    spark_docs = documents(spark, rows)
    spark_docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i <= len(good))) for i in range(1, len(good) + len(poor) + 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, after = spark_docs, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        after.append({r.doc_id: r for r in docs.collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == spark_docs.columns
    first_copy, n = len(good) + len(poor) + 1, len(rows)
    assert set(range(1, len(good) + 1)) <= set(after[0]) and len(set(after[0]) & set(range(151, 211))) <= 3
    assert [d for d in range(n - 11, n + 1) if "reserved" in after[1][d].text] == [n - 11]
    assert 1 in after[2] and first_copy not in after[2] and first_copy + 1 not in after[2]
    assert first_copy + 2 in after[2] and first_copy + 2 not in after[3]
    assert set(range(1, len(good) + 1)) <= set(after[4]) and all(r.round_trip for r in after[4].values())
    assert corpus_pipeline.run(spark, scratch).count() == len(after[4])


def test_a_leak_drops_only_its_own_row(spark, scratch):
    passage = "one red fox ran over nine old hills before noon today"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage), (None, "clean"), (None, None), (4, passage), (4, "also clean")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "clean"), (None, None), (4, "also clean")}


def test_a_copy_drops_only_its_own_row(spark, scratch):
    text = "one red fox ran over nine old hills"
    rows = [(None, text), (2, text), (2, "a text of its own under a repeated id"), (1, text), (None, "also alone here")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[2], rows[3], rows[4]}


def test_a_run_leaves_only_its_result(spark, scratch):
    documents(spark, texts(n=8)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def stored():
        return {p.parent for p in Path(work_root(spark).removeprefix("file:")).rglob("*.parquet")}

    before = stored()
    assert corpus_pipeline.run(spark, scratch).count() > 0
    assert len(stored() - before) == 1


def test_stages_take_odd_rows(spark, scratch):
    odd = documents(spark, [*enumerate(texts(n=8)), (None, "no id"), (None, None), (3, "same id"), (3, "same id")])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (odd, documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, scratch).cache()
            docs.count()
