import random

import corpus_pipeline
from tests.llm.rows import documents, odd_rows, words


def test_stages_follow_each_other(spark, scratch):
    draw = random.Random(4)
    item, twin = words(draw, 30), words(draw, 100)
    rows = [(100 + i, f"{words(draw, 80)}.\nnotice", f"s{i % 2}") for i in range(60)]
    rows += [(300, f"{item} {words(draw, 20)}", "s0"), (400, twin, "s0"), (401, twin + " more", "s1")] + odd_rows()
    folder = f"{scratch}/tables"
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {300, 401} & set(found) and len(found) > 30
    assert all("notice" not in r.text and r.n_chars == len(r.text) and r.taken > 0 for r in found.values())


def test_texts_that_are_80_percent_alike_count_as_copies(spark):
    own = [f"w{i}" for i in range(104)]
    # The second has 90 of 110 runs in common with the first, the third 88 of 112.
    texts = [own, own[:94] + [f"y{i}" for i in range(10)], own[:92] + [f"z{i}" for i in range(12)]]
    rows = [(i, " ".join(text), "s") for i, text in enumerate(texts)]
    kept = corpus_pipeline.without_near_duplicates(spark, documents(spark, rows), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}
