"""The corpus pipeline, stage by stage, on the small tables with odd rows added."""

from pathlib import Path

import numpy as np

import corpus_pipeline
from transitlake.llm.tables import read_table, stored
from transitlake.session import checkpoint_root


def test_each_stage_takes_effect(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns = docs.columns
    docs, kept = docs.union(docs.limit(20)), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd), "stage-test")
        kept.append(docs.count())
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == columns
        if stage is corpus_pipeline.keep_one_of_each:
            assert docs.select("doc_id").distinct().count() == kept[-1]
        if stage is corpus_pipeline.drop_benchmark_leaks:
            clean = docs
    assert kept[0] > kept[1] > kept[2] == kept[3]
    assert docs.select("doc_id").distinct().count() == clean.count()
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in docs.select("ids", "length").collect())


def test_a_run_leaves_only_its_result(spark, odd):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "transitlake-work"
    before = set(folder.glob("*"))
    found = corpus_pipeline.run(spark, odd)
    assert found.count() > 0
    assert [p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before] == ["sequence-packing"]


def test_empty_documents_pass_all_stages(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0


def test_copies_are_dropped_whatever_their_ids(spark, odd):
    one, two, three = (" ".join(f"{word}{i * i}" for i in range(200)) for word in ("river", "stone", "cloud"))
    rows = [(None, one), (None, one), (1, two), (1, three), (2, three), (3, two), (3, two), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, odd).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, None), (two, 1), (three, 1)])
