"""The stages in a row, on a small corpus."""

import os
import random

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.store(stage(spark, docs, folder), name)
        assert kept.columns == columns
        assert 0.4 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_keep_columns_that_operators_use_themselves(spark, data_dir):
    """Made-up rows with nulls, repeats and clashing names; then none at all."""
    folder = os.path.join(data_dir, "sf0.001")
    names = ["doc_id", "text", "matches", "spans", "base_spans", "_key", "others", "document", "row"]
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first()["text"]
    rows = [(1, "call +1 (234) 555-6677 now"), (1, "call +1 (234) 555-6677 now"), (None, "fine"), (2, None), (3, ""),
            (4, f"before {item} after")]
    docs = spark.createDataFrame([(i, text, *"abcdefg") for i, text in rows],
                                 ", ".join(f"{n} {'bigint' if n == 'doc_id' else 'string'}" for n in names))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == names
        kept[name] = found.collect()
        assert all(tuple(r)[2:] == tuple("abcdefg") for r in kept[name])
        assert stage(spark, docs.where("false"), folder).collect() == []
    assert kept["quality"] == []  # all of them are too short
    assert sorted(str(r["text"]) for r in kept["decontamination"]) == sorted(str(text) for _, text in rows[:-1])
    assert [r["text"] for r in kept["personal_data"]].count("call <phone> now") == 2
    assert len(kept["near_duplicates"]) == 4  # null and empty texts are copies of each other


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    draw = random.Random(1)
    texts = {name: " ".join(str(draw.random()) for _ in range(80)) for name in "XYZW"}
    rows = [(5, "X"), (5, "Y"), (3, "Y"), (None, "Z"), (None, "Z"), (7, "W"), (7, "W")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts.values())
