"""Stages of the training corpus on small made-up tables."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage, operator", [("drop_near_duplicates", "simhash_groups"), ("drop_benchmark_leaks", "find_leaks")])
def test_the_right_rows_go_when_files_are_packed_anew(spark, scratch, monkeypatch, stage, operator):
    # Made-up texts: every fourth one is the same passage, which is the benchmark's too.
    passage = " ".join(f"item{k}" for k in range(20))
    rows = [(k, passage if k % 4 == 0 else " ".join(f"w{k}x{j}" for j in range(20))) for k in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = getattr(corpus_pipeline, operator)

    def then_repacked(*args, **named):
        out = found(*args, **named)
        spark.conf.set("spark.sql.files.minPartitionNum", "64")
        return out

    monkeypatch.setattr(corpus_pipeline, operator, then_repacked)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        kept = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    copies = [row.doc_id for row in kept if row.text == passage]
    assert len(copies) == (stage == "drop_near_duplicates")
    assert {row.doc_id for row in kept} - set(copies) == {k for k in range(80) if k % 4}


def test_documents_stay_when_no_language_can_be_learned(spark, scratch):
    rows = [(1, "Plain words", None), (2, "слова", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, scratch)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {1, 2}


def test_the_whole_pipeline_on_planted_documents(spark, scratch):
    # Made-up texts of two invented languages; those with a word that starts with "zorg" are marked toxic.
    rng = random.Random(9)
    stems = {"aa": ["ka", "lo", "mi", "pe"], "bb": ["tur", "sen", "vog", "dal"]}

    def text(lang, size=40):
        return " ".join("".join(rng.choice(stems[lang]) for _ in range(3)) for _ in range(size))

    rows = [(k, text("aa" if k % 2 else "bb"), "aa" if k % 2 else "bb") for k in range(600)]
    toxic = {k for k in range(600) if k % 5 == 1}
    for k in toxic:
        words = rows[k][1].split()
        words[rng.randrange(40)] = "zorg" + words[0]
        rows[k] = (k, " ".join(words), rows[k][2])
    item = text("aa", 30)
    planted = [
        (1000, rows[0][1], "bb"), (1001, rows[0][1].upper(), "bb"), (1002, f"{text('aa')} {item}", "aa"), (1003, "12 34 ! " * 9, None),
        (1004, None, None), (1005, "", "aa"),
    ]
    docs = spark.createDataFrame(rows + planted, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(600)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    kept = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and len(kept & toxic) < 0.1 * len(toxic) and len(set(range(600)) - toxic - kept) < 10
    told = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, scratch).collect()}
    assert told == set(range(600)) | {1000, 1001, 1002}

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(out) <= kept & told and len(set(out) & {0, 1000, 1001}) == 1 and 1002 not in out
    assert kept & told - set(out) <= {0, 1000, 1001, 1002}
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 for r in out.values())


def test_texts_are_not_held_while_their_ids_are_decoded(spark, scratch, monkeypatch):
    decode, given = corpus_pipeline.bpe_decode, []
    monkeypatch.setattr(corpus_pipeline, "bpe_decode", lambda df: given.extend(df.columns) or decode(df))
    docs = spark.createDataFrame([(1, "Plain words, слова"), (2, ""), (3, None)], "doc_id long, text string")
    out = corpus_pipeline.encode_documents(spark, docs, scratch).orderBy("doc_id").collect()
    assert "text" not in given
    assert [(row.exact, row.n_tokens > 0) for row in out] == [(True, True), (True, False), (True, False)]
