"""Stages of the corpus pipeline on small made-up rows with repeated and missing ids."""

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    words = [f"word{i}" for i in range(60)]
    long, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    rows = [(8, "same text"), (8, "same  text"), (9, "only once"), (9, "a copy"), (7, "a copy"), (3, "whole row"), (3, "whole row"),
            (None, "no id"), (None, "no id"), (5, long), (5, near), (5, other), (None, other + " end"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    want = [(8, "same  text"), (9, "only once"), (7, "a copy"), (3, "whole row"), (None, "no id"), (5, long), (5, near), (5, other),
            (None, other + " end"), (6, None)]
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(want, key=str)
    left = sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str)
    assert [text for _, text in left if text in (long, near)] in ([long], [near])
    assert [row for row in left if row[1] and row[1].startswith(other)] == [(None, other + " end")]  # a missing id comes first
    assert len(left) == 8 and len(set(left)) == 8


def test_every_stage_takes_odd_rows(spark, tmp_path):
    # Columns that the stages use themselves, repeated and missing ids, and texts without words.
    texts = [" ".join(f"w{i * k % 101}" for k in range(1, 40 + i)) for i in range(1, 60)]
    rows = [(i // 2, text, "s", 1, 2, "x", "y", 3) for i, text in enumerate(texts)]
    rows += [(None, texts[0], None, 1, 2, "x", "y", 3), (70, None, "s", 1, 2, "x", "y", 3), (71, " ", "t", 1, 2, "x", "y", 3)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, target long, copies long, score string, size string, source_size long")
    labels = [(i, i % 2, "x") for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, text string").write.parquet(f"{tmp_path}/labels.parquet")
    for name, step in corpus_pipeline.STAGES:
        found = step(spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns
            assert {tuple(row) for row in found.collect()} <= set(rows), name
        assert step(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    assert corpus_pipeline.drop_copies(spark, docs, str(tmp_path)).count() == 60  # the copy and one of two blank texts go
