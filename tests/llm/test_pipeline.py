"""Which rows the stages of the corpus pipeline keep when ids are null or repeated; all texts are made up for the test."""

import random

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, source string"


def words(seed, n=60):
    pick = random.Random(seed)
    return [f"{pick.choice('abcdefgh')}{pick.randint(0, 999)}" for _ in range(n)]


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_copies_and_near_copies_leave_other_rows_with_their_id(spark):
    a, b, c, d = (" ".join(words(n)) for n in range(4))
    near = " ".join([*words(0)[:-1], "changed"])
    kept = [(1, a), (2, b), (2, c), (None, d), (None, "alone"), (9, d + " more " + c)]
    for copy, stage in ((a, cp.drop_copies), (near, cp.drop_near_copies)):
        rows = [*kept, (None, copy), (2, copy), (2, b), (None, d)]
        docs = spark.createDataFrame([(*r, "made up") for r in rows], SCHEMA)
        assert left(stage(spark, docs, "")) == sorted(kept, key=str)


def test_toxic_rows_go_alone(spark, tmp_dir):
    clean, toxic = [" ".join(words(n)) for n in range(60)], [" ".join(["vile", "nasty", *words(n + 100)]) for n in range(60)]
    rows = [*enumerate(clean), *enumerate(toxic, 100), (100, clean[0]), (None, clean[1]), (None, toxic[1])]
    spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows[1:120] if i != 100], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.createDataFrame([(*r, "made up") for r in rows], SCHEMA)
    assert left(cp.drop_toxic(spark, docs, tmp_dir)) == sorted([*enumerate(clean), (100, clean[0]), (None, clean[1])], key=str)
