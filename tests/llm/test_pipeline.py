"""The whole pipeline on odd tables. All texts, ratings and credentials are made up for the test."""

import random

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def test_only_intended_rows_go(spark, scratch):
    rng = random.Random(9)
    bad = [prose(rng, 60) + " vile" * 9 for _ in range(150)]
    good = [prose(rng, 60) for _ in range(300)]
    item = prose(rng, 40)
    kept = {i: text for i, text in enumerate(good)}
    rows = list(kept.items()) + [(1000 + i, text) for i, text in enumerate(bad)]
    lost = [(2000, good[0]), (2000, good[1].upper()), (None, good[2]), (3000, prose(rng, 30) + " " + item)]
    odd = [(None, prose(rng, 50)), (None, prose(rng, 50)), (4000, prose(rng, 50)), (4000, prose(rng, 50)),
           (5000, prose(rng, 50) + " password = hunter42x")]
    docs = spark.createDataFrame([(k, t, "en", 1, 2, 3, 4, 5, 6) for k, t in rows + lost + odd],
                                 "doc_id long, text string, lang string, copies int, copy int, grade int, row int, id int, fp int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    ratings = [(i, 1, 0) for i in range(200)] + [(1000 + i, 0, 1) for i in range(100)]
    spark.createDataFrame(ratings, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in result.collect()}
    want = set(kept.items()) | {(k, t.replace("hunter42x", "[secret]")) for k, t in odd}
    assert len(want - texts) <= 3 and len(texts - want) <= 3  # the quality model may err on a few
    assert not texts & {(k, t) for k, t in lost}
