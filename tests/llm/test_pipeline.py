"""The whole preparation of a corpus, stage after stage."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline


def test_copies_are_spread_over_the_token_files(spark, scratch, sentence):
    # Made-up documents: one large source, and a tiny one whose documents repeat often.
    rows = [(i, sentence(i, 120), "en", "large") for i in range(600)]
    rows += [(1000 + i, sentence(1000 + i, 30), "en", "tiny") for i in range(5)]
    rows += [(2000, rows[0][1], "en", "large"), (2001, "too short", "en", "large"), (2002, sentence(5000, 40), "en", "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", sentence(5000, 40))], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    places = defaultdict(list)
    for place, row in enumerate(found):
        places[row["doc_id"]].append(place)
    assert not {2000, 2001, 2002} & set(places)
    assert sum(r["n_tokens"] for r in found[:-1]) == found[-1]["start"]
    copies = [p for i, p in places.items() if i >= 1000]
    assert sum(map(len, copies)) > 10
    assert max(b - a for p in copies for a, b in zip(p, p[1:])) > 20
    assert sum(b - a == 1 for p in places.values() for a, b in zip(p, p[1:])) < len(found) / 20
