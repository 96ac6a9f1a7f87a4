"""Poisson counts against the distribution, and the mix they give."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from edgescore.llm import mixing
from edgescore.llm.mixing import mix_sources, poisson_quantile, tempered_rates


def test_quantile_inverts_the_distribution(spark):
    cases = [(u / 50 + 0.001, rate) for u in range(50) for rate in (0.0, 0.3, 1.0, 7.5)]
    for row in (spark.createDataFrame(cases, "u double, rate double")
                .withColumn("n", poisson_quantile(F.col("u"), F.col("rate"), 80)).collect()):
        below = [sum(math.exp(-row["rate"]) * row["rate"] ** k / math.factorial(k) for k in range(n))
                 for n in (row["n"], row["n"] + 1)]
        assert below[0] <= row["u"] < below[1]


def test_sources_reach_their_rates(spark):
    docs = spark.createDataFrame([(i, "t", ("a", "b", None)[i % 3]) for i in range(9000)],
                                 "doc_id long, text string, source string")
    rates = spark.createDataFrame([("a", 0.5), ("b", 2.0), (None, 1.0), ("unused", 3.0)], "source string, rate double")
    mixed = mix_sources(docs, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(1500, abs=200)
    assert counts["b"] == pytest.approx(6000, abs=400)
    assert counts[None] == pytest.approx(3000, abs=280)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mix_sources(docs, rates).collect()), key=str)


def test_tempered_rates_keep_the_amount_of_text(spark):
    docs = spark.createDataFrame([(1, "x" * 900, "big"), (2, "x" * 100, "small"), (3, None, "none"), (4, "", None)],
                                 "doc_id long, text string, source string")
    rates = {r["source"]: r["rate"] for r in tempered_rates(docs).collect()}
    assert 900 * rates["big"] + 100 * rates["small"] == pytest.approx(1000)
    assert rates["big"] < 1 < rates["small"] and rates["none"] == rates[None] == 1
    assert mix_sources(docs.limit(0), tempered_rates(docs.limit(0))).count() == 0


def test_many_sources_give_the_same_mix(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "t", "big" if i % 3 else f"s{i % 50}") for i in range(3000)],
                                 "doc_id long, text string, source string")
    rates = tempered_rates(docs)
    sent = sorted(map(tuple, mix_sources(docs, rates).collect()))
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, mix_sources(docs, rates).collect())) == sent


def test_tiny_sources_may_repeat_often(spark):
    docs = spark.createDataFrame([(i, "t", "tiny") for i in range(200)], "doc_id long, text string, source string")
    counts = [r["count"] for r in mix_sources(docs, spark.createDataFrame([("tiny", 2000.0)], "source string, rate double"))
              .groupBy("doc_id").count().collect()]
    mean = sum(counts) / 200
    assert len(counts) == 200 and mean == pytest.approx(2000, abs=16)
    assert sum((n - mean) ** 2 for n in counts) / 200 == pytest.approx(2000, rel=0.4)
    cases = spark.createDataFrame([(600.0,), (1e6,)], "rate double")
    medians = [r[0] for r in cases.select(poisson_quantile(F.lit(0.5), F.col("rate"))).collect()]
    assert medians == [600, 1_000_000]
