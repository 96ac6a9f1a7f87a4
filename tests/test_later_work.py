"""Suggested citations by hand, later papers scored as in training, and landed lines to a report."""

from __future__ import annotations

from edgescore.plans import citation_jobs, model_jobs


def test_suggestions_by_hand(spark):
    edges = spark.createDataFrame([tuple(e) for e in ("AB", "AB", "AD", "BC", "DC", "BE", "BA", "CC")] + [(None, "A")],
                                  "src_id string, dst_id string")
    got = sorted(map(tuple, citation_jobs.suggestions(edges).collect()))
    assert got == [("A", "C", 2, 1), ("A", "E", 1, 2), ("B", "D", 1, 1)]
    assert [r["dst_id"] for r in citation_jobs.suggestions(edges, top=1).filter("src_id = 'A'").collect()] == ["C"]


def test_landed_lines_to_scores(spark, data_root):
    scored = model_jobs.predict_edges_from_landed_files(spark, f"{data_root}/sf0.001")
    assert scored.columns == ["src_id", "dst_id", "label", "score", "prediction"]
    assert all(r["prediction"] == float(r["score"] > 0.5) for r in scored.collect())
