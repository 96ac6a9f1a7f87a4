"""The backtest against a plain fit for each year with Spark ML's own IDF and naive Bayes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from edgescore.functions.text import usable_year
from edgescore.operators import features as FT
from edgescore.operators import models as MD
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T
from edgescore.operators.backtest import backtest_by_year
from edgescore.sources import tables


def area(margins, labels):
    """Share of pairs of a positive and a negative row in the right order, ties counting half."""
    pos, neg = margins[labels == 1], margins[labels == 0]
    return float(((pos[:, None] > neg) + (pos[:, None] == neg) / 2).mean())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_year_equals_a_fit_on_the_years_before(spark, data_root, scratch, scale):
    papers, pairs = [read(spark, f"{data_root}/{scale}") for read in (tables.papers, tables.train_pairs)]
    found = {r["test_year"]: r for r in backtest_by_year(papers, pairs, scratch).collect()}
    assert len(found) > 3
    counted = T.hashed_term_counts(papers).withColumn("at", usable_year("year")).cache()
    for year in (min(found), sorted(found)[len(found) // 2], max(found)):
        # The later year of a pair is that of its papers, so papers of later years play no part.
        idf = IDF(inputCol="tf", outputCol="tf_idf").fit(counted.filter(F.col("at") < year))
        nodes = idf.transform(counted)
        joined = P.attach_both(pairs, nodes, attributes=False, tfidf=True).withColumns(
            {"at": F.greatest("src_year_value", "dst_year_value"), "label_value": FT.binarize_label("label")})
        rows = FT.complete_rows(joined.withColumns(FT.feature_expressions())).drop("label").withColumnRenamed(
            "label_value", "label").filter(F.col("at") <= year)
        rows = FT.assemble_features(rows).select("at", "label", "features").cache()
        train = rows.filter(F.col("at") < year)
        scored = MD.naive_bayes().fit(train).transform(rows.filter(F.col("at") == year)).select(
            "label", "rawPrediction").collect()
        labels = np.array([r[0] for r in scored])
        margins = np.array([round(r[1][1] - r[1][0], 7) for r in scored])
        row = found[year]
        assert row["train_rows"] == train.count()
        assert [row[c] for c in ("tp", "fp", "tn", "fn")] == [
            int(((margins > 0) == high)[labels == label].sum()) for high, label in ((1, 1), (1, 0), (0, 0), (0, 1))]
        assert row["accuracy"] == pytest.approx(((margins > 0) == labels).mean())
        if 0 < labels.sum() < len(labels):
            assert row["auc_roc"] == pytest.approx(area(margins, labels), abs=1e-6)


def test_later_years_change_nothing(spark, data_root, scratch):
    papers, pairs = [read(spark, f"{data_root}/sf0.001") for read in (tables.papers, tables.train_pairs)]

    def rows(papers, path):
        return {r["test_year"]: tuple(round(v, 9) for v in r) for r in backtest_by_year(papers, pairs, path).collect()}

    every = rows(papers, f"{scratch}/all")
    last = sorted(every)[len(every) // 2]
    early = papers.filter(usable_year("year") <= last)
    assert rows(early, f"{scratch}/early") == {year: row for year, row in every.items() if year <= last}
