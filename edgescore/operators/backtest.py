"""Testing naive Bayes year by year, each time trained on the years before.

Nothing is fitted in a loop over years.  A multinomial model needs only sums of
features, and TF-IDF weights are a count times one weight for each bucket, so
the sums of all earlier years come from one running total over years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgescore.functions.vectors import sparse_entries
from edgescore.operators import metrics as M
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T
from edgescore.operators.features import FEATURE_COLUMNS, binarize_label, complete_rows, feature_expressions
from edgescore.operators.joins import find_hot_keys, skew_safe_join
from edgescore.plans.workspace import write_table

#: Weights sent to every task at once (200 test years); more are joined by a shuffle.
BROADCAST_WEIGHTS = 2_000_000
#: Margins are rounded to so many places, so that equal pairs tie whatever the order of summing.
PLACES = 9


def _dated_rows(papers: DataFrame, pairs: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Labelled feature rows with their year and cited papers row, equal ones counted; and the papers rows."""
    counted = T.hashed_term_counts(papers).withColumn("paper_row", F.monotonically_increasing_id())
    nodes = P.coded_papers(write_table(counted, f"{work}/counted"), keep=["tf", "paper_row"])
    joined = P.attach_both(pairs, nodes, hot=P.HotKeys.of(pairs), attributes=False, cited_columns=["paper_row"])
    rows = complete_rows(joined.select(
        binarize_label("label").alias("label_value"), F.greatest("src_year_value", "dst_year_value").alias("year"),
        F.col("dst_paper_row").alias("paper_row"), *[e.alias(n) for n, e in feature_expressions().items()]))
    rows = rows.groupBy("year", "paper_row", "label_value", *FEATURE_COLUMNS).agg(F.count("*").alias("n"))
    return write_table(rows, f"{work}/rows"), nodes


def _bucket_weights(rows: DataFrame, terms: DataFrame, years: DataFrame, buckets: int) -> DataFrame:
    """``year, bucket, idf, sum_0, sum_1`` for every test year and bucket, from earlier years only.

    The sums are those of TF-IDF weights over the training rows of each class.
    """
    cited = rows.groupBy("paper_row", "year").agg(*[
        F.sum(F.when(F.col("label_value") == c, F.col("n")).otherwise(0)).alias(f"n_{c}") for c in (0, 1)])
    used = terms.join(cited, "paper_row").groupBy("year", "bucket").agg(
        F.lit(0).cast("long").alias("papers"), *[F.sum(F.col("count") * F.col(f"n_{c}")).alias(f"sum_{c}") for c in (0, 1)])
    none = [F.lit(0.0).alias("sum_0"), F.lit(0.0).alias("sum_1")]
    known = terms.filter("paper_year IS NOT NULL").groupBy(F.col("paper_year").alias("year"), "bucket").agg(
        F.count("*").alias("papers"), *none)
    # Every test year needs all buckets, since later papers can bring in new ones.
    grid = years.select("year", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
                        F.lit(0).cast("long").alias("papers"), *none)
    before = Window.partitionBy("bucket").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = used.unionByName(known).unionByName(grid).groupBy("year", "bucket").agg(
        *[F.sum(c).alias(c) for c in ("papers", "sum_0", "sum_1")])
    earlier = sums.select("year", "bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
                                              for c in ("papers", "sum_0", "sum_1")])
    idf = F.log((F.col("all_papers") + 1) / (F.col("papers") + 1))
    return earlier.join(F.broadcast(years), "year").select(
        "year", "bucket", idf.alias("idf"), *[(idf * F.col(f"sum_{c}")).alias(f"sum_{c}") for c in (0, 1)])


def _test_years(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Years with rows and earlier rows of both classes: class counts, feature sums and papers before."""
    facts = [f"n_{c}" for c in (0, 1)] + [f"{f}_{c}" for f in FEATURE_COLUMNS for c in (0, 1)]

    def of_class(c: int, value) -> F.Column:
        return F.sum(F.when(F.col("label_value") == c, F.col("n") * value).otherwise(0))

    used = rows.groupBy("year").agg(
        *[of_class(c, F.lit(1)).alias(f"n_{c}") for c in (0, 1)],
        *[of_class(c, F.col(f)).alias(f"{f}_{c}") for f in FEATURE_COLUMNS for c in (0, 1)],
        F.lit(0).cast("long").alias("all_papers"), F.lit(True).alias("tested"))
    known = nodes.filter("year_value IS NOT NULL").groupBy(F.col("year_value").alias("year")).agg(
        F.count("*").alias("all_papers"))
    # One row for each year.
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = used.unionByName(known, allowMissingColumns=True).groupBy("year").agg(
        F.max("tested").alias("tested"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("all_papers", *facts)])
    return sums.select("year", "tested", *[F.sum(c).over(before).alias(c) for c in ("all_papers", *facts)]).filter(
        "tested AND n_0 > 0 AND n_1 > 0").drop("tested")


def backtest_by_year(papers: DataFrame, pairs: DataFrame, work: str, *, buckets: int = T.TF_BUCKETS) -> DataFrame:
    """``test_year, train_rows, auc_roc, tp, fp, tn, fn, accuracy`` of naive Bayes for every year.

    A pair belongs to the later year of its two papers.  The model and the IDF
    weights for a year see earlier pairs and papers only.  Years without earlier
    pairs of both classes have no row.
    """
    rows, nodes = _dated_rows(papers, pairs, work)
    years = write_table(_test_years(rows, nodes), f"{work}/years")
    index, count = sparse_entries("tf")
    terms = nodes.select("paper_row", F.col("year_value").alias("paper_year"), F.explode(
        F.arrays_zip(index.alias("bucket"), count.alias("count"))).alias("e")).select(
        "paper_row", "paper_year", "e.bucket", "e.count")
    weights = write_table(_bucket_weights(rows, terms, years, buckets), f"{work}/buckets")

    # Smoothed share of a feature in its class, and what one unit of it adds to the margin.
    slots = buckets + len(FEATURE_COLUMNS)
    totals = weights.groupBy("year").agg(*[F.sum(f"sum_{c}").alias(f"text_{c}") for c in (0, 1)])
    whole = [F.col(f"text_{c}") + sum(F.col(f"{f}_{c}") for f in FEATURE_COLUMNS) + slots for c in (0, 1)]
    model = write_table(years.join(totals, "year").select(
        "year", (F.col("n_0") + F.col("n_1")).alias("train_rows"), F.log(whole[0] / whole[1]).alias("unit"),
        F.log((F.col("n_1") + 1) / (F.col("n_0") + 1)).alias("prior"),
        *[F.log((F.col(f"{f}_1") + 1) / (F.col(f"{f}_0") + 1)).alias(f"w_{f}") for f in FEATURE_COLUMNS]),
        f"{work}/model")
    added = weights.join(F.broadcast(model.select("year", "unit")), "year").select(
        "year", "bucket", (F.col("idf") * (F.log((F.col("sum_1") + 1) / (F.col("sum_0") + 1)) + F.col("unit")))
        .alias("weight"))
    if weights.count() <= BROADCAST_WEIGHTS:
        added = F.broadcast(added)
    tested = rows.join(F.broadcast(years.select("year")), "year")
    text = write_table(terms.join(tested.select("paper_row", "year").distinct(), "paper_row")
                       .join(added, ["year", "bucket"]).groupBy(F.col("paper_row").alias("cited"), F.col("year").alias("at"))
                       .agg(F.sum(F.col("count") * F.col("weight")).alias("text")), f"{work}/text")

    scored = skew_safe_join(tested, text, ["paper_row", "year"], ["cited", "at"], "left",
                            hot=find_hot_keys(tested, ["paper_row", "year"])).join(F.broadcast(model), "year")
    margin = (F.col("prior") + F.coalesce("text", F.lit(0.0))
              + sum(F.col(f) * (F.col(f"w_{f}") + F.col("unit")) for f in FEATURE_COLUMNS))
    positive = F.col("label_value") == 1
    counts = write_table(
        scored.groupBy(F.col("year").alias("test_year"), "train_rows", F.round(margin, PLACES).alias("threshold"))
        .agg(F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("pos_at"),
             F.sum(F.when(~positive, F.col("n")).otherwise(0)).alias("neg_at")), f"{work}/counts")
    areas = M.roc_area(M.curve_from_counts(counts.drop("train_rows"), ["test_year"]), ["test_year"])
    high = F.col("threshold") > 0
    found = counts.groupBy("test_year", "train_rows").agg(*[
        F.sum(F.when(at, F.col(c)).otherwise(0)).alias(name)
        for name, at, c in (("tp", high, "pos_at"), ("fp", high, "neg_at"), ("tn", ~high, "neg_at"), ("fn", ~high, "pos_at"))])
    right, every = F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return found.join(areas, "test_year").select(
        "test_year", "train_rows", F.col("auc").alias("auc_roc"), "tp", "fp", "tn", "fn", (right / every).alias("accuracy"))
