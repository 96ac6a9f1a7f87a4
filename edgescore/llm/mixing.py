"""Mixing sources to target shares of the text by Poisson replication.

A document of a source that should appear ``rate`` times on average is repeated
a Poisson number of times with that mean.  The number comes from inverting the
distribution at a hash of the document, so it needs no coordination and is the
same in every run, and documents of one source are drawn independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.tables import unused_names
from edgescore.operators.joins import find_hot_keys, skew_safe_join
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

#: Shares of the sources are evened out by this power: 1 keeps them, 0 makes them equal.
TEMPER = 0.7
SEED = 17
#: Rates sent to every task at once; more sources are joined by a shuffle that splits the large ones.
BROADCAST_ROWS = 100_000


def tempered_rates(docs: DataFrame, *, source_column: str = "source", text_column: str = "text",
                   temper: float = TEMPER) -> DataFrame:
    """``source, rate``: mean repetitions that bring each source to its tempered share.

    A source's share of all characters, to the power ``temper``, is its target
    weight.  Rates keep the expected amount of text unchanged.  Sources without
    text get rate 1; rows with a null source form one source.
    """
    sizes = (docs.groupBy(F.col(source_column).alias("source"))
             .agg(F.coalesce(F.sum(F.char_length(text_column)), F.lit(0)).alias("chars")))
    weighted = sizes.withColumn("weight", F.pow(F.col("chars"), F.lit(temper)))
    total = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    return (weighted.join(F.broadcast(total))  # one row
            .select("source", F.when(F.col("chars") > 0, F.col("weight") / F.col("all_weight")
                                     * F.col("all_chars") / F.col("chars")).otherwise(1.0).alias("rate")))


def poisson_quantile(uniform: Column, rate: Column, most: int | None = None) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Only counts near the rate are summed, since others have no weight.
    ``most`` ends the sum at a count of choice.
    """
    spread = 12 * F.sqrt(rate) + 25
    # The probability of 0 is too small for a double at large rates; there the sum starts below the
    # rate, with the factorial from Stirling's series.
    start = F.when(rate > 500, F.floor(rate - spread)).otherwise(0).cast("long")
    first = F.when(rate > 500, F.exp(start * F.log(rate / start) + start - rate - F.log(2 * math.pi * start) / 2
                                     - 1 / (12 * start))).otherwise(F.exp(-rate))
    end = F.ceil(rate + spread).cast("long") if most is None else F.lit(most).cast("long")
    state = F.struct(first.alias("term"), first.alias("below"), start.alias("count"))
    return F.aggregate(F.sequence(start + 1, end), state, lambda s, k: F.when(
        s["below"] > uniform, s).otherwise(F.struct(
            (s["term"] * rate / k).alias("term"), (s["below"] + s["term"] * rate / k).alias("below"),
            k.alias("count"))), lambda s: s["count"])


def mix_sources(docs: DataFrame, rates: DataFrame, *, id_column: str = "doc_id",
                source_column: str = "source", seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated by its source's ``rates(source, rate)``, in random order.

    Rates must be finite and not negative; a source that ``rates`` lacks is
    left out.  The column ``copy_no`` counts a row's copies from 0, in place of any
    column of that name.
    Repeated rows and rows with equal ids get equal counts; rows without an id
    are counted by all that they hold.
    """
    source, rate, count, place = unused_names(docs, "_source", "_rate", "_count", "_order")
    # Written once, since working the rates out may read all documents.
    rates = write_table(rates.select(F.col("source").alias(source), F.col("rate").alias(rate)),
                        f"{run_folder(docs.sparkSession, 'mixing')}/rates")
    if rates.count() <= BROADCAST_ROWS:
        rated = docs.join(F.broadcast(rates), docs[source_column].eqNullSafe(rates[source]))
    else:
        rated = skew_safe_join(docs, rates, [source_column], [source],
                               hot=find_hot_keys(docs, [source_column]), spread_by=[id_column])
    content = [c for c, kind in docs.dtypes if "map<" not in kind]
    key = F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(seed), *content)).otherwise(
        F.xxhash64(F.lit(seed), F.col(id_column)))
    uniform = (F.shiftrightunsigned(key, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    counted = (rated.withColumn(count, poisson_quantile(uniform, F.col(rate)).cast("int"))
               .filter(F.col(count) > 0)
               .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col(count) - 1)))
               .drop(source, rate, count))
    # Hashing whole rows spreads those that share an id, or have none.
    order = F.xxhash64(F.lit(seed + 1), *[c for c, kind in counted.dtypes if "map<" not in kind])
    return counted.withColumn(place, order).repartition(place).sortWithinPartitions(place).drop(place)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, repeated so that sources reach their tempered shares."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, tempered_rates(docs))
