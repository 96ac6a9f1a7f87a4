"""Equi-joins that stay balanced when a few keys hold much of the data.

Citation data is skewed: a handful of much-cited papers sit at the destination
end of a large share of all pairs.  A plain hash join sends every row of such a
key to one task.  ``skew_safe_join`` spreads the
rows of hot keys over sub-keys and copies the other side's rows for those keys
only.  A key is hot if a small sample gives it more than half a task's fair
share of the rows, and it gets one sub-key for each such half, so no task
receives much more than its share however heavy a key is.  At most two keys per
task can be that heavy, which bounds the list that the driver sees.  Adaptive
query execution's skew handling still applies on top of this.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
_PARTS = "_parts"

#: Key values with the number of sub-keys that each one's rows are spread over.
HotKeyParts = Mapping[tuple, int]


def null_safe_condition(left: DataFrame, right: DataFrame,
                        left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    """Conjunction of ``left.k <=> right.k`` over the key pairs."""
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def find_hot_keys(df: DataFrame, keys: Sequence[str], *, sample_fraction: float = 0.02,
                  min_count: int = 5, tasks: int | None = None, seed: int = 7) -> dict[tuple, int]:
    """Sub-keys for every key value that holds over half a task's share of ``df``.

    Shares come from a Bernoulli sample of the key columns, in which a value
    must occur ``min_count`` times.  ``tasks`` defaults to the session's number
    of shuffle partitions; at most ``2 * tasks`` values can qualify.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.select(*keys).sample(False, sample_fraction, seed)
            .groupingSets([[], list(keys)], *keys)
            .agg(F.grouping_id().alias("_all"), F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") >= min_count)
            .orderBy(F.desc("_all"), F.desc("_rows"))
            .limit(2 * tasks + 1)
            .collect())
    # The first row counts the whole sample.
    return {tuple(r[k] for k in keys): math.ceil(2 * tasks * r["_rows"] / rows[0]["_rows"])
            for r in rows[1:] if 2 * tasks * r["_rows"] > rows[0]["_rows"]}


def find_hot_ends(pairs: DataFrame, ends: Sequence[str] = ("src_id", "dst_id"),
                  **options) -> dict[str, dict[tuple, int]]:
    """``find_hot_keys`` of each id column of a pair table, by column name."""
    return {end: find_hot_keys(pairs, [end], **options) for end in ends}


def _hot_frame(df: DataFrame, keys: Sequence[str], hot: HotKeyParts, names: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"`{n}` {df.schema[k].dataType.simpleString()}" for n, k in zip(names, keys))
    return df.sparkSession.createDataFrame([(*key, parts) for key, parts in hot.items()], f"{schema}, {_PARTS} int")


def skew_safe_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str], how: str = "inner", *,
                   hot: HotKeyParts | None = None,
                   spread_by: Sequence[str] | None = None) -> DataFrame:
    """Null-safe equi-join of ``left`` (the big side) with ``right``.

    ``hot`` gives key values of ``left`` to spread, with their numbers of
    sub-keys; when empty this is an ordinary join.  A hot row's sub-key is a hash of ``spread_by`` (default:
    every non-key column of ``left``), so the result is deterministic and the
    same rows come out as from the plain join.  ``how`` is 'inner' or 'left'.
    The result has the columns of both sides, ``left``'s first.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if not hot:
        return left.join(right, null_safe_condition(left, right, left_keys, right_keys), how)

    hk_left = [f"_hk{i}" for i in range(len(left_keys))]
    hot_left = _hot_frame(left, left_keys, hot, hk_left)
    spread = list(spread_by) if spread_by else [c for c in left.columns if c not in left_keys]
    spread_cols = [F.col(c) for c in spread] or [F.lit(0)]

    # The hot-key table has at most two rows per task, so broadcasting it is safe.
    lsalted = (left.join(F.broadcast(hot_left),
                         null_safe_condition(left, hot_left, left_keys, hk_left), "left")
               .withColumn(SALT, F.coalesce(F.pmod(F.xxhash64(*spread_cols), F.col(_PARTS)), F.lit(0)).cast("int"))
               .drop(_PARTS, *hk_left))

    hk_right = [f"_hr{i}" for i in range(len(right_keys))]
    hot_right = _hot_frame(right, right_keys, hot, hk_right)
    rsalted = (right.join(F.broadcast(hot_right),
                          null_safe_condition(right, hot_right, right_keys, hk_right), "left")
               .withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PARTS), F.lit(1)) - 1)))
               .drop(_PARTS, *hk_right))

    cond = null_safe_condition(lsalted, rsalted, left_keys, right_keys) & (
        lsalted[SALT] == rsalted["_rsalt"])
    return lsalted.join(rsalted, cond, how).drop(SALT, "_rsalt")
