"""Sampling papers before text preparation.

``sample_rows`` is Spark's Bernoulli sampler: each row independently, which
depends on how the input is split into partitions.  ``sample_by_id`` keeps or
drops every row of an id together, by a hash of the seed and the id, so it
gives the same rows under any layout and can be recomputed after a lost
executor without changing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fraction of papers the project keeps, and the seed it samples with.
NODE_FRACTION = 0.1
NODE_SEED = 12345

# Resolution of the hash-based keep decision.
_HASH_SCALE = 1 << 30


def sample_rows(df: DataFrame, fraction: float = NODE_FRACTION,
                seed: int = NODE_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keep_id(id_col: Column | str, fraction: float = NODE_FRACTION,
            seed: int = NODE_SEED) -> Column:
    """True for ids whose hash with ``seed`` falls below ``fraction``; never null."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(col, F.lit("\u0000null"))), F.lit(_HASH_SCALE))
    return h < F.lit(int(fraction * _HASH_SCALE))


def sample_by_id(df: DataFrame, id_col: str = "node_id", fraction: float = NODE_FRACTION,
                 seed: int = NODE_SEED) -> DataFrame:
    """Keep every row of about ``fraction`` of the distinct ids, chosen by hash."""
    return df.filter(keep_id(id_col, fraction, seed))
