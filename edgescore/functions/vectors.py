"""Column expressions for ML vectors and probability columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sparse_entries(vector: Column | str) -> tuple[Column, Column]:
    """(indices, values) of a vector column as written in its storage.

    Sparse vectors keep their stored entries, zeros included; dense vectors
    list every slot.  No Python runs: the vector's SQL struct is read directly.
    """
    raw = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    values = raw.getField("values")
    indices = F.coalesce(
        raw.getField("indices"),
        F.sequence(F.lit(0), F.size(values) - 1),
    )
    # An empty dense vector has sequence(0, -1); guard it.
    indices = F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(indices)
    return indices, values


def nonzero_entries(vector: Column | str) -> tuple[Column, Column]:
    """(indices, values) of the non-zero slots of a vector, ascending."""
    indices, values = sparse_entries(vector)
    pairs = F.filter(F.arrays_zip(indices.alias("i"), values.alias("v")),
                     lambda e: e["v"] != 0.0)
    return (F.transform(pairs, lambda e: e["i"]).cast("array<int>"),
            F.transform(pairs, lambda e: e["v"]))


def vector_size(vector: Column | str) -> Column:
    """Declared length of a vector column."""
    raw = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    return F.coalesce(raw.getField("size"), F.size(raw.getField("values")))


def class_one_probability(df: DataFrame, column: str = "probability") -> Column:
    """The second element (class 1) of a probability column.

    Works for array<double> columns and for ML vectors; null stays null.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        return F.get(F.col(column), 1)
    return F.get(vector_to_array(F.col(column)), 1)
