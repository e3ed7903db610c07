"""Which vectors can be compared, and one row for vectors that are equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction.

    Left out are null, empty and zero vectors, those with null or non-finite
    components, and those of another length than most.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").where(
        whole & F.exists("embedding", lambda x: x != 0))
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (length["length"] if length else 0))


def distinct_vectors(vectors: DataFrame, most_ids: int) -> DataFrame:
    """One row per distinct embedding: its first vec_id, the number of copies, its ``most_ids`` smallest vec_ids."""
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= most_ids)
    return few.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)
