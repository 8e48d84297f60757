"""A 1-based position over a total order, computed without one big task.

A window with an ORDER BY and no PARTITION BY sends every row to a single task.
Here the rows are range-partitioned on the order instead, each partition is
sorted, numbered locally and stored, and a table with one row per partition turns
the local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.session import fresh_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order``.

    Rows equal in every order key take consecutive positions in any order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rowid", F.monotonically_increasing_id()))
    # Stored once: computed again, a range partitioning draws another sample and
    # other boundaries, and the offsets would not fit the numbers.
    path = fresh_dir(spark, "positions")
    ranged.write.parquet(path)
    ranged = (spark.read.schema(ranged.schema).parquet(path)
              .withColumn("_part", F.shiftright(F.col("_rowid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # One row per partition: a proven size bound, so broadcasting it is safe.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
            .drop("_rowid", "_part", "_local", "_offset"))



def with_earlier(df: DataFrame, keys: list[str], part: Column, order: list[Column],
                 values: dict[str, Column], fold: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Add, per group of ``keys``, the ``fold`` (sum or max) of ``values`` over the rows before each row.

    ``part`` must never fall along ``order`` (an hour along a time, say) and cuts every
    group into parts of a size that one task can sort. What whole parts add up to joins
    what lies within a part, so a group that holds most rows is no bottleneck. The
    first row has a sum of 0, or no maximum. Rows equal in ``order`` come in any order.
    """
    start = F.lit(0) if fold is F.sum else F.lit(None)
    join = (lambda a, b: a + b) if fold is F.sum else F.greatest
    rows = df.withColumn("_part", part)
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_part").agg(*[fold(c).alias(f"_{n}") for n, c in values.items()])
              .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_part").alias("_of"),
                      *[F.coalesce(fold(f"_{n}").over(earlier), start).alias(f"_{n}") for n in values]))
    same = [F.col(k) == F.col(f"_key_{k}") for k in keys] + [F.col("_part") == F.col("_of")]
    folded = rows.select("*", *[F.coalesce(fold(c).over(inside), start).alias(n) for n, c in values.items()])
    return folded.join(before, same).select(
        *[F.col(c) for c in df.columns], *[join(F.col(n), F.col(f"_{n}")).alias(n) for n in values])
