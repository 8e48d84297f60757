"""Global positions equal a single-task row_number, without using one."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpmatch.functions.ranking import with_position

from tests.conftest import rows_of


def test_positions_match_row_number_with_ties(spark):
    df = (spark.range(0, 20000, numPartitions=7)
          .select((F.col("id") % 37).cast("string").alias("city"),
                  F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("prio"),
                  (F.col("id") % 997).alias("key")))
    order = [F.col("city").asc(), F.col("prio").desc_nulls_first(), F.col("key").asc()]
    got = with_position(df, order, num_partitions=13)
    positions = [r[0] for r in got.select("position").collect()]
    assert sorted(positions) == list(range(1, 20001))
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    # Rows equal in every key may swap places; compare the multiset of full rows.
    cols = ["city", "prio", "key", "position"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_positions_of_an_empty_frame(spark):
    df = spark.range(0).select(F.col("id").alias("key"))
    assert with_position(df, [F.col("key")]).count() == 0


def test_positions_of_many_rows_with_other_columns(spark):
    # More rows per partition than a range sample holds, and a column outside the order.
    df = (spark.range(0, 300_000, numPartitions=4)
          .select((F.xxhash64("id") % 1_000_003).alias("key"), F.col("id"),
                  F.concat(F.lit("title "), F.col("id")).alias("title")))
    got = with_position(df, [F.col("key"), F.col("id")], num_partitions=16)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("key", "id")))
    both = got.join(want.select("id", "want"), "id")
    assert both.count() == 300_000
    assert both.where("position != want").count() == 0
