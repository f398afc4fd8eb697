"""Gap-free keys over a total order, also when one value is very common."""

from pyspark.sql import functions as F

from tillcraft.operators.numbering import dense_sequence, range_partitions


def test_dense_sequence_with_a_hot_value(spark):
    n = 30_000
    # A third of the rows share one timestamp; order_id breaks the ties.
    df = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("2018-06-01 12:00:00"))
        .otherwise(F.concat(F.lit("2018-01-01 00:00:"), F.lpad((F.col("id") % 60).cast("string"), 2, "0")))
        .cast("timestamp_ntz").alias("order_date"),
        F.lit(1).alias("line_no"))
    keyed = dense_sequence(df, ["order_date", "order_id", "line_no"], "time_id", partitions=8)
    rows = keyed.select("order_date", "order_id", "time_id").collect()
    assert sorted(r.time_id for r in rows) == list(range(1, n + 1))
    ordered = sorted(rows, key=lambda r: (r.order_date, r.order_id))
    assert [r.time_id for r in ordered] == list(range(1, n + 1))
    # The hot timestamp is spread over several range partitions.
    sizes = (df.repartitionByRange(8, "order_date", "order_id", "line_no")
             .groupBy(F.spark_partition_id()).count().collect())
    assert max(r["count"] for r in sizes) < n / 3


def test_dense_sequence_empty_input(spark):
    df = spark.createDataFrame([], "order_date timestamp_ntz, order_id long, line_no int")
    assert dense_sequence(df, ["order_date", "order_id", "line_no"], "time_id").count() == 0


def test_range_partitions_follow_input_size(spark):
    from tillcraft.operators.numbering import range_partitions
    df = spark.range(200_000).select("id", (F.col("id") * 3).alias("x"))
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitions(df) == base
    assert range_partitions(df, target_bytes=64 * 1024) > base


def test_partitions_follow_the_scanned_bytes(spark, data_root):
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = spark.createDataFrame([(1,)], "a int")
    assert range_partitions(made) == range_partitions(made.limit(0)) == base
    feeds = [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("txn_feed", "product_feed")]
    joined = feeds[0].join(feeds[1], "product_id")
    assert range_partitions(joined) == base
    assert base < range_partitions(joined, target_bytes=50_000) < 1000


def test_shuffles_follow_the_size_of_the_input(spark):
    from tillcraft.operators.numbering import sized_shuffles
    name = "spark.sql.shuffle.partitions"
    base = spark.conf.get(name)
    with sized_shuffles(spark.range(20_000_000)):  # 160 MB
        assert int(spark.conf.get(name)) > int(base)
    assert spark.conf.get(name) == base


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    from tillcraft.sources.tables import publish
    rows = spark.range(4_000_000).select(F.xxhash64("id").alias("key"))  # 32 MB that do not compress
    rows.coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(f"{tmp_path}/large")
    few, size = "spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes"
    base = spark.conf.get(size)
    spark.conf.set(few, "1")  # as on a cluster whose cores are few for the size of the files
    try:
        written = publish(spark.read.parquet(f"{tmp_path}/large"), f"{tmp_path}/copy")
    finally:
        spark.conf.unset(few)
    assert len(written.inputFiles()) >= 4
    assert written.count() == 4_000_000
    assert spark.conf.get(size) == base


def test_small_files_share_tasks_while_tables_are_written(spark, tmp_path):
    from tillcraft.operators.numbering import sized_shuffles
    spark.range(64).repartition(64).write.parquet(f"{tmp_path}/small")
    few = "spark.sql.files.minPartitionNum"
    spark.conf.set(few, "1")
    try:
        small = spark.read.parquet(f"{tmp_path}/small")
        with sized_shuffles(small):
            assert small.rdd.getNumPartitions() <= 4
    finally:
        spark.conf.unset(few)


def test_a_checkpointed_join_counts_for_what_it_holds(spark):
    many = spark.range(10**6)
    few = many.join(many.select(F.col("id").alias("other")), F.col("id") == F.col("other")).where("id < 5").checkpoint()
    assert range_partitions(few.groupBy("id").count()) <= max(8, few.rdd.getNumPartitions())


def test_hot_join_keys_are_split_once_they_outgrow_a_usual_task(spark):
    from tillcraft.operators.numbering import sized_shuffles
    hot, usual = ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.get(name) for name in (hot, usual)}
    try:
        for threshold, size, expected in (("256MB", "64MB", 64 << 20), ("16MB", "64MB", 16 << 20)):
            spark.conf.set(hot, threshold)
            spark.conf.set(usual, size)
            with sized_shuffles(spark.range(10)):
                assert spark.conf.get(hot) == f"{expected}b"
            assert spark.conf.get(hot) == threshold
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
