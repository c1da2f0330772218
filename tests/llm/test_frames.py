from collections import Counter

from pyspark.sql.functions import spark_partition_id, xxhash64

from millrace.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    join_salted,
    map_column,
    stratified_sample,
    stage,
    sanitize_text,
)
from millrace.storage import shared_folder
from tests.support import assert_rows, records


def test_salted_join_distributes_hot_key_without_losing_rows(spark, many_tasks):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    joined = join_salted(skewed_df, lookup_df, "key", deal_by="id", how="left")
    joined = records(joined.withColumn("task", spark_partition_id()))
    assert len(joined) == len({row["id"] for row in joined}) == skewed_df.count()
    assert all(
        row["value"] == (row["key"] * 2 if row["key"] in range(3000) else None)
        for row in joined
    )
    assert max(Counter(row["task"] for row in joined).values()) < 2000


def test_map_column_limits_batch_size(spark, monkeypatch):
    monkeypatch.undo()
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "id", "repeat('x', if(id = 50, 5000, 100)) AS text"
    )
    batch_sizes_df = map_column(
        texts_df,
        lambda batch: [[len(batch)] * len(batch)],
        "rows int",
        portion_bytes=1000,
    )
    assert_rows(batch_sizes_df.selectExpr("count(*)", "max(rows) <= 10"), [(100, True)])


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert (
        spark.sql("SELECT string(x'41ff') AS text").select(sanitize_text()).first().text
        == "A\ufffd"
    )


def test_stratified_sample_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 3, 'rare', 'common') AS label")
    first_df, second_df = (
        stratified_sample(df.repartition(n), "label", xxhash64("id"), 20, 2)
        for n in (1, 7)
    )
    assert_rows(first_df, records(second_df))
    assert_rows(first_df.groupBy("label").count(), [("rare", 3), ("common", 20)])


def test_stage_writes_to_shared_folder_and_preserves_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    (path,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:").lstrip("/") in path
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
