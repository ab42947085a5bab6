from tillstar.functions.checksums import checksum, row_hash


def test_checksum_is_exact_sum_of_row_hashes(spark):
    df = spark.range(5000).selectExpr("nullif(id % 7, 0) AS a", "string(id % 900) AS b")
    hashes = [hash_value for (hash_value,) in df.select(row_hash(df.columns)).collect()]
    checksum_df = df.agg(checksum(df.columns).alias("total"))
    assert checksum_df.dtypes == [("total", "decimal(38,0)")]
    assert checksum_df.first().total == sum(hashes)
