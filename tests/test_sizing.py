from vulnlake.operators.sizing import broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_bound(spark):
    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, max_rows=5), "k"))
    finally:
        spark.conf.set(key, before)
