"""Feature rows: the right neighbor values, found without moving pairs of neighbors."""

from pyspark.sql import functions as F
from cellpulse.operators import features


def test_neighbor_values_are_found_where_the_readings_lie(spark, scratch_dir):
    rows = [(c, t, None if (c, t) == ("b", 1) else float(10 * i + t)) for i, c in enumerate("abc") for t in (1, 2)]
    spark.createDataFrame(rows, "cell_id string, t int, v float").select(
        "cell_id", F.timestamp_seconds("t").alias("collection_timestamp"), "v").write.parquet(f"{scratch_dir}/rows")
    spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "c"), ("a", "a"), ("b", "c"), ("c", "x")],
                          "cell_id string, neighbor_cell_id string").write.parquet(f"{scratch_dir}/edges")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = features.with_neighbor_stats(spark.read.parquet(f"{scratch_dir}/rows"), spark.read.parquet(f"{scratch_dir}/edges"), "v")
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    got = {(r[0], r[1]): (r[2], r[3]) for r in out.select(
        "cell_id", F.unix_timestamp("collection_timestamp"), "neighbor_avg_prb_util_t1", "neighbor_max_prb_util_t1").collect()}
    assert got == {("a", 1): (21.0, 21.0), ("a", 2): (17.0, 22.0), ("b", 1): (21.0, 21.0), ("b", 2): (22.0, 22.0),
                   ("c", 1): (None, None), ("c", 2): (None, None)}
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "collection_timestamp" in line]
    assert len(moved) == 2 and not any("cell_id" in line for line in moved)
