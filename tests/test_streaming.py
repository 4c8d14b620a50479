"""Running counts over a stream."""

from __future__ import annotations

from colsift.streaming import jobs


def test_period_counts_keep_few_state_partitions_over_a_restart(spark, tmp_path):
    """Each task reports on every state partition to the driver, so the session's number is too many."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    rows = spark.range(60).selectExpr("id AS loannumber", "date_add(DATE'2024-01-01', int(id % 3)) AS observation_dt",
                                      "timestamp'2024-01-03 00:00:00' AS load_ts")
    spark.conf.set(name, "40")
    try:
        for settings in ({}, {"state_partitions": 7}):
            rows.write.mode("append").parquet(f"{tmp_path}/in")
            stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")
            jobs.start_period_counts(stream, f"{tmp_path}/out", f"{tmp_path}/state", **settings).awaitTermination()
            assert len([p for p in (tmp_path / "state/state/0").iterdir() if p.name.isdigit()]) == jobs.STATE_PARTITIONS
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    counts = {str(r.observation_dt): (r.n_rows, r.n_late) for r in jobs.read_period_counts(spark, f"{tmp_path}/out").collect()}
    assert counts == {"2024-01-01": (40, 40), "2024-01-02": (40, 0), "2024-01-03": (40, 0)}
