"""Tests for shuffle partition tuning and concurrent job execution."""

from lotwatch import session


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    for name in ("a", "b"):
        (tmp_path / name).write_bytes(bytes(250))
    new_session = spark.newSession()

    session.tune_shuffle_partitions(new_session, [str(tmp_path)])
    assert session.get_shuffle_partitions(
        new_session
    ) == session.get_shuffle_partitions(spark)

    new_session.conf.unset("spark.sql.shuffle.partitions")
    session.tune_shuffle_partitions(new_session, [str(tmp_path), f"{tmp_path}/absent"])
    assert session.get_shuffle_partitions(new_session) == 50


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "quality")
    try:
        jobs = [spark.range(3).count, lambda: sc.getLocalProperty("team")]
        assert session.run_concurrently(spark, jobs) == [3, "quality"]
    finally:
        sc.setLocalProperty("team", None)
