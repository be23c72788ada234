"""Where jobs write: the folder the session names, never a path outside it."""

from flowload.session import join_path, new_run_dir, read_table, work_root


def test_work_root_is_the_session_folder(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/flowload/job-") and b.startswith(root + "/flowload/job-")


def test_paths_and_tables(spark, tmp_path):
    assert join_path("s3://bucket/base/", "/a/", "b") == "s3://bucket/base/a/b"
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    assert read_table(spark, str(tmp_path), "t").count() == 3
