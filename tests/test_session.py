from tradelake.session import fresh_dir, unique_name, work_root


def test_jobs_write_below_the_checkpoint_dir(spark):
    root = work_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert named and root == named.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root + "/tradelake/x-")


def test_unique_names():
    assert unique_name("lake") != unique_name("lake")
    assert unique_name("lake").replace("_", "").isalnum()
