from datecull.workspace import new_run_id, new_work_dir, work_root


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root.rstrip("/").endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1])
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_run_ids_are_unique():
    ids = {new_run_id() for _ in range(1000)}
    assert len(ids) == 1000
