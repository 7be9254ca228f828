"""The shared work folder and per-run folders."""

from crashlens.session import WORK_DIR_CONF, ensure_checkpoint_dir, new_run_dir, work_dir


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark) == spark.conf.get(WORK_DIR_CONF)


def test_run_dirs_are_fresh(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark).rstrip("/") + "/job/run-")


def test_checkpoint_dir_is_set(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
