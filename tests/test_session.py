import os

from shelfcast.session import new_work_dir, shared_dir


def test_shared_dir_uses_the_session_setting(spark):
    folder = shared_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and os.path.dirname(a) == folder
