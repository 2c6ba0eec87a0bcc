"""Session settings and the shared work folders the jobs write to."""

from __future__ import annotations

from haulbox.session import SESSION_DEFAULTS, checkpoint_root, new_work_dir


def test_defaults_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == SESSION_DEFAULTS[key]


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert spark.sparkContext.getCheckpointDir()
