"""The session helper applies the settings the jobs are designed around."""

from __future__ import annotations

from tablefit import storage
from tablefit.session import SETTINGS, build_session


def test_build_session_applies_settings(spark):
    session = build_session(shuffle_partitions=4)
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert session.conf.get(key) == SETTINGS[key]
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"


def test_work_root_comes_from_the_checkpoint_setting(spark):
    root = storage.work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a = storage.job_path(spark, "models", "m", "/tables/a")
    b = storage.job_path(spark, "models", "m", "/tables/b")
    assert a != b and a.startswith(root) and a == storage.job_path(spark, "models", "m", "/tables/a")
