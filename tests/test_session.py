"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

from turnstile.session import new_work_folder, shared_folder


def test_work_folders_live_under_the_checkpoint_folder(spark):
    base = shared_folder(spark)
    first, second = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert first.startswith(base + "/") and second.startswith(base + "/") and first != second


def test_a_local_session_without_the_setting_gets_a_folder(tmp_path):
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    script = textwrap.dedent(
        """
        from pyspark.sql import SparkSession
        from turnstile.session import shared_folder
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        folder = shared_folder(spark)
        assert folder == shared_folder(spark)
        assert spark.sparkContext.getCheckpointDir().rstrip("/") == folder
        print("folder", folder)
        """
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = root + os.pathsep + env.get("PYTHONPATH", "")
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "folder" in done.stdout
