"""Jobs find a folder to write to, whether or not the session names one."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

JOB = """
import sys
from coursepulse.plans import counters
from coursepulse.session import build_session, work_dir
spark = build_session("local[1]", shuffle_partitions=1)
folder = work_dir(spark)
assert folder == work_dir(spark) and counters.course_store(spark, sys.argv[1]).path.startswith(folder)
print("folder", folder)
"""


@pytest.mark.parametrize("named", [True, False])
def test_local_sessions_write_with_and_without_a_checkpoint_folder(data_root, scratch, named):
    setting = f"--conf spark.checkpoint.dir={scratch}/work " if named else ""
    # An empty configuration folder, so that the machine's own settings don't count.
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYSPARK_SUBMIT_ARGS": f"{setting}pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", JOB, f"{data_root}/sf0.001"], capture_output=True, text=True, timeout=300, env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    assert named == (f"folder {scratch}" in done.stdout)
