"""A local session without any settings can cut lineage at the first call."""

import os
import subprocess
import sys
from pathlib import Path

CODE = """
from haltline.session import checkpoint_root, local_session
spark = local_session("1", 1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
checkpoint_root(spark)
assert spark.range(3).checkpoint().count() == 3
"""


def test_checkpoints_without_a_set_folder(tmp_path):
    root = str(Path(__file__).resolve().parents[1])
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", CODE], env=env, cwd=tmp_path, check=True, timeout=300)
