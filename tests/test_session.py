"""A submitted job keeps the sizes it was submitted with."""

import os
import subprocess
import sys

CODE = """
from sessionrec.session import build_session
spark = build_session(master=None)
print("partitions", spark.conf.get("spark.sql.shuffle.partitions"))
"""


def test_submitted_shuffle_partitions_stay():
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.sql.shuffle.partitions=400 pyspark-shell",
                        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", CODE], env=env, capture_output=True, text=True, timeout=120)
    assert "partitions 400" in done.stdout, done.stderr[-2000:]
