"""The package's pandas functions run even when workers cannot import it from their path."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from tillroll.operators import alerts
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
# made-up rows for this check
df = spark.createDataFrame([("c", i, 600.0) for i in range(4)], "k string, seq long, amount double")
print("ALERTS", alerts.spend_alerts(df, "k", ["seq"], "amount", ["seq"]).count())
"""


def test_pandas_functions_run_from_a_foreign_working_directory():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo)],
        cwd=tempfile.mkdtemp(prefix="tillroll-cwd-"),
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "ALERTS 2" in out.stdout, out.stderr[-2000:]
