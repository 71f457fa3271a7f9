"""Test the corpus jobs on executors that can't import this package, as when loaded by path."""

import os
import subprocess
import sys
from pathlib import Path

DRIVER_SCRIPT = """
import importlib.util, sys
from concurrent.futures import ThreadPoolExecutor

root, folder = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from deckspark.cli import jobs_in
from deckspark.llm import jobs
from deckspark.session import build_session

settings = {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "4g"}
spark = build_session("local[*]", settings)
probe = spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("deckspark") is None)
assert probe.first(), "the executors can import the package, so this would prove nothing"
chosen = [job for name, job in jobs_in(jobs).items() if name != "url_model_scores"]
with ThreadPoolExecutor(4) as pool:
    list(pool.map(lambda job: job(spark, folder).toArrow(), [corpus_pipeline.run, *chosen]))
"""


def test_jobs_run_without_package_on_executors(data_folders, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        Path(__file__).parents[2],
        data_folders["sf0.001"],
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
