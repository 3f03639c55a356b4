"""The operators whose Python code runs on executors, on workers that can't import the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # for this process only, not for the workers that Spark starts
from loadsmith.llm import {modules}
from loadsmith.session import build_session
spark = build_session("workers", "local[2]", {{"spark.sql.shuffle.partitions": "2"}})
def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("loadsmith") is not None))
assert spark.range(2).mapInPandas(importable, "id long").agg({{"id": "max"}}).first()[0] == 0
for run in [{calls}]:
    assert run(spark, sys.argv[2]).count() > 0
print("all ran")
"""


def test_without_the_package_on_workers(tmp_path):
    root = Path(__file__).resolve().parents[2]
    script = tmp_path / "run.py"
    calls = ["bpe.encode_documents", "language_model.score_documents", "whitening.whitened_embeddings", "vector_codes.coded_embeddings"]
    script.write_text(SCRIPT.format(modules=", ".join(c.split(".")[0] for c in calls), calls=", ".join(calls)))
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    done = subprocess.run([sys.executable, str(script), str(root), f"{os.environ['TEST_DATA_DIR']}/sf0.001"], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
