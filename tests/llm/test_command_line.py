import subprocess
import sys

import pyarrow.parquet as pq
from pyspark import cloudpickle

from innledger.llm.__main__ import main
from innledger.llm.html_page import Page
from innledger.llm.order_minhash import OrderMinHash


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(f"{sample_dir}/pages.parquet")
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['innledger'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps((Page, OrderMinHash()))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
