import subprocess
import sys
from pathlib import Path

from reelwise import cli
from reelwise.llm import jobs
from tests.llm.support import read_sample_table
from tests.support import sample_data_dir


def test_help_lists_jobs_and_omits_helpers():
    command = [sys.executable, "-m", "reelwise.llm", "--help"]
    root = Path(cli.__file__).parents[1]
    stdout = subprocess.run(
        command, cwd=root, capture_output=True, text=True, check=True
    ).stdout
    assert all(
        name in stdout for name in ("page_texts", "chat_documents", "document_proofs")
    )
    assert "read_corpus_table" not in stdout


def test_job_accepts_options_and_writes_result(spark, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["--n-clusters", "3", "--n-rounds", "1", "--result", result_path]
    cli.main(
        ["vector_clusters", sample_data_dir("sf0.001"), *options],
        [jobs],
        with_streams=False,
    )
    clusters = [row.cluster for row in spark.read.parquet(result_path).collect()]
    assert (set(clusters), len(clusters)) == (
        {0, 1, 2},
        read_sample_table("embeddings").num_rows,
    )
