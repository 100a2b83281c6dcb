"""Check clusters and proofs against reference SQL that uses no blocks or materialized levels."""

import pytest

from reelwise.llm import jobs, jobs_sql
from tests.llm.support import run_sql_on_sample
from tests.support import assert_same_rows, sample_data_dir


@pytest.mark.parametrize(
    "name, table", [("vector_clusters", "embeddings"), ("document_proofs", "documents")]
)
def test_job_matches_reference_sql(spark, name, table):
    expected = run_sql_on_sample(getattr(jobs_sql, name.upper()), table)
    assert_same_rows(getattr(jobs, name)(spark, sample_data_dir("sf0.001")), expected)
