"""Tests for the corpus CLI."""

from kerbflow.llm.cli import main
from kerbflow.llm.queries import QUERIES
from tests.llm.corpus import table


def test_job_writes_all_result_rows(spark, sample_dir, tmp_path):
    main(QUERIES, ["secret_spans", sample_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        table(sample_dir, "documents")
    )
