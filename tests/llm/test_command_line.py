"""Tests for the corpus operator CLI."""

from branchwork.llm.__main__ import JOBS, main
from tests.llm import corpora


def test_cli_registers_all_jobs_and_writes_output(spark, sample, output):
    assert len(JOBS) == 13
    main(["benchmark_overlap", "--source", sample, "--save-to", output], spark)
    assert spark.read.parquet(output).count() == len(corpora.read_rows(sample))
