"""Tests that corpus jobs return the same rows after task failures and loss of task output."""

from functools import partial

import corpus_pipeline
from ebbcast.cli import collect_jobs
from ebbcast.llm import jobs
from tests.outages import assert_fault_tolerant
from tests.support import get_test_data_dir


def test_corpus_jobs_are_fault_tolerant(spark):
    table_jobs = {**collect_jobs(jobs), "pipeline": corpus_pipeline.run}
    del table_jobs["import_pages"]
    data_dir = get_test_data_dir("sf0.001")
    assert_fault_tolerant(
        spark, {name: partial(job, spark, data_dir) for name, job in table_jobs.items()}
    )
