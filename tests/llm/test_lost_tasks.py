"""Operators that run Python in tasks must return the same rows when those tasks fail and are retried."""

import pytest

from nearloci.llm import queries
from tests.lost_tasks import run_with_and_without_failures

JOBS = [
    queries.quality_scores,
    queries.language_id,
    queries.token_counts,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.centroid_clusters,
    queries.jaccard_groups,
    queries.importance_sample,
]


@pytest.fixture(scope="module")
def results(small_folder):
    return run_with_and_without_failures(JOBS, small_folder)


@pytest.mark.parametrize("job", JOBS)
def test_task_failures_do_not_change_results(results, job):
    baseline, with_failures = results[job]
    assert baseline and with_failures == baseline
