"""The wave-1 jobs on the small extracts with NULLs, repeated rows and repeated keys.

These extracts give some live products two different installation addresses
and some subscribers two customers, so staging service points and backfilling
customers must fail, as the source guard check predicts; the other jobs must
match their reference SQL.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from migrawave import jobs

FAILING = [
    (jobs.stage_service_point, "installation_address"),
    (jobs.stage_wave, "installation_address"),
    (jobs.run_wave, "installation_address"),
    (jobs.acknowledge_wave, "subscriber to customer map"),
]


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,guard", FAILING, ids=[j.__name__ for j, _ in FAILING])
def test_conflicting_lookups_fail_the_job(spark, job, guard):
    with pytest.raises(PySparkException, match=guard):
        job(spark, odd_dir()).collect()


def test_guard_check_predicts_the_failures(spark):
    checks = {r.check_name for r in jobs.source_guard_check(spark, odd_dir()).collect()}
    assert {"address", "customer"} <= checks
