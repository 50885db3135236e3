"""Run every job on both shared databases and compare its result with its SQL spec, if it has one.

Jobs without a SQL spec are validated against reference implementations and held-out data in the
other test modules, which reuse these runs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hireloom.catalog import discover_jobs
from hireloom.specs import has_sql_spec
from tests.support import assert_matches_sql_spec, records

JOBS = discover_jobs()
# Maps a job to the upstream job whose output it reads.
PREREQUISITE_JOBS = {"restore_legacy_columns": "legacy_column_cleanup"}
# The messy database contains only declared tables with matching types, so the audit finds nothing.
EXPECTED_EMPTY_RESULTS = {("messy", "audit_exports")}


@pytest.fixture(scope="module")
def checks(request, run, messy, sample):
    """Run the selected checks in a thread pool and yield futures keyed by (database, job)."""
    sources = {"messy": messy, "sample": sample}

    def check_job(source, name):
        input_path = sources[source]
        if name in PREREQUISITE_JOBS:
            input_path = run(JOBS[PREREQUISITE_JOBS[name]], input_path).target
        result = run(JOBS[name], input_path).result
        assert bool(records(result.limit(1))) != (
            (source, name) in EXPECTED_EMPTY_RESULTS
        )
        if has_sql_spec(name):
            assert_matches_sql_spec(result, name, sources[source])

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["source"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["messy", "sample"])
@pytest.mark.parametrize("name", JOBS)
def test_job(checks, source, name):
    checks[source, name].result()
