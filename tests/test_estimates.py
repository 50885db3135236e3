"""Test that approximate aggregates stay within their error bounds, even with saturated sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from hireloom.jobs.reports.vendors import approx_candidate_reach, approx_screening_wait
from hireloom.jobs.validation.profiling import approx_key_cardinality
from hireloom.model.tables import APPLICATIONS, SCREENINGS
from tests.support import at, make_keyed_row, records, stored, write_database


@pytest.fixture(scope="module")
def one_big_vendor(tmp_path_factory):
    start = at("2026-01-01")
    return write_database(
        tmp_path_factory.mktemp("one_big_vendor"),
        applications_id=[
            make_keyed_row(
                f"a{n}",
                vendor_id="v",
                profiles_database_id=f"p{n % 30_000}",
                created_at=start + timedelta(minutes=2 * n),
            )
            for n in range(40_000)
        ],
        screenings=[
            make_keyed_row(
                f"s{n}", application_id=f"a{n}", scheduled_at=at("2026-03-01")
            )
            for n in range(40_000)
        ],
    )


@pytest.fixture(params=["messy", "sample", "one_big_vendor"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_key_cardinality(run, source):
    estimates = records(run(approx_key_cardinality, source).result)
    assert len(estimates) == 11
    tables = {
        name: stored(source, name) for name in {row["table_name"] for row in estimates}
    }
    for estimate in estimates:
        values = (
            row[estimate["column_name"]] for row in tables[estimate["table_name"]]
        )
        non_null_values = [value for value in values if value is not None]
        assert estimate["filled_rows"] == len(non_null_values)
        assert estimate["approx_distinct"] == approx_estimate(len(set(non_null_values)))


def test_candidate_reach(run, source):
    profile_ids = defaultdict(list)
    for row in stored(source, APPLICATIONS):
        vendor, profile, created = (
            row["vendor_id"],
            row["profiles_database_id"],
            row["created_at"],
        )
        if None not in (vendor, profile, created):
            profile_ids[vendor, created.date().replace(day=1)].append(profile)

    estimates = records(run(approx_candidate_reach, source).result)
    assert sorted(
        (row["vendor_id"], row["month_start"]) for row in estimates
    ) == sorted(profile_ids)
    for row in estimates:
        vendor, month = row["vendor_id"], row["month_start"]
        ids_to_date = [
            ids
            for key, ids in profile_ids.items()
            if key[0] == vendor and key[1] <= month
        ]
        assert row["applications"] == len(profile_ids[vendor, month])
        assert row["approx_candidates"] == approx_estimate(
            len(set(profile_ids[vendor, month]))
        )
        assert row["approx_candidates_to_date"] == approx_estimate(
            len(set().union(*ids_to_date))
        )


def test_screening_wait(run, source):
    screening_times = defaultdict(list)
    for row in stored(source, SCREENINGS):
        if time := row["scheduled_at"] or row["legacy_date"]:
            screening_times[row["application_id"]].append(time)
    waits_by_vendor = defaultdict(list)
    for row in stored(source, APPLICATIONS):
        if (
            row["vendor_id"] is not None
            and row["created_at"]
            and row["id"] in screening_times
        ):
            wait = (min(screening_times[row["id"]]) - row["created_at"]) // timedelta(
                seconds=1
            )
            if wait >= 0:
                waits_by_vendor[row["vendor_id"]].append(wait)

    estimates = records(run(approx_screening_wait, source).result)
    assert sorted(row["vendor_id"] for row in estimates) == sorted(waits_by_vendor)
    for row in estimates:
        waits = sorted(waits_by_vendor[row["vendor_id"]])
        assert row["applications"] == len(waits)
        assert row["p50_seconds"] <= row["p90_seconds"] <= row["p99_seconds"]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            tolerance = 0.01 * len(waits) + 1
            min_rank = bisect_left(waits, value) + 1
            max_rank = bisect_right(waits, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(waits)
                <= max_rank + tolerance
            )
