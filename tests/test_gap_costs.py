"""Test that counting backfill gaps does not collect any table to the driver."""

from hireloom.jobs.migration.backfills import backfill_gaps
from tests.test_query_plans import get_executed_plan


def test_parent_ids_are_not_broadcast(spark, sample):
    assert "BroadcastExchange" not in get_executed_plan(backfill_gaps(spark, sample))
