"""Check that no unification task holds an entire table or all ratings with a null application ID."""

from hireloom.jobs.skills.unification import _union_assessments
from hireloom.sources.database import Database
from tests.support import make_keyed_row, settings, measure_shuffle_bytes
from tests.test_query_plans import LARGE_TABLE_SETTINGS, get_executed_plan


def test_ratings_with_null_application_id_bypass_application_join(spark, build):
    def get_shuffle_bytes(application_id):
        rating = {
            "candidate_id": "Lp",
            "application_id": application_id,
            "skill_id": "s",
        }
        source = build(
            profiles_database=[make_keyed_row("p")],
            applications_id=[make_keyed_row("a")],
            candidate_skill_map=[
                {"id": rating_id, **rating} for rating_id in range(1000)
            ],
        )
        with settings(spark, LARGE_TABLE_SETTINGS):
            assessments_df = _union_assessments(Database(spark, source))
            assert assessments_df.filter("profile_id = 'p'").count() == 1000
            return measure_shuffle_bytes(assessments_df)

    assert get_shuffle_bytes(None) < 0.6 * get_shuffle_bytes("La")


def test_neither_profiles_nor_applications_are_broadcast(spark, sample):
    assert "BroadcastExchange" not in get_executed_plan(
        _union_assessments(Database(spark, sample))
    )
