"""Test that deletes apply foreign key actions and leave no orphaned rows."""

from hireloom.jobs.duplicates.applications import (
    merge_duplicate_applications,
    prune_duplicate_applications,
)
from hireloom.jobs.duplicates.masters import dedupe_master_names
from hireloom.jobs.migration.keys import build_link_junctions
from hireloom.jobs.migration.reshaping import unpivot_interview_rounds
from hireloom.jobs.sync.upserts import sync_slot_overrides
from hireloom.jobs.validation.deletes import (
    DELETE_BLOCKERS,
    cascade_delete_retired,
    guarded_bulk_delete,
)
from hireloom.jobs.validation.rules import orphan_references
from hireloom.model.constraints import OnDelete, ReferenceTarget, ForeignKey
from hireloom.model.tables import (
    ANSWERS,
    APPLICATION_KEY,
    APPLICATIONS,
    ASSIGNMENTS,
    BOOKING_REQUESTS,
    CHANGES,
    CORE_SCHEMAS,
    INTERVIEW_ROUNDS,
    KEYED_RESULTS,
    MASTERS,
    OPENING_LOCATIONS,
    OPENINGS,
    ORPHANS,
    RATINGS,
    REQUIREMENTS,
    ROOM_VENDORS,
    ROOMS,
    SCREENINGS,
    SESSIONS,
    SLOT_OVERRIDES,
    primary_key,
)
from hireloom.operators.constraints import find_new_orphans
from hireloom.operators.deletes import plan_delete
from hireloom.operators.frames import union_all
from hireloom.plans.duplicate_cleanup import dedupe_and_constrain
from hireloom.plans.normalized_delete import normalized_cascade_delete
from hireloom.sources.database import Database
from hireloom.sources.release import run_step
from tests.support import (
    assert_rows,
    at,
    collect_by_key,
    make_keyed_row,
    records,
    stored,
    sorted_values,
)


def test_cascades_are_transitive_and_deleted_rows_are_not_blockers(spark):
    tables = {
        "skills": spark.createDataFrame([("gone",), ("kept",)], ["id"]),
        "questions": spark.createDataFrame(
            [("q1", "gone"), ("q2", "kept")], ["id", "skill"]
        ),
        "answers": spark.createDataFrame(
            [("both", "q1", "gone", "gone"), ("one", "q1", "kept", "kept")]
            + [("blocks", "q2", "kept", "gone")],
            ["id", "question", "skill", "graded_in"],
        ),
    }
    foreign_keys = [
        ForeignKey(
            "answers", "question", ReferenceTarget("questions"), OnDelete.CASCADE
        ),
        ForeignKey("answers", "skill", ReferenceTarget("skills"), OnDelete.CASCADE),
        ForeignKey(
            "answers", "graded_in", ReferenceTarget("skills"), OnDelete.RESTRICT
        ),
        ForeignKey("questions", "skill", ReferenceTarget("skills"), OnDelete.CASCADE),
    ]
    plan = plan_delete(
        tables, {"skills": tables["skills"].filter("id = 'gone'")}, foreign_keys
    )
    assert sorted_values(plan.removed["answers"], "id") == ["both", "one"]
    assert sorted_values(union_all(plan.blockers), "row_key") == ["blocks"]


def test_find_new_orphans_ignores_existing_orphans(spark):
    def make_tables(parent_ids, referenced_ids):
        return {
            "parents": spark.createDataFrame([(key,) for key in parent_ids], ["id"]),
            "children": spark.createDataFrame(
                [(key, key) for key in referenced_ids], ["id", "parent_id"]
            ),
        }

    before = make_tables(
        ["kept", "deleted"], referenced_ids=["kept", "deleted", "always lost"]
    )
    after = make_tables(
        ["kept"], referenced_ids=["kept", "deleted", "always lost", "invented"]
    )
    orphans_df = find_new_orphans(
        before, after, [ForeignKey("children", "parent_id", ReferenceTarget("parents"))]
    )
    assert sorted_values(orphans_df, "missing_key") == ["deleted", "invented"]


def test_table_diffs_match_reported_effects(run, database):
    delete_run = run(cascade_delete_retired, database)
    effects = set()
    for table in CORE_SCHEMAS.keys() - {BOOKING_REQUESTS, CHANGES}:
        before, after = (
            {
                "|".join(str(row[column]) for column in primary_key(table)): row
                for row in rows
            }
            for rows in (stored(database, table), records(delete_run.after[table]))
        )
        assert after.keys() <= before.keys()
        effects |= {
            (table, key, "*", "deleted", 1) for key in before.keys() - after.keys()
        }
        for key, row in after.items():
            for column, old in before[key].items():
                if row[column] is None and old is not None:
                    effects.add((table, key, column, "set_null", 1))
                elif row[column] != old:
                    effects.add(
                        (
                            table,
                            key,
                            column,
                            "entries_removed",
                            len(old) - len(row[column]),
                        )
                    )
    assert effects == {tuple(row.values()) for row in records(delete_run.result)}


def test_deleting_room_nulls_foreign_key_in_slot_overrides(run, build):
    room = make_keyed_row(
        "r", is_active=False, slot_overrides=[{"airtable_id": "override"}]
    )
    sync_run = run(sync_slot_overrides, build(rooms=[room]))
    overrides = run(cascade_delete_retired, sync_run.target).after[SLOT_OVERRIDES]
    assert collect_by_key(overrides, "airtable_id", "room_id") == {"override": None}


def test_single_blocker_rejects_entire_bulk_delete(spark, run, build):
    source = build(
        applications_id=[
            make_keyed_row(name, status="Withdrawn") for name in ("screened", "idle")
        ],
        screenings=[make_keyed_row("s", application_id="screened")],
        screener_assignments=[
            {"screener_id": "who", "application_id": name, "role": "screener"}
            for name in ("screened", "idle")
        ],
    )
    target = run(guarded_bulk_delete, source).target

    rejected = Database(spark, f"{target}/withdrawn_applications")
    assert collect_by_key(rejected[DELETE_BLOCKERS], "row_key", "parent_key") == {
        "s": "screened"
    }
    assert rejected[APPLICATIONS].count() == rejected[ASSIGNMENTS].count() == 2
    accepted = Database(spark, f"{target}/unscreened_withdrawn_applications")
    assert sorted_values(accepted[APPLICATIONS], "id") == ["screened"]
    assert sorted_values(accepted[ASSIGNMENTS], "application_id") == ["screened"]


def find_orphan_keys(tables, child, column, parent):
    """Return the child table's non-null foreign key values that match no parent id."""
    keys_df = tables[child].selectExpr(f"{column} AS id").dropna()
    return sorted_values(keys_df.join(tables[parent], "id", "left_anti"), "id")


def test_normalized_delete_creates_no_orphans_and_is_idempotent(run, messy):
    delete_run = run(normalized_cascade_delete, messy)
    assert delete_run.after[ORPHANS].isEmpty()
    for child, column, parent in (
        (ROOM_VENDORS, "room_id", ROOMS),
        (KEYED_RESULTS, "session_id", SESSIONS),
        (KEYED_RESULTS, "skill_map_id", REQUIREMENTS),
        (ANSWERS, "session_id", SESSIONS),
    ):
        assert find_orphan_keys(delete_run.after, child, column, parent) == []
    for fk in ((RATINGS, "skill_id", MASTERS), (SCREENINGS, "room_id", ROOMS)):
        assert find_orphan_keys(delete_run.after, *fk) == find_orphan_keys(
            delete_run.before, *fk
        )
    assert (
        run(normalized_cascade_delete, delete_run.target)
        .result.filter("deleted")
        .isEmpty()
    )


def test_orphan_check_covers_junction_tables(spark, run, build, tmp_path):
    source = build(
        rooms=[make_keyed_row("r", vendor_links=["Lv"])],
        master_records=[make_keyed_row("v", kind="vendor")],
    )
    linked = run(build_link_junctions, source).target
    run_step(
        spark,
        linked,
        tmp_path,
        lambda tables, out: out.write(ROOMS, tables[ROOMS].limit(0)),
    )
    assert_rows(
        orphan_references(spark, str(tmp_path)), (ROOM_VENDORS, "r|v", "room_id", "r")
    )


def test_interview_rounds_are_reassigned_on_merge_and_deleted_on_prune(run, build):
    key = dict.fromkeys(APPLICATION_KEY, "same")
    early = at("2026-01-01")
    late = at("2026-02-01")
    applications = [
        make_keyed_row(
            "a1", **key, client_l1_screening_at=early, client_l2_screening_at=early
        ),
        make_keyed_row("a2", **key, client_l1_screening_at=late),
    ]
    source = run(unpivot_interview_rounds, build(applications_id=applications)).target
    merged = run(merge_duplicate_applications, source).after
    assert (
        find_orphan_keys(merged, INTERVIEW_ROUNDS, "application_id", APPLICATIONS) == []
    )
    assert_rows(
        merged[INTERVIEW_ROUNDS], ("a2", "l1", late, None), ("a2", "l2", early, None)
    )
    for job in (prune_duplicate_applications, dedupe_and_constrain):
        assert_rows(run(job, source).after[INTERVIEW_ROUNDS], ("a2", "l1", late, None))


def test_location_merge_updates_openings_and_junction_table(run, build):
    def make_location(name, **overrides):
        return make_keyed_row(name, kind="location", name=name) | overrides

    source = build(
        master_records=[make_location(name) for name in ("GOA", "PUNE", "Pune")]
        + [make_location("Goa", airtable_id=None)],
        openings=[
            make_keyed_row(
                "o", location_links=["LGOA", "LPUNE", "LPune", "LPUNE", "Llost"]
            )
        ],
    )
    merge_run = run(dedupe_master_names, run(build_link_junctions, source).target)
    moved_counts = collect_by_key(merge_run.result, "id", "moved_openings")
    assert moved_counts == {"GOA": 1, "Goa": 0, "PUNE": 1, "Pune": 0}
    assert sorted_values(merge_run.after[OPENINGS], "location_links") == [
        ["LPune"] * 3 + ["Llost"]
    ]
    assert_rows(merge_run.after[OPENING_LOCATIONS], ("o", "Goa"), ("o", "Pune"))
