"""Test screener audits against hand-computed values and a naive search on synthetic transcripts."""

import json
import math
from collections import Counter
from string import ascii_lowercase, digits

import pytest

from hireloom.jobs.skills.audits import AUDIT_COLUMN, generate_screener_audits
from hireloom.model.tables import APPLICATIONS, CAPTIONS, MASTERS, OPENINGS, SCREENINGS
from tests.support import assert_rows, collect_by_key, make_keyed_row, records, stored


def occurrences(name, text):
    text = f" {(text or '').lower()} "
    pos = 0
    count = 0
    while (pos := text.find(name, pos + 1)) > 0:
        adjacent_chars = {text[pos - 1], text[pos + len(name)]}
        count += adjacent_chars.isdisjoint(f"{ascii_lowercase}{digits}_")
    return count


def test_scores_reflect_covered_and_probed_skills(run, build):
    names = {
        "sql": " SQL ",
        "pg": "Postgres SQL",
        "cpp": "C++",
        "go": "go go",
        "blank": " ",
    }
    required = [
        {"skill_id": skill_id} for skill_id in ("cpp", "go", "blank", "unknown", None)
    ]
    long_transcript = (
        "C++,c++\nC++. go go go go " + "and so on " * 5000 + "postgres sql"
    )
    source = build(
        master_records=[
            {"id": key, "kind": "skill", "name": name} for key, name in names.items()
        ],
        openings=[
            make_keyed_row(
                "o", job_description="Junior: (SQL)", required_skills=required
            )
        ]
        + [make_keyed_row(name, job_title="sql") for name in ("second", "third")],
        applications_id=[
            make_keyed_row("a", openings_id="o", transcript="Only éC++."),
            make_keyed_row("bare"),
        ],
        screenings=[
            make_keyed_row("thorough", application_id="a", transcript=long_transcript),
            make_keyed_row("recorded", application_id="a", transcript="C++"),
            make_keyed_row("inherited", application_id="a", transcript=" "),
            make_keyed_row("silent", application_id="bare"),
            make_keyed_row(
                "chatty",
                application_id="a",
                transcript="MySQL, sql_2, C++17 or go  go.",
            ),
            make_keyed_row("aimless", transcript="\t"),
        ],
        screening_transcripts=[
            {"screening_id": "recorded", "transcript": "WEBVTT\n\nSQL or sql?"},
            {"screening_id": "silent", "transcript": ""},
        ],
    )
    # SQL has an IDF weight of 1 because every opening expects it. Only one of the three openings
    # expects the other skills.
    rare_weight = 1 + math.log(3)
    audit_run = run(generate_screener_audits, source)
    assert_rows(
        audit_run.result.drop("audit_report"),
        ("thorough", 3, 3, 2, 5.0, 1 + 8 / 3, 100.0),
        ("recorded", 3, 1, 0, 1 + 4 / 3, 1.0, 100 / (1 + 2 * rare_weight)),
        (
            "inherited",
            3,
            1,
            0,
            1 + 4 / 3,
            1.0,
            100 * rare_weight / (1 + 2 * rare_weight),
        ),
        ("chatty", 3, 0, 0, 1.0, 1.0, 0.0),
        ("aimless", 0, 0, 0, None, None, None),
    )
    audits_by_screening = collect_by_key(
        audit_run.after[SCREENINGS], "id", AUDIT_COLUMN
    )
    assert audits_by_screening["silent"] is None
    report = json.loads(audits_by_screening["recorded"])["audit_report"]
    assert report == "Covered 1 of 3 skills. Probed: none. Missed: go go, C++."


def test_audits_match_naive_search(run, database):
    skills = [row for row in stored(database, MASTERS) if row["kind"] == "skill"]
    names = {
        row["id"]: name
        for row in skills
        if (name := (row["name"] or "").strip(" ").lower())
    }
    skills_by_opening = {
        row["id"]: {
            entry["skill_id"] for entry in row["required_skills"] or [] if entry
        }
        & {*names}
        | {
            skill
            for skill, name in names.items()
            if occurrences(name, row["job_title"])
            or occurrences(name, row["job_description"])
        }
        for row in stored(database, OPENINGS)
    }
    doc_freq = Counter(
        skill for expected in skills_by_opening.values() for skill in expected
    )
    idf = {
        skill: 1 + math.log(len(skills_by_opening) / count)
        for skill, count in doc_freq.items()
    }
    captions = {
        row["screening_id"]: row["transcript"] for row in stored(database, CAPTIONS)
    }
    applications = {row["id"]: row for row in stored(database, APPLICATIONS)}

    result = records(run(generate_screener_audits, database).result)
    audits = {row["screening_id"]: row for row in result}
    for row in stored(database, SCREENINGS):
        application = applications.get(row["application_id"], {})
        texts = (
            captions.get(row["id"]),
            row["transcript"],
            application.get("transcript"),
        )
        if text := next((text for text in texts if text and text.strip(" ")), None):
            audit, expected = audits.pop(row["id"]), skills_by_opening.get(
                application.get("openings_id"), ()
            )
            mentions = {
                skill: n for skill in expected if (n := occurrences(names[skill], text))
            }
            counts = (
                len(expected),
                len(mentions),
                sum(n >= 3 for n in mentions.values()),
            )
            assert (audit["expected"], audit["covered"], audit["probed"]) == counts
            if expected:
                coverage = sum(map(idf.get, mentions)) / sum(map(idf.get, expected))
                assert audit["coverage_pct"] == pytest.approx(100 * coverage)
                assert all(
                    names[s] in audit["audit_report"].lower()
                    for s in expected - {*mentions}
                )
    assert not audits
