"""Generate a small random database with far more data quality issues than a real one.

All values are synthetic, including the names, phones, addresses and deliberately malformed
payloads. Low-cardinality pools make ties, duplicates, nulls and dangling foreign keys common.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from random import Random

import pyarrow as pa

from hireloom.model.rules import MILESTONES
from tests.support import arrow_schema, at

TEXTS = [
    None,
    None,
    "",
    "  ",
    "plain",
    " padded ",
    'a,"b"\t\\',
    "two\r\nlines\n",
    "\\N",
    "é😀|",
]
TIMES = [
    None,
    *map(at, ["2025-10-31T23:59:59.999999", "2025-11-01T00:00", "2026-03-08T05:30"]),
]
SLOT_TIMES = [
    at(day) + timedelta(minutes=minutes, seconds=seconds)
    for day in ("2026-03-16T09:00", "2026-03-17T09:00", "2025-12-31T23:00")
    for minutes in (0, 20, 30, 45, 60, 90)
    for seconds in (0, 59.5)
]
STATUSES = [
    *(
        None,
        "",
        "  ",
        "Candidate Created",
        "Candidate Created",
        "candidate created",
        "Selected",
    ),
    *(
        " selected ",
        "Selected\t",
        "Withdrawn",
        "WITHDRAWN ",
        "Client Rejected",
        "Completed",
    ),
    *(
        "pending",
        "On Hold",
        "on-hold",
        "On Hold 1",
        "???",
        "保留",
        "Maß",
        "ÉTÉ",
        "été",
        "x" * 120,
    ),
]
PHONES = [
    None,
    "",
    "n/a",
    "0555",
    "555.0",
    "555",
    "(5) 55",
    "55.50",
    "555.0\n",
    "777.00",
    "777",
]
CODES = [
    None,
    "",
    "CD000000",
    "CD000000",
    "CD100000",
    "cd100000",
    "CD100000 ",
    "CD2",
    "CD3",
    "CD4",
]
NAMES = [
    None,
    "",
    " ",
    "Sam Lee",
    "SAM LEE",
    " Sam Lee",
    "Sam  Lee",
    "Åsa",
    "åsa",
    "Lscreener1",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"status":"cut',
    '{"status":"x"} tail',
    "{}{}",
]
SENT_TIMES = [
    *(
        "2026-03-16T09:00:00Z",
        "2026-03-16T23:59:59Z",
        "2026-03-17T00:00:00Z",
        "2026-03-16 09:00",
    ),
    *(
        "2026-02-30T09:00:00Z",
        "2026-03-16T24:00:00Z",
        "2026-03-16T09:00:60Z",
        "",
        "tbd",
    ),
]
AMOUNTS = ["12", " 9.25 ", "1.234", "1234567", "-1", "5.", "", "١٢", "7\n", 8.5]
DATES = ["2026-02-28", " 2024-02-29", "2026-02-29", "2026-2-1", ""]
FLAGS = ["true", " TRUE ", "False", "no", "", "t", "true\t", True, False]
MASTER_COUNTS = {
    "vendor": 4,
    "screener": 8,
    "user": 12,
    "location": 10,
    "client": 2,
    "department": 4,
    "document": 3,
    "skill": 14,
}
PROFILE_COUNT = 60
APPLICATION_COUNT = 120
SCREENING_COUNT = 130
OPENING_COUNT = 10
ROOM_COUNT = 12


class MessyDatabase:
    """Seeded row generator for each table. A row's upstream ID is its ID prefixed with "L"."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for all tables, keyed by table name."""
        return {
            **self._keyed("profiles_database", "p", PROFILE_COUNT, self._profile),
            **self._keyed("applications_id", "a", APPLICATION_COUNT, self._applied),
            **self._keyed("screenings", "s", SCREENING_COUNT, self._screening),
            **self._keyed("openings", "o", OPENING_COUNT, self._opening),
            **self._keyed("rooms", "r", ROOM_COUNT, self._room),
            "assessment_sessions": [self._session(index) for index in range(30)],
            "screener_assignments": self._assignments(),
            "candidate_skill_map": self._ratings(),
            "master_records": self._masters(),
            "status_config": self._dictionary(),
            "booking_requests": self._delivered(
                [self._request(index) for index in range(300)]
            ),
            "sync_changes": self._delivered(
                [self._change(index) for index in range(600)]
            ),
            "ranking_jobs": [self._ranking_job(index) for index in range(20)],
            "screening_transcripts": [
                self._captions(index) for index in range(0, 140, 3)
            ],
            "onboarding_events": [
                self._onboarding_event(index) for index in range(150)
            ],
        }

    def _onboarding_event(self, index: int) -> dict:
        return self._row(
            "onboarding_events",
            id=f"e{index}",
            selected_id=self._id("a", 12),
            event_type=self._one(*MILESTONES, None, "", "BGV", "bgv "),
            event_date=self._one(None, *(date(2026, 4, day) for day in (1, 2, 3))),
            status=self._one(
                None, "Completed", " completed ", "Completed\t", "Pending"
            ),
        )

    def _one(self, *choices):
        return self.random.choice(choices)

    def _id(self, prefix: str, count: int):
        """Return one of the first ``count`` IDs, or occasionally null or a nonexistent ID."""
        if self.random.random() < 0.12:
            return self._one(None, f"{prefix}-lost")
        return f"{prefix}{self.random.randrange(count)}"

    def _master(self, kind: str, prefix: str = ""):
        if self.random.random() < 0.03:
            return f"{prefix}client0"
        return self._id(prefix + kind, MASTER_COUNTS[kind])

    def _list(self, make_item, max_length: int = 4):
        if self.random.random() < 0.15:
            return None
        length = self.random.randint(0, max_length)
        return [
            make_item() if self.random.random() > 0.08 else None for _ in range(length)
        ]

    def _filler(self, data_type: pa.DataType):
        if pa.types.is_string(data_type):
            return self._one(*TEXTS)
        if pa.types.is_timestamp(data_type):
            return self._one(*TIMES)
        if pa.types.is_boolean(data_type):
            return self._one(None, True, False)
        if pa.types.is_integer(data_type) or pa.types.is_floating(data_type):
            return self._one(None, -1, 0, 1, 2, 3, 4, 5, 6, 11)
        if pa.types.is_decimal(data_type):
            return self._one(None, Decimal("0.00"), Decimal("2.50"), Decimal("-99.99"))
        return None

    def _row(self, table: str, **values) -> dict:
        return {
            field.name: self._filler(field.type) for field in arrow_schema(table)
        } | values

    def _keyed(
        self, table: str, prefix: str, count: int, make_row
    ) -> dict[str, list[dict]]:
        keys = [
            {"id": f"{prefix}{n}", "airtable_id": f"L{prefix}{n}"} for n in range(count)
        ]
        return {
            table: [self._row(table, **(key | make_row(key["id"]))) for key in keys]
        }

    def _delivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 10)

    def _profile(self, _: str) -> dict:
        def make_skill() -> dict:
            return {
                "skill_id": self._id("skill", 4),
                "assessment_stage": self._one(None, "screening", "pre_screening"),
                "overall_rating": self._one(None, 1, 3, 9),
                "created_at": self._one(*TIMES),
            }

        costs = ["0.0050", "-0.0050", "12.3449", "9999999999.9949", "9999999999.9950"]
        random_key = self.random.randrange(200)
        return {
            "candidate_id": self._one(self._one(*CODES), f"CD9{random_key}"),
            "candidate_contact": self._one(self._one(*PHONES), f"9-{random_key}", None),
            "candidate_email": self._one(
                None, " ", "A@x ", "a@x", *[f"{random_key}@x"] * 9
            ),
            "location_id": self._master("location"),
            "vendors_id": self._master("vendor"),
            "vendor_id": self._master("vendor"),
            "candidate_cost": self._one(None, *map(Decimal, costs)),
            "candidate_skills": self._list(make_skill),
        }

    def _entered_screener(self):
        return self._one(self._one(*NAMES), self._master("screener", "L"), "lSCREENER2")

    def _applied(self, _: str) -> dict:
        return {
            "profiles_database_id": self._id("p", self._one(2, 30)),
            "openings_id": self._id("o", self._one(2, OPENING_COUNT)),
            "vendor_id": self._master("vendor"),
            "status": self._one(*STATUSES),
            "status_config_id": self._id("entry", 6),
            "form_filled_by_id": self._one(None, self._master("screener")),
            "form_filled_by": self._entered_screener(),
        }

    def _screening(self, _: str) -> dict:
        json_docs = [
            '{"a": null, "b": [1.50]}',
            "[]",
            "null",
            '"text"',
            " 1e400 ",
            '{"k":1,"k":2}',
        ]
        return {
            "application_id": self._id("a", self._one(4, APPLICATION_COUNT)),
            "candidate_id": self._id("p", self._one(3, 40)),
            "vendor_id": self._master("vendor"),
            "room_id": self._id("r", self._one(2, ROOM_COUNT)),
            "screener_id": self._one(None, self._master("screener")),
            "screener_assigned": self._entered_screener(),
            "scheduled_at": self._one(None, *self.random.sample(SLOT_TIMES, 4)),
            "legacy_date": self._one(None, self._one(*SLOT_TIMES)),
            "slot_key": self._one(None, "", self._id("k", 40), self._id("k", 40)),
            "event_id": self._id("e", 150),
            "status": self._one(*STATUSES),
            "status_config_id": self._id("entry", 6),
            "question_wise_assessment": self._one(None, *json_docs),
        }

    def _opening(self, _: str) -> dict:
        skills = self.random.sample(
            [None, "skill-lost", *(f"skill{n}" for n in range(8))], 5
        )
        required_skills = iter(skills)
        question_keys = iter(self.random.sample(list(product(skills, range(6))), 14))

        def make_question() -> dict:
            skill_id, question_id = next(question_keys)
            level = self._one("easy", "moderate", "difficult", "Easy", None)
            return {
                "question_id": question_id,
                "skill_id": skill_id,
                "difficulty_level": level,
            }

        return {
            "opening_id": self._one(None, *range(5, 25)),
            "job_description": self._one(
                None, "", "Needs Sam Lee, or Åsa.", "Plain padded lines."
            ),
            "client_id": self._master("client"),
            "client_department_id": self._master("department"),
            "status": self._one(*STATUSES),
            "status_config_id": self._id("entry", 6),
            "sync_status": self._one(None, "", "SYNCED", "synced", "PENDING"),
            "job_group": self._list(lambda: self._one(*TEXTS)),
            "location_links": self._list(lambda: self._master("location", "L")),
            "vendor_links": self._list(lambda: self._master("vendor", "L"), 2),
            "required_skills": self._list(
                lambda: {
                    "skill_id": next(required_skills),
                    "level_id": self._one(None, 1, 4),
                },
                5,
            ),
            "questions": self._list(make_question, 14),
        }

    def _room(self, room_id: str) -> dict:
        def make_override() -> dict:
            return {
                "airtable_id": f"Lx{room_id}-{next(override_indices)}",
                "date_time": self._one(None, *SLOT_TIMES[:6]),
                "status": self._one(
                    "cancelled", "cancelled", "reopened", "Cancelled", None
                ),
                "updated_at": self._one(*TIMES),
            }

        override_indices = iter(range(10))
        days = ["Mon", "Mon", "Tue", "Wed", "Sun", "mon", None]
        return {
            "airtable_id": self._one(None, *[f"L{room_id}"] * 7),
            "daily_start_time": self._one(
                None, 0, 32_400, 32_400, 32_400, 32_415, 82_800
            ),
            "daily_end_time": self._one(
                None, 30_000, 37_800, 40_000, 40_000, 86_400, 86_400
            ),
            "days_of_week": self._one(None, days, days, self.random.sample(days, 3)),
            "slot_duration_minutes": self._one(
                None, 0, -30, 2**31 - 1, *[20, 30, 45] * 4
            ),
            "is_active": self._one(None, False, *[True] * 6),
            "vendor_links": self._list(lambda: self._master("vendor", "L"), 2),
            "slot_overrides": self._list(make_override, 8),
        }

    def _session(self, index: int) -> dict:
        answer_ids = iter(self.random.sample(range(index * 100, index * 100 + 100), 12))

        def make_answer() -> dict:
            return {
                "id": next(answer_ids),
                "question_id": self.random.randrange(7),
                "is_correct": self._one(None, False, True, True),
                "time_spent_seconds": self._one(None, 0, 30, 2**31 - 1),
                "created_at": self._one(*TIMES),
            }

        return self._row(
            "assessment_sessions",
            id=f"t{index}",
            opening_id=self.random.randrange(5, 25),
            candidate_id=f"outside{index}",
            status=self._one(None, "completed", "paused", "Completed", ""),
            answers=self._list(make_answer, 12),
        )

    def _ranking_job(self, index: int) -> dict:
        return {
            "id": index,
            "openings_id": self._id("o", OPENING_COUNT),
            "jd": self._one("", "SAM LEE/åsa", "Sam Leeds", "Knows «Åsa»."),
            "to_rank": self._list(lambda: self._id("p", PROFILE_COUNT), 12),
        }

    def _captions(self, index: int) -> dict:
        cue = "00:00:01.000 --> 00:00:02.000\r\n<v Åsa>Tell me about Sam Lee.\r\n\r\n"
        text = self._one(
            None, " ", "WEBVTT\n\n", f"WEBVTT\n\n{cue}", f"WEBVTT\n\n{cue * 3}"
        )
        return {"screening_id": f"s{index}", "transcript": text}

    def _assignments(self) -> list[dict]:
        keys = product(
            ["screener0", "screener1", "screener-lost"],
            ["a-lost", *(f"a{n}" for n in range(APPLICATION_COUNT))],
            ["screener", "Screener"],
        )
        return [
            self._row(
                "screener_assignments",
                screener_id=screener_id,
                application_id=application_id,
                role=role,
            )
            for screener_id, application_id, role in self.random.sample(list(keys), 160)
        ]

    def _ratings(self) -> list[dict]:
        keys = product(
            ["Lp-lost", *(f"Lp{n}" for n in range(PROFILE_COUNT))],
            ["skill-lost", *(f"skill{n}" for n in range(10))],
        )
        return [
            self._row(
                "candidate_skill_map",
                id=index - 10,
                candidate_id=candidate_id,
                skill_id=skill_id,
                application_id=self._one(None, self._id("La", APPLICATION_COUNT)),
            )
            for index, (candidate_id, skill_id) in enumerate(
                self.random.sample(list(keys), 300)
            )
        ]

    def _masters(self) -> list[dict]:
        parent_kinds = {"user": "screener", "department": "client", "skill": "skill"}
        return [
            self._row(
                "master_records",
                id=f"{kind}{index}",
                kind=kind,
                airtable_id=(
                    None if kind == "skill" or index == 3 else f"L{kind}{index}"
                ),
                name=self._one(*NAMES),
                status=self._one(
                    None, "Active", " active ", "Active\t", "Inactive", "INACTIVE "
                ),
                parent_id=(
                    self._one(None, *[self._master(parent_kinds[kind])] * 2)
                    if kind in parent_kinds
                    else None
                ),
                additional_poc_mail_ids=self._one(
                    None, "", " ;, ", "a@x; B@x ,,a@x", "\tc@x"
                ),
                document_ids=self._list(lambda: self._master("document")),
            )
            for kind, count in MASTER_COUNTS.items()
            for index in range(count)
        ]

    def _dictionary(self) -> list[dict]:
        entries = [
            ("application", "PICKED", " selected "),
            ("application", "SELECTED", "Selected"),
            ("application", "ON_HOLD", "Paused"),
            ("screening", "STATUS", " "),
            ("screening", "ON_HOLD_1", "Completed"),
            ("onboarding", "PENDING", "Pending"),
        ]
        return [
            self._row(
                "status_config",
                id=f"entry{index}",
                domain=domain,
                code=code,
                label=label,
            )
            for index, (domain, code, label) in enumerate(entries)
        ]

    def _request(self, index: int) -> dict:
        return {
            "request_id": 2**40 + 3 * index,
            "candidate_id": self._id("p", 3),
            "application_id": self._id("a", 4),
            "vendor_id": self._master("vendor"),
            "room_id": self._id("r", 6),
            "scheduled_at": self._one(None, *SLOT_TIMES),
            "slot_key": self._one(" ", "k1 ", *[self._id("k", 110)] * 18),
            "requested_at": at("2026-03-01") + timedelta(minutes=index),
        }

    def _change(self, index: int) -> dict:
        status = self._one(*STATUSES, 7)
        links = {
            "opening_link": self._id("Lo", 3),
            "vendor_link": self._master("vendor", "L"),
            "room_link": self._id("Lr", ROOM_COUNT),
        }
        profile = {
            "candidate_id": self._one(*CODES),
            "candidate_name": self._one(*TEXTS),
            "candidate_contact": self._one(*PHONES, 555),
            "notice_period": self._one(*TEXTS),
            "ctc_lpa": self._one(*AMOUNTS),
            "last_working_day": self._one(*DATES),
            "is_resigned": self._one(*FLAGS),
            "is_draft": self._one(None, *FLAGS),
            "opening_links": self._one("Lo1", self._list(lambda: self._id("Lo", 2))),
        }
        table, airtable_id, fields = self._one(
            ("profiles_database", f"Lp{self.random.randrange(80)}", profile),
            (
                "applications_id",
                f"La{self._one(0, 1, self.random.randrange(140))}",
                {"status": status, "profile_link": self._id("Lp", 9), **links},
            ),
            (
                "screenings",
                f"Ls{self._one(0, self.random.randrange(150))}",
                {"status": status, "scheduled_at": self._one(*SENT_TIMES), **links},
            ),
            (
                "openings",
                f"Lo{self.random.randrange(13)}",
                {"status": status, "is_exclusive": self._one(*FLAGS)},
            ),
            (
                "screening_slot_overrides",
                f"Lxr{self.random.randrange(4)}-{self.random.randrange(8)}",
                {
                    "status": self._one(
                        "cancelled", "reopened", "reopened", " cancelled"
                    ),
                    "date_time": self._one(*SENT_TIMES[:5]),
                    **links,
                },
            ),
            (
                "submissions",
                f"Lf{self.random.randrange(50)}",
                {
                    "candidate_contact": self._one(*PHONES, "1-2", "12.0", "34", "56"),
                    **links,
                },
            ),
            ("Scratch", "Lp1", {"status": status}),
        )
        payload = json.dumps(
            {k: v for k, v in fields.items() if self.random.random() > 0.1}
        )
        modified_at = self._one(*TIMES[1:]) + timedelta(days=self._one(0, 0, 1, 2, 3))
        return {
            "change_id": index,
            "source_table": table,
            "airtable_id": airtable_id,
            "modified_at": modified_at,
            "received_at": modified_at
            + timedelta(seconds=self._one(-0.5, 3.9, 86_400, 86_400.001)),
            "payload": (
                self._one(*MALFORMED_PAYLOADS)
                if self.random.random() < 0.1
                else payload
            ),
        }
