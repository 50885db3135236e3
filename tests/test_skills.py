"""Tests for skill alias resolution, assessment unification and candidate ranking."""

import math
import re
from collections import Counter, defaultdict

import pytest

from hireloom.jobs.skills import aliases, matching, unification
from hireloom.model.tables import (
    MASTERS,
    OPENINGS,
    PROFILES,
    RANKING_JOBS,
    RATINGS,
    UNIFIED_ASSESSMENTS,
)
from tests.support import (
    at,
    collect_by_key,
    make_keyed_row,
    records,
    lower_size_limits,
    stored,
)


def skill(skill_id, parent_id=None, name=None):
    return {"id": skill_id, "kind": "skill", "parent_id": parent_id, "name": name}


def make_rating(rating_id, profile_id, skill_id, **ratings):
    return {
        "id": rating_id,
        "candidate_id": f"L{profile_id}",
        "skill_id": skill_id,
        **ratings,
    }


def make_requirements(*skill_ids):
    return [
        {"skill_id": skill_id, "level_id": level}
        for level, skill_id in enumerate(skill_ids, start=1)
    ]


def question(question_id, skill_id):
    return {
        "question_id": question_id,
        "skill_id": skill_id,
        "difficulty_level": "easy",
    }


def test_opening_skills_are_remapped_to_roots_and_deduplicated(run, build):
    source = build(
        master_records=[skill("root"), skill("alias", "root"), skill("loop", "loop")]
        + [skill("cut", "lost")],
        openings=[
            make_keyed_row(
                "aliased",
                required_skills=make_requirements("alias", "loop", "root"),
                questions=[
                    question(1, "root"),
                    question(1, "alias"),
                    None,
                    question(2, "alias"),
                ],
            ),
            make_keyed_row("bare"),
        ],
    )
    after = run(aliases.merge_skill_alias_ratings, source).after
    assert collect_by_key(after[OPENINGS], "id", "required_skills", "questions") == {
        "aliased": (
            make_requirements("root", "loop"),
            [question(1, "root"), None, question(2, "root")],
        ),
        "bare": (None, None),
    }
    unresolved = collect_by_key(after[aliases.UNRESOLVED_SKILLS], "skill_id", "outcome")
    assert unresolved == {"loop": "cycle", "cut": "broken"}


def test_unification_preserves_other_ratings_and_rejects_unmatched_rows(run, build):
    source = build(
        profiles_database=[
            make_keyed_row("p", candidate_skills=[{"overall_rating": 2}])
        ],
        candidate_skill_map=[
            make_rating(1, "p", "s", self_rating=7),
            make_rating(2, "lost", "s"),
        ],
    )
    after = run(unification.unify_skill_assessments, source).after
    assert collect_by_key(after[UNIFIED_ASSESSMENTS], "profile_id", "self_rating") == {
        "p": 7
    }
    rejected = collect_by_key(
        after[unification.REJECTED_ASSESSMENTS], "profile_link", "reason"
    )
    assert rejected == {"Lp": "no_skill", "Llost": "no_profile"}


def test_skill_at_end_of_long_description_matches_candidates(run, build):
    source = build(
        master_records=[
            skill("db", name="Relational Databases"),
            skill("sql", "db", name="SQL"),
        ]
        + [skill("c", name="C"), skill("cpp", name="C++")],
        openings=[
            make_keyed_row(
                "wordy",
                job_description="Good with people. " * 3000 + "Relational databases!",
            ),
            make_keyed_row("rare", job_title="C++ Developer"),
            make_keyed_row("vague", job_description="Relational skills."),
        ],
        profiles_database=[
            make_keyed_row("screened"),
            make_keyed_row("boastful"),
            make_keyed_row("other"),
        ],
        candidate_skill_map=[
            make_rating(1, "screened", "sql", overall_rating=4),
            make_rating(2, "boastful", "db", self_rating=10),
            make_rating(3, "other", "c", overall_rating=5),
        ],
    )
    job_run = run(matching.rank_candidates_by_description, source)
    assert collect_by_key(
        job_run.result, "profile_id", "openings_id", "match_rank", "match_score"
    ) == {
        "screened": ("wordy", 1, 80.0),
        "boastful": ("wordy", 2, 50.0),
    }
    statuses = collect_by_key(
        job_run.after[matching.RANKING_REQUESTS], "openings_id", "status"
    )
    assert statuses == {
        "wordy": "completed",
        "rare": "no_candidates",
        "vague": "no_skills_named",
    }


def split_words(text):
    return tuple(re.findall(r"[^\W_]+(?:\.[^\W_]+)*[+#]*", (text or "").lower()))


def proficiency(row):
    for column, min_rating, max_rating, multiplier in (
        ("overall_rating", 1, 5, 20),
        ("pre_screening_ai_rating", 0, 5, 15),
        ("self_rating", 1, 10, 5),
    ):
        if row[column] is not None and min_rating <= row[column] <= max_rating:
            return max(1, row[column] * multiplier)
    return 1


class BruteForceMatcher:
    """Reference implementation that scores every candidate for every request in plain Python."""

    def __init__(self, run, folder):
        roots = collect_by_key(
            run(aliases.resolve_skill_aliases, folder).result, "skill_id", "root_id"
        )
        self.terms = {
            skill_id: root_id or skill_id for skill_id, root_id in roots.items()
        }
        self.names = defaultdict(set)
        self.held = defaultdict(Counter)
        for row in stored(folder, MASTERS):
            if row["id"] in self.terms:
                self.names[split_words(row["name"])].add(row["id"])
        self.pool = {row["airtable_id"]: row["id"] for row in stored(folder, PROFILES)}
        for row in stored(folder, RATINGS):
            if row["candidate_id"] in self.pool and row["skill_id"] in self.terms:
                profile_id = self.pool[row["candidate_id"]]
                self.held[self.terms[row["skill_id"]]] |= {profile_id: proficiency(row)}

    def named_in(self, text):
        skill_ids = set()
        last_match_end = 0
        tokens = split_words(text)
        for start in range(len(tokens)):
            for end in range(
                min(start + 5, len(tokens)), max(start, last_match_end), -1
            ):
                if tokens[start:end] in self.names:
                    skill_ids = skill_ids | self.names[tokens[start:end]]
                    last_match_end = end
                    break
        return skill_ids

    def ranking(self, skill_ids, profile_ids):
        """Return a (rank, profile_id, score) tuple for each profile, best match first."""
        points, total_weight = Counter(), 0
        for term in {
            self.terms[skill_id] for skill_id in skill_ids & self.terms.keys()
        }:
            weight = math.ceil(
                1000 * math.log1p((len(self.pool) + 1) / (len(self.held[term]) + 1))
            )
            points.update(
                {
                    profile_id: weight * level
                    for profile_id, level in self.held[term].items()
                }
            )
            total_weight += weight
        ranked = enumerate(sorted(profile_ids, key=lambda p: (-points[p], p)), start=1)
        return [
            (rank, profile_id, points[profile_id] / max(total_weight, 1))
            for rank, profile_id in ranked
        ]


def collect_scores(result_df, request):
    rows = records(result_df)
    return {
        (r[request], r["match_rank"], r["profile_id"]): r["match_score"] for r in rows
    }


def test_ranking_matches_brute_force_and_reports_truncation(spark, run, sample):
    matcher = BruteForceMatcher(run, sample)
    openings = stored(sample, OPENINGS)
    untruncated_ids = (openings[0]["id"], openings[1]["id"])
    expected_scores, expected_requests = {}, {}
    for opening in openings:
        required = {
            entry["skill_id"] for entry in opening["required_skills"] or [] if entry
        }
        mentioned = matcher.named_in(opening["job_title"]) | matcher.named_in(
            opening["job_description"]
        )
        full_ranking = matcher.ranking(required | mentioned, matcher.pool.values())
        matches = [match for match in full_ranking if match[2]]
        rank_all = opening["id"] in untruncated_ids
        expected_requests[opening["id"]] = (
            (None, False) if rank_all else (25, len(matches) > 25)
        )
        for rank, profile_id, score in full_ranking if rank_all else matches[:25]:
            expected_scores[opening["id"], rank, profile_id] = score

    with lower_size_limits(spark, 200):
        job_run = run(
            matching.rank_candidates_by_description, sample, uncut_for=untruncated_ids
        )
    assert collect_scores(job_run.result, "openings_id") == pytest.approx(
        expected_scores
    )
    requests_df = job_run.after[matching.RANKING_REQUESTS]
    assert (
        collect_by_key(requests_df, "openings_id", "depth", "more_matched")
        == expected_requests
    )
    assert requests_df.filter("more_matched <> (status = 'cut_at_depth')").isEmpty()


def test_each_ranking_job_ranks_all_requested_profiles(run, database):
    matcher = BruteForceMatcher(run, database)
    expected_scores = {}
    all_ids = set(matcher.pool.values())
    for job in stored(database, RANKING_JOBS):
        requested_ids = (
            all_ids if job["to_rank"] is None else all_ids & set(job["to_rank"])
        )
        for rank, profile_id, score in matcher.ranking(
            matcher.named_in(job["jd"]), requested_ids
        ):
            expected_scores[job["id"], rank, profile_id] = score
    job_run = run(matching.process_ranking_jobs, database)
    assert collect_scores(job_run.result, "request_id") == pytest.approx(
        expected_scores
    )
    assert (
        job_run.after[matching.RANKING_REQUESTS].count()
        == job_run.before[RANKING_JOBS].count()
    )
