"""Skill aliases, ratings, assessments, rankings and predictions."""
