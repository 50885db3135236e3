"""Run steps as checkpointed stages, so a restarted job skips the completed ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from hireloom.sources.database import Database
from hireloom.sources.release import Step, publish_or_reuse, resolve_target


def run_plan(
    spark: SparkSession,
    source: str,
    target: str | None,
    stages: Mapping[str, Step],
    final_step: Step,
) -> Database:
    """Run the stages in order, each on the previous stage's output, then run the final step.

    Each stage is published under ``<target>/stages/<name>``. Only the final step publishes to
    ``target`` itself, so the result becomes visible atomically. Rerunning with the same target
    resumes after the last completed stage.
    """
    target = resolve_target(spark, target)
    tables = Database(spark, source)
    for name, step in stages.items():
        tables = publish_or_reuse(tables, f"{target}/stages/{name}", step)
    return publish_or_reuse(tables, target, final_step)
