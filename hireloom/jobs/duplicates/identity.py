"""Identity resolution: find profiles that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import normalize_label, phone_key
from hireloom.model.tables import PROFILES
from hireloom.operators.components import connected_components
from hireloom.operators.frames import unpivot_columns, select_columns
from hireloom.operators.joins import balanced_join, lookup
from hireloom.operators.survivors import creation_order
from hireloom.sources.database import DeclaredTables


def phone_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """List phone numbers shared by multiple profiles, flagging those entered by multiple vendors."""
    vendor_count = F.count_distinct("vendors_id")
    return (
        DeclaredTables(spark, source)[PROFILES]
        .groupBy(phone_key("candidate_contact").alias("phone"))
        .agg(
            F.count("*").alias("profiles"),
            F.count_distinct("candidate_id").alias("candidate_codes"),
            vendor_count.alias("vendor_count"),
            (vendor_count > 1).alias("cross_vendor"),
            F.min_by("id", creation_order()).alias("first_profile_id"),
        )
        .filter("phone IS NOT NULL AND profiles > 1")
    )


def build_identity_edges(profiles: DataFrame, placeholder_above: int) -> DataFrame:
    """Build edges from each profile to the lowest profile id that shares an identifier with it.

    This yields a star graph per identifier and avoids generating all pairs.
    """
    identifiers = {
        "code": {"value": "candidate_id"},
        "phone": {"value": phone_key("candidate_contact")},
        "email": {"value": normalize_label("candidate_email")},
    }
    profile_identifiers = profiles.select(
        "id", unpivot_columns("sort", identifiers)
    ).filter("value <> ''")
    shared_identifiers = (
        profile_identifiers.groupBy("sort", "value")
        .agg(F.min("id").alias("lowest_id"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, placeholder_above))
    )
    edges = balanced_join(
        profile_identifiers, shared_identifiers, ["sort", "value"], "inner"
    ).filter("id <> lowest_id")
    return select_columns(edges, one="id", other="lowest_id")


def candidate_identity_clusters(
    spark: SparkSession, source: str, *, placeholder_above: int = 20
) -> DataFrame:
    """Cluster profiles that are transitively linked by shared candidate codes, phones or emails.

    An identifier shared by more than ``placeholder_above`` profiles is treated as a placeholder
    (such as ``0000000000``) and ignored, since it does not identify a person. Returns every profile
    with its cluster id (the lowest profile id in the cluster) and cluster size.
    """
    profiles = DeclaredTables(spark, source)[PROFILES]
    components = connected_components(build_identity_edges(profiles, placeholder_above))
    clusters = components.groupBy("component").agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("size")
    )
    cluster_members = balanced_join(components, clusters, "component", "inner")
    return select_columns(
        lookup(profiles, "id", cluster_members, "lowest_id", "size"),
        "id",
        cluster_id=F.coalesce("lowest_id", "id"),
        cluster_size=F.coalesce("size", F.lit(1)),
    )
