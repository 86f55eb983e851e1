"""Identity resolution for accounts linked by reused external IDs, whose uploads may be matched to the wrong person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.membership import first_membership
from stageledger.operators.components import connected_components
from stageledger.operators.joins import salted_lookup

_IDENTITY_KEY = ("study_id", "external_id")


def resolve_identity_groups(participant_versions: DataFrame) -> DataFrame:
    """Group health codes into connected components, linking codes that share a study and external ID.

    Returns one row per health code. `group_id` is the group's minimum code and `group_size` is its number of codes.
    """
    memberships = (
        participant_versions.withColumns(first_membership("study_memberships"))
        .filter("external_id != ''")
        .select("health_code", *_IDENTITY_KEY)
    )
    # Linking each health code to the minimum code for its ID gives the same components as linking all pairs.
    shared_ids = (
        memberships.groupBy(*_IDENTITY_KEY)
        .agg(
            F.expr("min(health_code) AS least"), F.expr("max(health_code) AS greatest")
        )
        .filter("least != greatest")
    )
    shared_memberships = salted_lookup(
        memberships, shared_ids, _IDENTITY_KEY, spread_by="health_code"
    )
    edges = shared_memberships.select("health_code", "least").distinct()
    components = connected_components(edges).toDF("health_code", "group_id")

    health_codes = (
        participant_versions.select("health_code")
        .distinct()
        .join(components, "health_code", "left")
    )
    grouped = health_codes.withColumn("group_id", F.coalesce("group_id", "health_code"))
    sizes = components.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    return salted_lookup(
        grouped, sizes, ["group_id"], spread_by="health_code", how="left"
    ).fillna({"group_size": 1})
