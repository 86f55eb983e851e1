"""Parse a participant version's membership string: ``|study=external id|``, optionally with more pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_membership(membership_col: str, raw_split: bool = False) -> dict[str, Column]:
    """Extract `study_id` and `external_id` from the first pair, preserving whitespace and empty ids.

    `raw_split` splits on '=' only, as older ledgers did, so ``|s=a|t=b|`` yields the external id ``a|t``.
    """
    pairs_sql = f"nullif(btrim({membership_col}, '|'), '')"
    first_pair_sql = pairs_sql if raw_split else f"substring_index({pairs_sql}, '|', 1)"
    return {
        "study_id": F.expr(f"substring_index({first_pair_sql}, '=', 1)"),
        "external_id": F.expr(f"get(split({first_pair_sql}, '='), 1)"),
    }


def membership_count(membership_col: str) -> Column:
    """Count the non-empty pairs, returning 0 for null input."""
    return F.expr(f"coalesce(regexp_count({membership_col}, '[^|]+'), 0)")
