"""Lake storage usage and eligibility for cheaper storage tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lifecycle policy: layer -> (file age in days at transition, destination storage class).
LIFECYCLE_TRANSITIONS = {"bronze": (90, "ARCHIVE"), "silver": (180, "INFREQUENT")}

_DAY_MICROS = 86_400 * 10**6


def summarize_storage_tiers(lake_objects: DataFrame, as_of: Column) -> DataFrame:
    """Summarize file counts and bytes by top-level folder and eligible storage class."""
    layer = F.substring_index("path", "/", 1)
    age_micros = F.unix_micros(as_of) - F.unix_micros("modified_at")
    tier_rules = [
        F.when((layer == name) & (age_micros >= days * _DAY_MICROS), tier)
        for name, (days, tier) in LIFECYCLE_TRANSITIONS.items()
    ]
    return (
        lake_objects.withColumns(
            {"layer": layer, "tier": F.coalesce(*tier_rules, F.lit("STANDARD"))}
        )
        .groupBy("layer", "tier")
        .agg(F.count("*").alias("file_count"), F.sum("size").alias("total_bytes"))
    )
