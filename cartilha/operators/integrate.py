"""Join literacy rates to their targets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.functions.names import make_unique_name
from cartilha.model import (
    GAP,
    INDICATORS,
    KEY,
    MET,
    NAME,
    RATE,
    SRC_FILE,
    STATE,
    TARGET,
    TARGETS,
)
from cartilha.operators.cleaning import LineCounts, parse_keys, filter_valid_keys
from cartilha.operators.columns import has_columns
from cartilha.operators.keys import lookup
from cartilha.runtime import stage

# Keys estimated to exceed this many target lines, or joined pairs, use up to `NUM_SALTS` tasks.
SKEW_LINE_THRESHOLD = 1_000
SKEW_PAIR_THRESHOLD = 1_000_000
NUM_SALTS = 128

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 3
_SALT = "key:salt"


def profile_feeds(
    indicator_lines: DataFrame, target_lines: DataFrame
) -> tuple[LineCounts, LineCounts, bool]:
    """Scan the raw feeds once; return their line counts and whether to run `find_skewed_keys`."""
    is_sampled = (F.rand(0) < _SAMPLE_FRACTION).alias("is_probed")
    keys = target_lines.select(SRC_FILE, *KEY, is_sampled)
    keys = parse_keys(
        keys.withColumns(
            {name: F.when(F.col("is_probed"), F.col(name)) for name in KEY}
        )
    )
    lines = keys.select(
        F.lit(True).alias("is_target"),
        SRC_FILE,
        F.when(cells.has_valid_key(), F.xxhash64(*KEY)).alias("key"),
    ).union(indicator_lines.select(F.lit(False), SRC_FILE, F.lit(None)))
    counts = lines.groupingSets(
        [["is_target", SRC_FILE], ["key"]], *lines.columns
    ).count()
    *sizes, max_sample_hits = (
        counts.selectExpr(
            *[
                f"{aggregate}(count) FILTER (WHERE is_target = {is_target})"
                for is_target in (False, True)
                for aggregate in ("sum", "max")
            ],
            "max(count) FILTER (WHERE key IS NOT NULL)",
        )
        .fillna(0)
        .first()
    )
    return (
        LineCounts(*sizes[:2]),
        LineCounts(*sizes[2:]),
        max_sample_hits >= _MIN_SAMPLE_HITS,
    )


def find_skewed_keys(
    indicator_lines: DataFrame, target_lines: DataFrame
) -> DataFrame | None:
    """Return the skewed join keys, each with the salts of the target files that contain it.

    Returns None if no key is skewed. Lines may be raw or cleaned, since cleaning keeps every valid
    key of every file. Skew is estimated from a sample, which only affects how the join is
    partitioned, never its result. Indicators are scanned only if some key has hundreds of targets;
    below that, their size in bytes is enough for adaptive query execution (AQE) to handle the skew.
    """

    def select_keys(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            SRC_FILE, *[f"string({name}) AS {name}" for name in KEY]
        )

    def estimate_key_counts(lines: DataFrame, count_column: str) -> DataFrame:
        # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
        sample = select_keys(lines).sample(fraction=_SAMPLE_FRACTION, seed=0)
        counts = filter_valid_keys(sample).groupBy(*KEY).count()
        frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLE_HITS)
        return frequent_keys.selectExpr(
            *KEY, f"count / {_SAMPLE_FRACTION} AS {count_column}"
        )

    target_counts = estimate_key_counts(target_lines, "targets")
    if target_counts.isEmpty():
        return None
    key_counts = target_counts.join(
        estimate_key_counts(indicator_lines, "rates"), list(KEY), "left"
    )
    skewed_keys = stage(
        key_counts.filter(
            f"targets > {SKEW_LINE_THRESHOLD} OR targets * rates > {SKEW_PAIR_THRESHOLD}"
        )
    )
    if skewed_keys.isEmpty():
        return None
    skewed_targets = lookup(
        parse_keys(select_keys(target_lines)), skewed_keys, KEY, "inner"
    )
    return stage(skewed_targets.select(*KEY, _salt().alias(_SALT)).distinct())


def salt_skewed_keys(
    indicators: DataFrame, targets: DataFrame, skewed_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so that `join_feeds` distributes each skewed key across tasks.

    AQE cannot do this: it detects skew from a join's input bytes, not its output rows, and it
    never splits the right side of a left join. So a skewed key's targets are salted by source
    file, and its indicators are replicated once per salt.
    """
    if skewed_keys is None:
        return indicators, targets
    salt_lookup = skewed_keys.withColumn("file:salt", F.col(_SALT))
    salted_targets = lookup(
        targets.withColumn("file:salt", _salt()), salt_lookup, [*KEY, "file:salt"]
    )
    salted_indicators = indicators.join(skewed_keys, list(KEY), "left")
    return salted_indicators.fillna({_SALT: 0}), salted_targets.drop(
        "file:salt"
    ).fillna({_SALT: 0})


def join_feeds(
    indicators: DataFrame, targets: DataFrame, shared: Sequence[str] = (NAME, STATE)
) -> DataFrame:
    """Left join indicators to targets on municipality and year.

    The `shared` columns are taken from the indicators only. Any other non-key column present on
    both sides is kept twice, disambiguated by its feed's suffix.
    """
    targets = targets.drop(*shared)
    left, right = indicators.columns, targets.columns
    used_names = {*left, *right}
    join_keys = [name for name in (*KEY, _SALT) if name in left]
    renames = {INDICATORS: {}, TARGETS: {}}
    for name in [name for name in left if name in right and name not in join_keys]:
        for feed, feed_renames in renames.items():
            feed_renames[name] = make_unique_name(name, feed.suffix, used_names)
            used_names.add(feed_renames[name])
    indicators = indicators.toDF(
        *[renames[INDICATORS].get(name, name) for name in left]
    )
    targets = targets.toDF(*[renames[TARGETS].get(name, name) for name in right])
    return indicators.join(targets, join_keys, "left").drop(_SALT)


def with_target_gap(df: DataFrame, unknown_is_miss: bool = True) -> DataFrame:
    """Add the gap (rate minus target) and the target-met flag (gap >= 0), if `df` has both measures.

    A null gap counts as a missed target. With `unknown_is_miss` disabled, the flag is null
    instead, which the Gold layer labels as having no target.
    """
    if not has_columns(df, (RATE, TARGET)):
        return df
    gap = F.col(RATE) - F.col(TARGET)
    target_met = F.coalesce(gap >= 0, F.lit(False)) if unknown_is_miss else gap >= 0
    return df.withColumns({GAP: gap, MET: target_met})


def backfill_target_gap(silver_df: DataFrame) -> DataFrame:
    """Backfill the gap and target-met flag for rows that an earlier load stored without them.

    Where the gap is null, the stored flag is preserved, even if it is false or null.
    """
    if not has_columns(silver_df, (RATE, TARGET, MET)):
        return with_target_gap(silver_df)
    gap = F.col(RATE) - F.col(TARGET)
    return silver_df.withColumns({GAP: gap, MET: F.coalesce(gap >= 0, MET)})


def _salt() -> Column:
    return F.pmod(F.hash(SRC_FILE), F.lit(NUM_SALTS))
