"""Skew-resistant equi-joins that spread hot keys across tasks."""

import re
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.sources.filesystem import FileSystem
from stageledger.workspace import checkpoint, create_small_df

ROWS_PER_SHARD = 1_000
PAIRS_PER_TASK = 100_000
SALT_COLUMN = "_shard"

# Caps the size of the broadcast hot key list. Only the heaviest keys are salted; the rest are each joined in a
# single task, like any other key.
_MAX_HOT_KEYS = 20_000
_MAX_SALT_BUCKETS = 100_000

_EXPLODE_SALTS_SQL = "explode(sequence(0, coalesce(_shards - 1, 0)))"


def adaptive_skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join in which AQE can always split a hot key of `rows`.

    Spark broadcasts `other` if its measured size is small. Otherwise it splits a skewed partition only if both sides
    come directly from a shuffle and no downstream operator relies on the join's partitioning. Neither holds next to
    an aggregation on the same keys. Adding the key hash to the join condition gives the join its own partitioning
    without changing the result. Nulls compare equal only for the `null_safe` keys.
    """
    key_aliases = {key: f"_other_{key}" for key in on}
    same_hash = F.expr(
        f"hash({', '.join(on)}) = hash({', '.join(key_aliases.values())})"
    )
    joined_df = rows.join(
        other.withColumnsRenamed(key_aliases),
        _build_join_condition(key_aliases, null_safe) & same_hash,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Inner, left or semi join the large table `rows` to `lookup_df`, which has one or a few rows per key.

    Salting is skipped if the lookup's files are small enough to broadcast. Otherwise the keys of `rows` are counted
    first. Rows with a hot key are salted by input partition and the `spread_by` column, and the matching lookup rows
    are replicated to every salt bucket. AQE alone detects skew by compressed size, so it misses repeated rows.
    """
    hot_keys_df = None
    if not _can_broadcast(lookup_df):
        key_loads_df = rows.groupBy(_key_hash(on).alias("_key")).agg(
            F.expr(f"count(*) / {ROWS_PER_SHARD} AS _tasks")
        )
        hot_keys_df = _hot_keys(key_loads_df)
    if hot_keys_df is None:
        return adaptive_skew_join(rows, lookup_df, on, how, null_safe)

    salt = F.expr(
        f"coalesce(pmod(hash(spark_partition_id(), {spread_by}), _shards), 0)"
    )
    salted_df = (
        _join_hot_keys_by_hash(rows, hot_keys_df, on)
        .withColumn(SALT_COLUMN, salt)
        .drop("_shards")
    )
    replicated_df = (
        _join_hot_keys_by_hash(lookup_df, hot_keys_df, on)
        .withColumn(SALT_COLUMN, F.expr(_EXPLODE_SALTS_SQL))
        .drop("_shards")
    )
    return adaptive_skew_join(
        salted_df, replicated_df, [*on, SALT_COLUMN], how, null_safe
    ).drop(SALT_COLUMN)


def salted_full_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    null_safe: Collection[str] = (),
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Run a salted full outer join, since Spark can neither broadcast this join type nor split its skewed partitions.

    Rows that cannot match because of a null key are distributed by row hash. The keys are then counted to find those
    that would produce more than `pairs_per_task` rows. For each, the larger side is salted and the smaller side is
    replicated to every salt bucket. Both inputs are read more than once, so materialise them first. They must have
    no columns in common other than the join keys.

    The result keeps `SALT_COLUMN`, which lets a later shuffle spread out the identical rows of a hot key.
    """
    has_null_key = (
        " OR ".join(f"{key} IS NULL" for key in on if key not in null_safe) or "false"
    )
    left_df = left_df.withColumn(
        "_scatter", F.expr(f"if({has_null_key}, 2L * {_row_hash_sql(left_df)}, 0)")
    )
    right_df = right_df.withColumn(
        "_scatter", F.expr(f"if({has_null_key}, 2L * {_row_hash_sql(right_df)} + 1, 0)")
    )
    keys = [*on, "_scatter"]

    # Count hashes first: it is cheaper, and a hot key implies a hot hash. Choosing the side to salt needs the real key.
    hashed_dfs = (
        df.select(_key_hash(keys).alias("_key")) for df in (left_df, right_df)
    )
    hot_keys_df = _hot_keys(_estimate_key_loads(*hashed_dfs, ["_key"], pairs_per_task))
    if hot_keys_df is not None:
        hot_keys_df = _hot_keys(
            _estimate_key_loads(left_df, right_df, keys, pairs_per_task)
        )
    if hot_keys_df is None:
        return (
            _full_join(left_df, right_df, keys, null_safe)
            .drop("_scatter")
            .withColumn(SALT_COLUMN, F.lit(0))
        )

    left_df = _with_salt(
        left_df, hot_keys_df, keys, is_dealt="_deal_left", copy_mark="_left_copy"
    )
    right_df = _with_salt(
        right_df, hot_keys_df, keys, is_dealt="NOT _deal_left", copy_mark="_right_copy"
    )
    joined_df = _full_join(left_df, right_df, [*keys, SALT_COLUMN], null_safe)
    # Drop replicas with no match in their salt bucket: they match in another bucket, so are not truly unmatched.
    return joined_df.filter("NOT _left_copy OR NOT _right_copy").drop(
        "_scatter", "_left_copy", "_right_copy"
    )


def _row_hash_sql(rows: DataFrame) -> str:
    return f"hash({', '.join(name for name, data_type in rows.dtypes if 'map<' not in data_type)})"


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, for use in place of the key when only row counts are needed."""
    return F.expr(f"xxhash64({', '.join(keys)})")


def _build_join_condition(
    key_aliases: dict[str, str], null_safe: Collection[str]
) -> Column:
    return F.expr(
        " AND ".join(
            f"{key} {'<=>' if key in null_safe else '='} {alias}"
            for key, alias in key_aliases.items()
        )
    )


def _full_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    null_safe: Collection[str],
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases),
        _build_join_condition(key_aliases, null_safe),
        "full",
    )
    coalesced_keys = {
        key: F.expr(f"coalesce({key}, {alias})") for key, alias in key_aliases.items()
    }
    return joined_df.withColumns(coalesced_keys).drop(*key_aliases.values())


def _can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is read from files whose total size is within the session's broadcast threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgt]?)", threshold.strip().lower()).groups()
    max_bytes = int(number) * 1024 ** "bkmgt".index(unit or "b")
    running_totals = accumulate(FileSystem(spark, file).size(file) for file in files)
    return bool(files) and all(total <= max_bytes for total in running_totals)


def _estimate_key_loads(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], pairs_per_task: int
) -> DataFrame:
    """Estimate the number of `_tasks` each key needs, and flag whether its left side is at least as large."""
    tasks_sql = f"greatest(_lefts, 1D) * greatest(_rights, 1D) / {pairs_per_task}"
    return (
        left_df.selectExpr(*keys, "true AS _is_left")
        .union(right_df.selectExpr(*keys, "false AS _is_left"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_is_left) AS _lefts"),
            F.expr("count_if(NOT _is_left) AS _rights"),
        )
        .selectExpr(*keys, f"{tasks_sql} AS _tasks", "_lefts >= _rights AS _deal_left")
    )


def _hot_keys(loads: DataFrame) -> DataFrame | None:
    """Return the heaviest keys with `_tasks` above 1 and their salt bucket counts (`_shards`), or None if none exist."""
    top_keys_df = (
        loads.filter("_tasks > 1").orderBy(F.desc("_tasks")).limit(_MAX_HOT_KEYS)
    )
    bucket_counts_df = top_keys_df.withColumn(
        "_shards", F.expr(f"int(ceil(least(_tasks, {_MAX_SALT_BUCKETS})))")
    ).drop("_tasks")
    hot_key_rows = bucket_counts_df.collect()
    return (
        create_small_df(loads.sparkSession, hot_key_rows, bucket_counts_df.schema)
        if hot_key_rows
        else None
    )


def _join_hot_keys_by_hash(
    df: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `_join_hot_keys`, but join on the key hash. Colliding keys are salted alike, which is harmless in a lookup."""
    return df.join(F.broadcast(hot), _key_hash(keys) == F.col("_key"), "left").drop(
        "_key"
    )


def _join_hot_keys(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the non-key columns of `hot`, which are null for keys that are not hot."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    joined_df = df.join(
        F.broadcast(hot.withColumnsRenamed(key_aliases)),
        _build_join_condition(key_aliases, null_safe=keys),
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def _with_salt(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], is_dealt: str, copy_mark: str
) -> DataFrame:
    """Add `SALT_COLUMN`. Hot key rows go to one bucket if `is_dealt` holds, else to all. Other rows go to bucket 0."""
    joined_df = _join_hot_keys(df, hot, keys)
    # Salt by row position, since exact duplicates share a hash. The checkpoint keeps positions stable across retries.
    salt_sql = f"pmod(hash(monotonically_increasing_id()), _shards) AS {SALT_COLUMN}"
    salted_df = checkpoint(
        joined_df.filter(is_dealt).selectExpr(
            *df.columns, f"false AS {copy_mark}", salt_sql
        )
    )
    remaining_df = joined_df.filter(f"({is_dealt}) IS NOT TRUE").selectExpr(
        *df.columns, "_shards IS NOT NULL", _EXPLODE_SALTS_SQL
    )
    return salted_df.union(remaining_df)
