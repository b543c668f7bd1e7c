"""Skew-aware joins that distribute hot keys across tasks."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotwatch.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
SKEW_SAMPLE_FRACTION = 0.02
# Minimum row count for a key to be worth salting.
HOT_KEY_THRESHOLD = 1_000
# Hot key detection keeps up to this many keys, or one per shuffle partition if that is more, so any
# key excluded by the limit is smaller than an average partition.
MIN_CENSUS_KEYS = 1_000
# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 4


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``, with the optional extra condition ``also``.

    A null-safe join never reuses the partitioning of an upstream aggregate. Each side gets its own
    shuffle, which is the plan shape adaptive query execution needs to split skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    conditions = key_conditions if also is None else [*key_conditions, also]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a DataFrame's most frequent keys, grouped by their number of salt buckets.

    A fixed salt budget is allocated to the keys in proportion to their row counts, which bounds
    replication on the other side of the join.
    """

    by_salts: Mapping[int, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate hot keys by sampling, like Spark's range bounds, to avoid shuffling rare keys."""
        size = (count("*") / SKEW_SAMPLE_FRACTION).alias("size")
        counts = (
            rows.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(xxhash64(*keys)).agg(size)
        )
        hot_keys = counts.filter(col("size") >= HOT_KEY_THRESHOLD).orderBy(desc("size"))
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        key_sizes = dict(hot_keys.limit(max(MIN_CENSUS_KEYS, num_partitions)).collect())
        salt_budget = SALTS_PER_PARTITION * num_partitions
        rows_per_salt = max(
            sum(key_sizes.values()) / salt_budget, HOT_KEY_THRESHOLD / 16
        )
        by_salts = defaultdict(list)
        for key_hash, size in key_sizes.items():
            if size > rows_per_salt:
                by_salts[2 ** math.ceil(math.log2(size / rows_per_salt))].append(
                    key_hash
                )
        return cls(by_salts)

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        cases = (
            when(xxhash64(*keys).isin(hashes), n) for n, hashes in self.by_salts.items()
        )
        return coalesce(*cases, lit(1))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[Column | str],
    census: DataFrame | HotKeys | None = None,
    also: Column | None = None,
) -> DataFrame:
    """Join like ``join_on``, salting the hot keys of ``rows`` to distribute them across tasks.

    Rows with a hot key are salted by ``spread_by``, and only the matching rows in ``other`` are
    replicated. The salt is a deterministic hash rather than a random number, so a retried task
    sends each row to the same partition.

    If ``other`` is small enough to broadcast, ``rows`` is neither shuffled nor salted. Otherwise
    key frequencies are estimated eagerly. ``census`` can supply a cheaper proxy for ``rows`` or
    precomputed ``HotKeys``. It affects only load balancing, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the other side"
        )
    if rows.select(*keys).dtypes != other.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")

    if fits_broadcast(other):
        return join_on(rows, other, keys, how, also)
    if not isinstance(census, HotKeys):
        census = HotKeys.of(rows if census is None else census, keys)
    if not census.by_salts:
        return join_on(rows, other, keys, how, also)

    num_salts = census.salts(keys)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    # Spark's size estimate ignores replication, so force a sort-merge join to prevent a broadcast.
    return join_on(salted, replicated.hint("merge"), [*keys, "_salt"], how, also).drop(
        "_salt"
    )


def join_as_of(
    rows: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    day: str,
    *,
    spread_by: Sequence[Column | str],
    later: bool = False,
) -> DataFrame:
    """As-of join each row to the nearest earlier date for its key in ``daily``.

    With ``later``, use the nearest later date instead. Same-day matches are always excluded.
    ``daily`` must have one row per key and date. Distinct dates are matched first and then joined
    back to ``rows``, so the window sees at most two rows per date, even for hot keys.
    """
    join_keys = [*keys, day]
    value_cols = [name for name in daily.columns if name not in join_keys]
    lookup_keys = rows.select(*join_keys).distinct()
    daily_values = daily.select(*join_keys, struct(*value_cols).alias("_values"))
    has_values = col("_values").isNotNull()
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(day) if later else asc(day), has_values)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        daily_values.unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[day])
        .withColumn("_nearest", last("_values", ignorenulls=True).over(as_of_window))
        .filter(~has_values & col("_nearest").isNotNull())
        .select(*join_keys, "_nearest.*")
    )
    return salted_join(rows, matches, join_keys, "left", spread_by=spread_by)
