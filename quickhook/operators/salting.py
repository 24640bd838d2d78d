"""Salted join for two large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive
from quickhook.sources.scratch import checkpoint_with_metrics

# Each salt targets about an eighth of an evenly sized shuffle partition, but at least 1 / MAX_SALTS of all rows.
SALTS_PER_PARTITION = 8
MAX_SALTS = 1 << 14

# Keys are counted in hash buckets. At this ratio, replication grows the right table by at most about an eighth.
BUCKETS_PER_SALT = 8


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], spread: str
) -> DataFrame:
    """Left-join on `join_keys`, salting skewed keys to keep tasks roughly balanced. Each side is shuffled once.

    A first pass counts the `left` rows in a fixed number of hash buckets. Rows in a skewed bucket are salted by
    hashing the `spread` expression, and that bucket's `right` rows are replicated for each salt. Fewer than
    `MAX_SALTS` buckets can be skewed, and only those are broadcast. The counts affect the plan, never the result.
    """
    n_salts = min(
        SALTS_PER_PARTITION
        * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALTS,
    )
    # Cast to the left side's key types, because equal values of different types hash differently.
    cast_keys = [F.col(key).try_cast(left.schema[key].dataType) for key in join_keys]
    bucket = F.pmod(F.xxhash64(*cast_keys), BUCKETS_PER_SALT * n_salts)
    bucket_counts = aggregate(
        left.select(bucket.alias("_bucket")), ["_bucket"], n="count(*)"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        bucket_counts, n="coalesce(sum(n), 1)"
    )
    skewed_buckets = checkpointed.selectExpr(
        "_bucket", f"int(ceil(n / {metrics.n} * {n_salts})) AS _n_lanes"
    ).filter("_n_lanes > 1")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged = df.join(
            skewed_buckets.hint("broadcast"), bucket == F.col("_bucket"), "left"
        )
        return derive(flagged, _lane=salt_expr).drop("_bucket", "_n_lanes")

    salted_left = add_salt(
        left, f"IF(_n_lanes IS NULL, 0, int(pmod(xxhash64({spread}), _n_lanes)))"
    )
    replicated_right = add_salt(
        right, "explode(sequence(0, coalesce(_n_lanes, 1) - 1))"
    )
    return salted_left.join(replicated_right, [*join_keys, "_lane"], "left").drop(
        "_lane"
    )
