"""Ridge regression on two crossed factors, such as pitchers and batters, whose cardinality grows with the data.

The effects of the first factor, `a`, follow in closed form from those of the second, `b`. These are solved by conjugate
gradients, where each matrix-vector product is two joins with the pair table. No vector is collected to the driver.

When vectors are too large to broadcast, the pair table is partitioned and cached once per factor, with the pairs of
frequent levels salted across buckets (the `lane` column). Only the vector and the partial sums are then shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.operators.lookup import Lookup
from quickhook.operators.skew import Transform, block_rows
from quickhook.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_ITERATIONS = 2_000


def fit_crossed_effects(
    df: DataFrame,
    group: str,
    factors: tuple[str, str],
    value: str,
    penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Within each `group`, model `value` as the group mean plus one effect for each factor's level.

    The effects minimise the squared error plus an L2 term weighted by `penalty`, each to within `tolerance`.
    Returns one row per `group`, `factor` (its name) and `level`, with `n_rows`, `level_mean`, `group_mean` and
    `effect`. Both factors must have the same type.
    """
    renamed_df = df.selectExpr(
        f"{group} AS grp",
        f"{factors[0]} AS a",
        f"{factors[1]} AS b",
        f"{value} AS value",
    )
    pairs = checkpoint(
        aggregate(renamed_df, ["grp", "a", "b"], n_pair="count(*)", total="sum(value)")
    )
    levels = Lookup.of(_build_level_table(pairs, penalty))
    a_levels, b_levels = (
        levels.rows.filter(f"side = '{side}'").withColumnRenamed("id", side)
        for side in "ab"
    )
    for side, side_levels in (("a", a_levels), ("b", b_levels)):
        ids = side_levels.selectExpr(
            "grp", "level", side, f"weight AS {side}_weight", f"n_lanes AS {side}_lanes"
        )
        pairs = (
            pairs.withColumnRenamed(side, "level")
            .join(levels.sized(ids), ["grp", "level"])
            .drop("level")
        )
    weights = checkpoint(
        pairs.selectExpr(
            "a", "b", "a_lanes", "b_lanes", "n_pair / a_weight to_a", "n_pair to_b"
        )
    )

    with _WeightedEdges.laid_out(weights, levels) as edges:

        def with_product(state: DataFrame) -> DataFrame:
            sums = edges.send(
                edges.send(state, "direction", "b", "a"), "met", "a", "b"
            ).select("b", "met")
            return sums.join(levels.sized(state), "b").selectExpr(
                "* EXCEPT (met)", "weight * direction - met product"
            )

        rhs_df = (
            edges.send(a_levels, "excess / weight", "a", "b")
            .select("b", "met")
            .join(levels.sized(b_levels), "b")
        )
        initial_state = rhs_df.selectExpr(
            "b", "n_lanes", "weight", "0D AS effect", "excess - met AS residual"
        )
        # The system is diagonally dominant by `penalty`, so each effect's error is at most max |residual| / penalty.
        b_fit = _conjugate_gradients(initial_state, with_product, tolerance * penalty)
        offsets = checkpoint(edges.send(b_fit, "effect", "b", "a").select("a", "met"))
    a_fit = derive(a_levels.join(offsets, "a"), effect="excess / weight - met")
    b_fit = b_fit.select("b", "effect")
    return a_fit.unionByName(
        b_levels.join(b_fit, "b"), allowMissingColumns=True
    ).selectExpr(
        f"grp AS {group}",
        f"IF(side = 'a', {literal(factors[0])}, {literal(factors[1])}) AS factor",
        "level",
        "n_rows",
        "level_mean",
        "group_mean",
        "effect",
    )


@dataclass(frozen=True)
class _WeightedEdges:
    """Weighted level pairs. `by_source` holds a copy per factor, prepared for joins with a vector over its levels."""

    by_source: Mapping[str, DataFrame]
    levels: Lookup

    @classmethod
    @contextmanager
    def laid_out(cls, weights: DataFrame, levels: Lookup) -> Iterator[_WeightedEdges]:
        salted = {
            side: derive(weights, lane=f"pmod(xxhash64({other}), {side}_lanes)")
            for side, other in ("ab", "ba")
        }
        if levels.is_small:
            yield cls(salted, levels)
            return
        n_partitions = int(
            weights.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cached = {
            side: df.repartition(n_partitions, side, "lane")
            .sortWithinPartitions(side, "lane")
            .persist()
            for side, df in salted.items()
        }
        try:
            # Spark only uses a cache's partitioning and sort order once it is materialised.
            for df in cached.values():
                df.count()
            yield cls(cached, levels)
        finally:
            for df in cached.values():
                df.unpersist()

    def send(
        self, vector: DataFrame, entry: str, source: str, target: str
    ) -> DataFrame:
        """For each `target` level, compute `met`: the weighted sum of expression `entry` over its `source` neighbours."""
        replicated_df = vector.selectExpr(
            source, f"{entry} AS entry", "explode(sequence(0, n_lanes - 1)) AS lane"
        )
        joined_df = self.by_source[source].join(
            self.levels.sized(replicated_df), [source, "lane"]
        )
        return aggregate(
            joined_df,
            [target],
            n_lanes=f"max({target}_lanes)",
            met=f"sum(to_{target} * entry)",
        )


def _build_level_table(pairs: DataFrame, penalty: float) -> DataFrame:
    """Return each level of both factors with a compact `id`, diagonal entry (`weight`) and right-hand side (`excess`)."""
    unpivoted_df = pairs.selectExpr(
        "grp", "stack(2, 'a', a, 'b', b) AS (side, level)", "n_pair", "total"
    )
    key = ["grp", "side", "level"]
    levels = aggregate(
        unpivoted_df, key, n_rows="sum(n_pair)", level_mean="sum(total) / sum(n_pair)"
    )
    group_means = aggregate(pairs, ["grp"], group_mean="sum(total) / sum(n_pair)")
    # Partition and sort deterministically so that a retried task assigns the same ids.
    return derive(
        levels.join(group_means, "grp").repartition(*key).sortWithinPartitions(*key),
        id="monotonically_increasing_id()",
        weight=f"n_rows + {literal(float(penalty))}",
        excess="n_rows * (level_mean - group_mean)",
        n_lanes=f"n_rows DIV {block_rows(pairs.sparkSession)} + 1",
    )


def _conjugate_gradients(
    state: DataFrame, with_product: Transform, max_residual: float
) -> DataFrame:
    """Update `effect` until no absolute `residual` exceeds `max_residual`, using `weight` as the preconditioner.

    An iteration's inner products, including those for the next residual, are all computed during its checkpoint.
    """
    state = checkpoint(derive(state, direction="residual / weight"))
    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            with_product(state),
            largest="coalesce(max(abs(residual)), 0)",
            norm="sum(residual * residual / weight)",
            curvature="sum(direction * product)",
            overlap="sum(residual * product / weight)",
            reach="sum(product * product / weight)",
        )
        if metrics.largest <= max_residual:
            return state
        alpha = metrics.norm / metrics.curvature
        beta = max(
            1 - (2 * alpha * metrics.overlap - alpha**2 * metrics.reach) / metrics.norm,
            0.0,
        )
        residual = f"(residual - {literal(alpha)} * product)"
        state = state.selectExpr(
            "* EXCEPT (effect, residual, direction, product)",
            f"effect + {literal(alpha)} * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / weight + {literal(beta)} * direction AS direction",
        )
    raise RuntimeError(f"the effects didn't converge in {MAX_ITERATIONS} iterations")
