"""Randomly assign blocks from several sources to shards, simulating a global shuffle.

If all blocks were shuffled and the result split in two, the per-source counts in the left half
would follow a multivariate hypergeometric distribution. Those counts are sampled directly, and each
half is split recursively down to single shards (Sanders et al., 2018). Only counts are processed,
the halves are independent, and the totals per source and per shard are exact.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.expressions import bind, create_literal_df, named_struct
from tidemill.session import get_target_parallelism

# A node covers the shards in [low, high) and holds a contiguous run of blocks from each source.
_NODE_SCHEMA = "low bigint, high bigint, runs array<struct<source int, first bigint, count bigint>>"

# Repartition the nodes after this many tree levels; each level doubles the node count.
_LEVELS_PER_STAGE = 8

# Tail cutoff: probability mass beyond _REACH * (stddev + 1) from the mean is negligible.
_REACH = 10


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Mapping[int, int], n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each block, identified by ``source`` and ``draw`` (0 to quota - 1).

    Shard sizes differ by at most one block.
    """
    runs = [
        {"source": source, "first": 0, "count": n}
        for source, n in sorted(quotas.items())
        if n
    ]
    nodes_df = create_literal_df(
        spark, [{"low": 0, "high": n_shards, "runs": runs}], _NODE_SCHEMA
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(F.inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(get_target_parallelism(spark), "low")
    draw_indices = F.sequence("first", F.col("first") + F.col("count") - 1)
    leaves_df = nodes_df.select(F.col("low").alias("shard"), F.inline("runs"))
    return leaves_df.select("source", F.explode(draw_indices).alias("draw"), "shard")


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``total`` items are drawn without replacement.

    Uses weighted reservoir sampling over the possible outcomes. Each weight is derived from the
    ratio of successive probabilities, which avoids computing factorials.
    """
    success_rate = successes / total
    mean = draws * success_rate
    tail_cutoff = _REACH * (F.sqrt(mean * (1 - success_rate) * (1 - draws / total)) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(mean - tail_cutoff)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + tail_cutoff))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        mass = state["mass"] + state["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2.0**53
        choice = F.when(uniform * mass < state["weight"], outcome).otherwise(
            state["choice"]
        )
        remaining_failures = total - successes - (draws - outcome)
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        return named_struct(choice=choice, weight=state["weight"] * ratio, mass=mass)

    initial_state = named_struct(choice=lower_bound, weight=F.lit(1.0), mass=F.lit(0.0))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _split_node(seed: int) -> Column:
    """Split a node into two children, or return the node itself if it covers a single shard."""
    low = F.col("low")
    high = F.col("high")
    runs = F.col("runs")
    middle = F.shiftright(low + high, 1)

    def sample_left_counts(total: Column) -> Column:
        draws = F.call_function("div", total * (middle - low), high - low)
        return _sample_multivariate_hypergeometric(
            runs, total, draws, F.xxhash64(F.lit(seed), low, high)
        )

    def build_left_run(run: Column, left_count: Column) -> Column:
        return run.withField("count", left_count)

    def build_right_run(run: Column, left_count: Column) -> Column:
        return named_struct(
            source=run["source"],
            first=run["first"] + left_count,
            count=run["count"] - left_count,
        )

    def build_children(left_counts: Column) -> Column:
        left = F.zip_with(runs, left_counts, build_left_run)
        right = F.zip_with(runs, left_counts, build_right_run)
        return F.array(_build_node(low, middle, left), _build_node(middle, high, right))

    total = F.aggregate(
        runs, F.lit(0).cast("bigint"), lambda acc, run: acc + run["count"]
    )
    leaf = F.array(_build_node(low, high, runs))
    return F.when(
        high - low > 1, bind(bind(total, sample_left_counts), build_children)
    ).otherwise(leaf)


def _sample_multivariate_hypergeometric(
    runs: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-source counts sequentially, drawing each source against the remaining ones."""

    def sample_source(state: Column, run: Column) -> Column:
        source_seed = F.xxhash64(seed, run["source"])
        return bind(
            sample_hypergeometric(
                run["count"], state["total"], state["draws"], source_seed
            ),
            lambda sampled_count: named_struct(
                taken=F.array_append(state["taken"], sampled_count),
                total=state["total"] - run["count"],
                draws=state["draws"] - sampled_count,
            ),
        )

    initial_state = named_struct(
        taken=F.array().cast("array<bigint>"), total=total, draws=draws
    )
    return F.aggregate(runs, initial_state, sample_source)["taken"]


def _build_node(low: Column, high: Column, runs: Column) -> Column:
    return named_struct(
        low=low, high=high, runs=F.filter(runs, lambda run: run["count"] > 0)
    )
