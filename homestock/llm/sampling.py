"""Random sampling as column expressions. Each is deterministic given its `key`, so task retries give the same result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homestock.llm.corpus import bind_once

_SWAP_ROUNDS = 24
# By Bernstein's inequality, a value this many times (1 + a bound on the standard deviation) from the mean has a
# probability below the resolution of a 53-bit uniform variate.
_TAIL_WIDTH = 16


def _hash_to_uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_hypergeometric(
    num_good: Column, total: Column, num_draws: Column, key: Column
) -> Column:
    """Sample how many of `num_good` items appear in `num_draws` draws without replacement from `total` items.

    Uses weighted reservoir sampling: one pass over the possible values selects each with its share of the cumulative
    probability so far. This needs only the ratio of adjacent probabilities and takes O(sqrt(n)) steps in the counts.
    """
    mean = F.coalesce(
        F.try_divide(num_good.cast("double") * num_draws, total), F.lit(0.0)
    )
    max_deviation = _TAIL_WIDTH * (1 + F.sqrt(mean))
    low = F.greatest(
        F.lit(0), num_draws + num_good - total, F.floor(mean - max_deviation)
    )
    high = F.least(num_good, num_draws, F.ceil(mean + max_deviation))

    def update_reservoir(state: Column, value: Column) -> Column:
        pmf_ratio = (
            (num_good - value)
            / (value + 1)
            * (num_draws - value)
            / (total - num_good - num_draws + value + 1)
        )
        chosen = F.when(_hash_to_uniform(key, value) < state["share"], value).otherwise(
            state["chosen"]
        )
        accept_prob = bind_once(
            pmf_ratio * state["share"], lambda odds: odds / (1 + odds)
        )
        return F.struct(accept_prob.alias("share"), chosen.alias("chosen"))

    initial_state = F.struct(F.lit(1.0).alias("share"), low.alias("chosen"))
    return F.aggregate(F.sequence(low, high), initial_state, update_reservoir)["chosen"]


def sample_multivariate_hypergeometric(
    counts: Column, num_draws: Column, key: Column
) -> Column:
    """Sample the number of items per category in `num_draws` draws without replacement from an array of `counts`."""

    def sample_category(state: Column, count: Column) -> Column:
        def update_state(num_sampled: Column) -> Column:
            return F.struct(
                (state["total"] - count).alias("total"),
                (state["drawn"] - num_sampled).alias("drawn"),
                F.concat(state["taken"], F.array(num_sampled)).alias("taken"),
            )

        category_key = F.xxhash64(key, F.size(state["taken"]))
        return bind_once(
            sample_hypergeometric(count, state["total"], state["drawn"], category_key),
            update_state,
        )

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
    initial_state = F.struct(
        total.alias("total"),
        num_draws.alias("drawn"),
        F.array().cast("array<long>").alias("taken"),
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, size), without a lookup table or a sort.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_number), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index, swap_or_not)
