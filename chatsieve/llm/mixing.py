"""Mixing document sources to target weights by repeating documents."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import read_table

SEED = 17
# A mean above this is drawn as the sum of several draws with a smaller mean.
LARGEST_MEAN = 64.0
# Equal parts of all registered sources.
TARGET_WEIGHTS = {f"src{i}": 1.0 for i in range(20)}


def poisson_steps(mean: float) -> list[float]:
    """The distribution function of a Poisson variable at 0, 1, 2, ..., up to
    where it is 1 in double precision."""
    steps, total, log_term, k = [], 0.0, -mean, 0
    while k < mean or total < 1 - 1e-15 and math.exp(log_term) > 1e-18:
        total += math.exp(log_term)
        steps.append(min(total, 1.0))
        k += 1
        log_term += math.log(mean / k) if mean else -math.inf
    return steps


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns: the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def poisson_draw(mean: float, *key: Column) -> Column:
    """A Poisson number of the given mean from a hash of ``key``.

    It inverts the distribution function.  The steps of that function stand in
    the plan, so a large mean is split into draws whose sum has the same
    distribution.
    """
    if not mean:
        return F.lit(0)
    draws = max(1, math.ceil(mean / LARGEST_MEAN))
    steps = F.array(*map(F.lit, poisson_steps(mean / draws)))
    if draws == 1:
        point = uniform(*key)
        return F.size(F.filter(steps, lambda p: p <= point))
    return F.aggregate(F.sequence(F.lit(1), F.lit(draws)), F.lit(0), lambda total, i: total + F.size(
        F.filter(steps, lambda p: p <= uniform(i, *key))))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], rest: float) -> dict[str | None, float]:
    """How often each source's documents must appear on average, so that its
    share of all characters is its weight and the total stays the same.

    Sources without a weight form one further group (key None) of weight
    ``rest``.  There are no more groups than weights given, plus one.
    """
    sizes = {row[0]: row[1] for row in docs.groupBy(group_of(weights)).agg(
        F.sum(F.char_length("text"))).collect()}
    wanted = {group: weights.get(group, rest) for group, size in sizes.items() if size}
    total, parts = sum(sizes[g] for g in wanted), sum(wanted.values())
    return {group: total * weight / parts / sizes[group] if parts else 0.0 for group, weight in wanted.items()}


def group_of(weights: Mapping[str, float]) -> Column:
    return F.when(F.col("source").isin(*weights), F.col("source"))


def mix(docs: DataFrame, weights: Mapping[str, float], rest: float = 1.0, seed: int = SEED) -> DataFrame:
    """All columns of ``docs`` plus ``copy`` (from 1; ``copy_`` and so on where
    that name is taken), in a random order over all partitions.

    A document's number of copies inverts the Poisson distribution of its
    source's mean rate at a hash of its id and text.  It is thus the same in
    every run, and equal for repeated rows.  Texts that are null or empty have no
    size and appear as often as the others of their source; a source with such
    texts only is left out.
    """
    rates = repetition_rates(docs, weights, rest)
    group = group_of(weights)
    copies = F.lit(0)
    for name, rate in rates.items():
        drawn = poisson_draw(rate, F.lit(seed), F.col("doc_id"), F.col("text"))
        copies = F.when(group.eqNullSafe(F.lit(name)), drawn).otherwise(copies)
    name = "copy"
    while name in docs.columns:
        name += "_"
    repeated = (docs.withColumn("__copies", copies).where("__copies > 0")
                .withColumn(name, F.explode(F.sequence(F.lit(1), "__copies"))).drop("__copies"))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col(name), F.col("text"))
    return (repeated.withColumn("__place", place).repartition("__place")
            .sortWithinPartitions("__place").drop("__place"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated so that every source has an equal part."""
    return mix(read_table(spark, folder, "documents"), TARGET_WEIGHTS)
