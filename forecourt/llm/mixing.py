"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are aggregated per cell, i.e. per combination of dimension values. Iterative proportional fitting (Deming
and Stephan, 1940) then rescales the cell weights to each dimension's targets in turn until convergence. A cell's
weight is the sampling `rate` of its documents. All steps are DataFrame operations; cells are never collected.

Null is treated as a regular dimension value. Null or negative token counts are treated as zero, and a cell with no
tokens has rate zero. Sampling is deterministic in a row's `doc_id`, token count and cell, so duplicate rows get the
same result and task retries produce the same sample. Empty input produces an empty sample.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.llm.corpus import group_key, join_per_group, unique_column_name
from forecourt.llm.topics import text_profile
from forecourt.operators.frames import skew_join_lookup, with_column_once
from forecourt.session import checkpointed, stored

log = logging.getLogger(__name__)

# Above this cell count, fitting uses distributed joins. Both paths produce the same rates.
MAX_CELLS_IN_ONE_TASK = 100_000


@dataclass(frozen=True)
class MixtureTarget:
    """Target token shares for the values of one dimension.

    Values listed in `shares` get fixed shares. The other values split the remainder in proportion to their token
    counts raised to `exponent`: 1 preserves their proportions and 0 makes them uniform. Shares are then
    normalized to sum to one over the values that have tokens.
    """

    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if any(share < 0 for share in (self.shares or {}).values()):
            raise ValueError(f"Shares must not be negative: {self.shares}.")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: a target per column and the sample size as a fraction of total tokens.

    `max_epochs` caps the expected number of copies of a document. If the cap makes a target infeasible, its cells
    stay at the cap and the sample is smaller than requested. If targets conflict, the last one takes precedence.
    """

    targets: Mapping[str, MixtureTarget]
    token_share: float
    max_epochs: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 50
    seed: int = 0


# Sample 50% of all tokens with a 50% English share, downweighting large sources and topics relative to small ones.
BALANCED_MIXTURE = MixtureConfig(
    {
        "topic": MixtureTarget(exponent=0.9),
        "lang": MixtureTarget({"en": 0.5}, exponent=0.7),
        "source": MixtureTarget(exponent=0.5),
    },
    token_share=0.5,
)


def _with_marginal_total(
    cells: DataFrame, value: str, amount: Column, single_partition: bool
) -> DataFrame:
    """Set `margin` to the sum of `amount` over all cells with the same value in the dimension column `value`."""
    if single_partition:
        # A single task finishes a full iteration faster than Spark can plan one join.
        return cells.coalesce(1).withColumn(
            "margin", F.sum(amount).over(Window.partitionBy(value))
        )
    keyed = cells.drop("margin").withColumn("key", group_key(col(value)))
    return skew_join_lookup(
        keyed, keyed.groupBy("key").agg(F.sum(amount).alias("margin")), ["key"]
    ).drop("key")


def _target_tokens(
    cells: DataFrame, value: str, target: MixtureTarget, budget: float
) -> Column:
    """Return the target token count per dimension value. Expects the current token count in `margin`."""
    shares = target.shares or {}
    share_map = create_map(
        *(lit(part) for name, share in shares.items() for part in (name, float(share)))
    )
    fixed_share = try_element_at(share_map.cast("map<string, double>"), col(value))
    unlisted_weight = when(fixed_share.isNull(), F.pow("margin", target.exponent))
    marginals = cells.groupBy(value).agg(F.sum("tokens").alias("margin"))
    fixed_total, unlisted_total = (
        total or 0.0
        for total in marginals.agg(F.sum(fixed_share), F.sum(unlisted_weight)).first()
    )
    remainder = max(1 - fixed_total, 0.0) if unlisted_total else 0.0
    share = coalesce(
        fixed_share, remainder * try_divide(unlisted_weight, lit(unlisted_total))
    )
    return share * (
        budget / (fixed_total + remainder) if fixed_total + remainder else 0.0
    )


def _rake(
    cells: DataFrame, targets: Mapping[str, MixtureTarget], config: MixtureConfig
) -> DataFrame:
    """Fit a sampling `rate` per cell. `cells` must be materialized, with `tokens` and one column per target."""
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    budget = config.token_share * (total_tokens or 0)
    single_partition = n_cells <= MAX_CELLS_IN_ONE_TASK
    rate = least("weight", lit(float(config.max_epochs)))

    fitted = cells.withColumn("weight", lit(float(config.token_share)))
    for dimension, target in targets.items():
        fitted = _with_marginal_total(
            fitted, dimension, col("tokens"), single_partition
        )
        fitted = fitted.withColumn(
            f"wanted_{dimension}", _target_tokens(cells, dimension, target, budget)
        )
    fitted = checkpointed(fitted)

    for _ in range(config.max_sweeps):
        fitted = fitted.withColumn("before", rate)
        for dimension in targets:
            factor = coalesce(try_divide(f"wanted_{dimension}", "margin"), lit(0.0))
            fitted = _with_marginal_total(
                fitted, dimension, rate * col("tokens"), single_partition
            )
            fitted = fitted.withColumn("weight", col("weight") * factor)
        fitted = checkpointed(fitted)
        token_delta = (
            fitted.agg(F.sum(F.abs(rate - col("before")) * col("tokens"))).first()[0]
            or 0.0
        )
        if token_delta <= config.tolerance * budget:
            break
    else:
        log.warning(
            "The rates had not settled after %d sweeps, so targets may be missed.",
            config.max_sweeps,
        )
    return fitted.withColumn("rate", rate)


def _with_sampling_struct(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column,
    dimensions: list[Column],
    name: str,
) -> DataFrame:
    """Add a struct column `name` with each row's `rate` and `copies`. `dimensions` has one column per target."""
    tokens = greatest(tokens.cast("long"), lit(0))
    targets = {
        f"value_{index}": target for index, target in enumerate(config.targets.values())
    }
    cells = docs.groupBy(
        *(
            dimension.cast("string").alias(column)
            for dimension, column in zip(dimensions, targets)
        )
    )
    cells = stored(
        cells.agg(F.sum(tokens).alias("tokens")).filter(col("tokens") > 0), "cells"
    )

    cell_key = unique_column_name(docs, "cell")
    rates = _rake(cells, targets, config).select(
        group_key(*map(col, targets)).alias(cell_key), col("rate").alias(name)
    )
    joined = join_per_group(
        docs.withColumn(cell_key, group_key(*dimensions)), rates, cell_key
    )
    rate = coalesce(name, lit(0.0))
    uniform_hash = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", tokens, cell_key), 11
    ) / float(1 << 53)
    return joined.withColumn(
        name, struct(rate.alias("rate"), ceil(rate - uniform_hash).alias("copies"))
    ).drop(cell_key)


def with_sample_counts(
    docs: DataFrame,
    config: MixtureConfig = BALANCED_MIXTURE,
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Set `rate` to each row's expected number of copies and `copies` to the number actually sampled.

    `docs` must have `doc_id`, `tokens_col` and each target column. Existing `rate` and `copies` columns are overwritten.
    """
    sampling_col = unique_column_name(docs, "draw")
    sampled = _with_sampling_struct(
        docs,
        config,
        col(tokens_col),
        [col(column) for column in config.targets],
        sampling_col,
    )
    return sampled.withColumns(
        {field: col(sampling_col)[field] for field in ("rate", "copies")}
    ).drop(sampling_col)


def mix_documents(
    docs: DataFrame, config: MixtureConfig = BALANCED_MIXTURE
) -> DataFrame:
    """Return the sampled corpus with one row per sampled copy, preserving the input schema.

    Token counts and the `topic` dimension come from `text_profile`, even if `docs` has columns with those names.
    """
    profile_col = unique_column_name(docs, "profile")
    sampling_col = unique_column_name(docs, "draw")
    profiled = with_column_once(docs, profile_col, text_profile(col("text")))
    dimensions = [
        col(profile_col)["topic"] if column == "topic" else col(column)
        for column in config.targets
    ]
    sampled = _with_sampling_struct(
        profiled, config, col(profile_col)["n_tokens"], dimensions, sampling_col
    )
    copies = explode(array_repeat(lit(True), col(sampling_col)["copies"].cast("int")))
    return sampled.withColumn(sampling_col, copies).drop(profile_col, sampling_col)
