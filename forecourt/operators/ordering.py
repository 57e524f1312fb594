"""Skew-resistant window operations and row numbering.

A window partitioned by a key sorts all of that key's rows in one task. These operators can split a key's
rows into blocks along the sort order, such as one per hour. Blocks are processed independently, and only one
or two rows per block are combined in a single task. This requires extra shuffles, so
`apply_with_skew_handling` uses blocks only for hot keys.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from forecourt.session import checkpointed

# `monotonically_increasing_id` stores the row offset in its low bits and the partition ID in its high bits.
ROW_BITS = 33

# `with_balanced_blocks` assigns up to 2^15 rows to each block.
BLOCK_BITS = 15

# Keys with more than this many rows are hot. The threshold rises for large tables to cap the number of hot keys.
CROWDED_ROWS = 10_000
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Running:
    """An aggregate of `value` over the current row and all preceding rows, or all following rows if `backward`."""

    aggregate: Callable[[Column], Column]
    value: Column
    backward: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `block` column that splits sorted rows evenly, even when many rows of a key share a timestamp."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return sorted_df.withColumn(
        "block", shiftright(monotonically_increasing_id(), BLOCK_BITS)
    )


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Column | None], DataFrame],
) -> DataFrame:
    """Apply `transform(df, block)` with balanced blocks for hot keys and without blocks for all other keys.

    `df` is scanned several times, so it should be materialized.
    """
    threshold = max(CROWDED_ROWS, df.count() // MAX_HOT_KEYS)
    hot_keys = broadcast(
        checkpointed(
            df.groupBy(key).count().filter(col("count") > threshold).select(key)
        )
    )
    if hot_keys.isEmpty():
        return transform(df, None)
    hot_df = with_balanced_blocks(df.join(hot_keys, key, "left_semi"), [key], order)
    return transform(df.join(hot_keys, key, "left_anti"), None).unionByName(
        transform(hot_df, col("block")).drop("block")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row, or null for the first row of each key.

    `order` must be unique within a key, and `block` must be non-null and non-decreasing in that order.
    If `block` is None, a regular window is used.
    """
    current = struct(*columns)
    if block is None:
        return df.withColumn(
            "previous", lag(current).over(Window.partitionBy(*keys).orderBy(*order))
        )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(current).over(block_window),
            "_last": lead("_block").over(block_window).isNull(),
        }
    )
    # Group the first and last rows of a key's blocks to lag across boundaries. Interior rows stay partitioned by block.
    is_interior = col("previous").isNotNull() & ~col("_last")
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_block"))
    ).orderBy(*order)
    return lagged_df.withColumn(
        "previous", coalesce("previous", lag(current).over(boundary_window))
    ).drop("_block", "_last")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **aggregates: Running,
) -> DataFrame:
    """Add running sums, minima or maxima per key. See `with_previous` for the requirements on `order` and `block`."""

    def sort_columns(spec: Running, *names: str) -> list[Column]:
        return [desc(name) if spec.backward else asc(name) for name in names]

    def cumulative_agg(spec: Running, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_columns(spec, *order))
        return spec.aggregate(spec.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if block is None:
        return df.withColumns(
            {name: cumulative_agg(spec, *keys) for name, spec in aggregates.items()}
        )

    # Aggregate each block and mark one leader row to represent it.
    block_window = Window.partitionBy(*keys, "_block")
    full_block_window = block_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals_df = df.withColumn("_block", block).withColumns(
        {
            "_leader": F.row_number().over(block_window.orderBy("_block")) == 1,
            **{
                name: spec.aggregate(spec.value).over(full_block_window)
                for name, spec in aggregates.items()
            },
        }
    )

    # Group a key's leader rows to aggregate over preceding blocks. Other rows stay partitioned by block.
    leader_window = Window.partitionBy(*keys, when(~col("_leader"), col("_block")))

    def aggregate_prior_blocks(name: str, spec: Running) -> Column:
        window = leader_window.orderBy(sort_columns(spec, "_block")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return when(col("_leader"), spec.aggregate(col(name)).over(window))

    prefix_df = block_totals_df.withColumns(
        {name: aggregate_prior_blocks(name, spec) for name, spec in aggregates.items()}
    )

    def merge_prefix(name: str, spec: Running) -> Column:
        window = block_window.orderBy(sort_columns(spec, *order))
        prefix = F.max(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return _MERGE_FUNCTIONS[spec.aggregate](
            prefix, cumulative_agg(spec, *keys, "_block")
        )

    return prefix_df.withColumns(
        {name: merge_prefix(name, spec) for name, spec in aggregates.items()}
    ).drop("_block", "_leader")


def number_rows(
    df: DataFrame, name: str, order: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`, sorted by `order` if given and in arbitrary order otherwise.

    Row offsets within each partition are checkpointed so that task retries cannot change them. Only the
    partition sizes are collected to the driver, to compute each partition's starting number.
    """
    ordered_df = df.orderBy(*order) if order else df
    checkpointed_df = checkpointed(
        ordered_df.withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", ROW_BITS).cast("int")
    offset = col("_serial").bitwiseAND((1 << ROW_BITS) - 1)
    sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    partition_starts = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    row_number = (
        from_json(lit(json.dumps(partition_starts)), "array<long>")[partition_id]
        + offset
    )
    return checkpointed_df.select(row_number.alias(name), *df.columns)
