"""Running aggregates over ordered groups of any size.

A regular window sends a whole group to one task. Here rows are range-partitioned by the group and sort keys,
which splits a skewed group across partitions. Each partition is scanned independently, then joined to one
summary row per group and partition that holds the carry-over from the group's other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from popstrata.operators.combine import lookup_join
from popstrata.session import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the preceding rows. Acts as ``lag`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over the following rows. Acts as ``lead`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def _sort_keys(order_cols: Sequence[str], reverse: bool = False) -> list[Column]:
    return [
        (desc if name.startswith("-") != reverse else asc)(name.lstrip("-"))
        for name in order_cols
    ]


def _one_sided_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    # Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time, so reverse the sort order instead.
    window = Window.partitionBy(*partition_cols).orderBy(
        *_sort_keys(order_cols, reverse=looks_ahead)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


class OrderedGroups:
    """``rows`` grouped on ``by`` and sorted on ``order_cols``, where ``-name`` means descending.

    ``order_cols`` must be unique within a group, since ties can't be split across partitions. The partitions are
    checkpointed because their range boundaries are sampled and must be the same for every consumer. Reuse the
    ``rows`` attribute for other aggregations of the same data to avoid recomputation.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order_cols: Sequence[str]):
        self._by = list(by)
        self._order = list(order_cols)
        self._columns = rows.columns
        partitioned = rows.repartitionByRange(*by, *_sort_keys(order_cols)).withColumn(
            "_slice", spark_partition_id()
        )
        self.rows = checkpoint(partitioned)

    def scan(self, **measures: RunningAggregate) -> DataFrame:
        """Return the rows with an additional column for each named running aggregate."""
        partition_cols = [*self._by, "_slice"]
        local_aggs = {
            name: measure.aggregate(measure.value).over(
                _one_sided_window(partition_cols, self._order, measure.looks_ahead)
            )
            for name, measure in measures.items()
        }
        merged_aggs = [
            measure.merge(col(name), col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ]
        # Safe to broadcast: only a partition's first and last groups can extend beyond it, so at most two rows each.
        carries = broadcast(self._carries(measures))
        return lookup_join(
            self.rows.withColumns(local_aggs), carries, partition_cols
        ).select(*self._columns, *merged_aggs)

    def _carries(self, measures: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-over into each partition for groups that span multiple partitions."""
        summaries = self.rows.groupBy(*self._by, "_slice").agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        carry_exprs = [
            measure.aggregate(col(name))
            .over(_one_sided_window(self._by, ["_slice"], measure.looks_ahead))
            .alias(f"_carry_{name}")
            for name, measure in measures.items()
        ]
        spans_partitions = count("*").over(Window.partitionBy(*self._by)) > 1
        return (
            summaries.select(
                *self._by, "_slice", *carry_exprs, spans_partitions.alias("_is_cut")
            )
            .filter("_is_cut")
            .drop("_is_cut")
        )
