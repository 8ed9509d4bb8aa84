"""Skew-safe running aggregates over rows that are ordered within each key.

A plain window sends all rows of a key to one task. ``OrderedFrame`` instead splits each hot key into chunks of
consecutive rows. A running aggregate is computed over a window within each chunk, then merged with the partial
aggregates of the key's other chunks, which take one row per chunk. Other keys are never split, and without
hot keys the query plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spoolway.folders import pinned
from spoolway.functions.paths import ColumnOrName
from spoolway.operators.chunks import (
    CHUNK_COLUMN,
    ChunkBoundaries,
    find_chunk_boundaries,
)
from spoolway.settings import is_small


class RunningAggregate(NamedTuple):
    """The stages of a running aggregate: within-chunk window, per-chunk aggregate, cross-chunk window and merge."""

    inside: Callable[[WindowSpec], Column]
    of_chunk: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, str], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(column: ColumnOrName) -> RunningAggregate:
    """Sum a non-null column up to and including the current row."""
    return RunningAggregate(
        lambda window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda position: F.sum(column),
        lambda name, window: F.sum(name).over(_preceding_rows(window)),
        lambda within_chunk, cross_chunk: F.expr(
            f"{within_chunk} + coalesce({cross_chunk}, 0)"
        ),
    )


def count(condition: Column | None = None) -> RunningAggregate:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def preceding_max(column: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the preceding rows, excluding the current row."""
    return RunningAggregate(
        lambda window: F.max(column).over(_preceding_rows(window)),
        lambda position: F.max(column),
        lambda name, window: F.max(name).over(_preceding_rows(window)),
        F.greatest,
    )


def previous_value(column: ColumnOrName) -> RunningAggregate:
    """Take the last non-null value before the current row."""
    return RunningAggregate(
        lambda window: F.last(column, ignorenulls=True).over(_preceding_rows(window)),
        lambda position: F.max_by(column, F.when(F.isnotnull(column), position)),
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        F.coalesce,
    )


def next_value(column: ColumnOrName) -> RunningAggregate:
    """Take the next row's value of a non-null column, or null on the last row of a key."""
    return RunningAggregate(
        lambda window: F.lead(column).over(window),
        lambda position: F.min_by(column, position),
        lambda name, window: F.lead(name).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame logically partitioned by the ``keys`` columns and ordered by the ``order`` columns.

    If there are hot keys, ``cuts`` holds their chunk boundaries and the rows have a ``_chunk`` column. The optional
    ``outline`` is a narrow, materialized projection of the hot keys' rows, used for cross-chunk aggregates.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: ChunkBoundaries | None = None
    outline: OrderedFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        drop_repeats: bool = False,
        weight: Column | None = None,
        pin: bool = False,
        outline: Sequence[str] | None = None,
    ) -> OrderedFrame:
        """Sample ``df`` to detect hot keys and split them into chunks.

        ``drop_repeats`` deduplicates on the key and order columns; without it, rows must already be unique on
        them. ``weight`` is a row's processing cost relative to a typical row. ``pin`` materializes a large input
        first, for when recomputing it costs more than reading it back. ``outline`` lists all additional columns
        that running aggregates and boundaries depend on, so that the rest are read and shuffled only once.
        """
        frame = cls(df, tuple(keys), tuple(order_by))
        if not is_small(df):
            df = pinned(df) if pin else df
            boundaries = find_chunk_boundaries(df, keys, order_by, weight)
            if boundaries and boundaries.has_hot_row and drop_repeats:
                # Duplicates of a row cannot span chunks, but partial aggregation collapses them before the shuffle.
                df = df.dropDuplicates([*keys, *order_by])
                drop_repeats = False
            frame = replace(frame, cuts=boundaries).like(df)
            if boundaries and outline is not None:
                frame = replace(
                    frame, outline=frame._stored_outline(outline, drop_repeats)
                )
        return frame._without_repeats() if drop_repeats else frame

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    @property
    def groups(self) -> tuple[str, ...]:
        """The partitioning columns: the keys, plus the chunk column if any key is split."""
        return (CHUNK_COLUMN, *self.keys) if self.is_split else self.keys

    def position(self) -> Column:
        """Return the sort key as a single column: the order column, or a struct if there are several."""
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])

    def like(self, df: DataFrame) -> OrderedFrame:
        """Apply this frame's keys, ordering and chunk boundaries to ``df`` without resampling."""
        return replace(
            self, rows=self.cuts.assign(df) if self.is_split else df, outline=None
        )

    def where(self, condition: Column | str) -> OrderedFrame:
        return replace(
            self,
            rows=self.rows.where(condition),
            outline=self.outline and self.outline.where(condition),
        )

    def with_columns(self, **columns: Column | str) -> OrderedFrame:
        """Add or replace columns. Strings are parsed as SQL expressions."""
        columns = {
            name: F.expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
        outline = self.outline and self.outline.with_columns(**columns)
        return replace(self, rows=self.rows.withColumns(columns), outline=outline)

    def hot_part(self) -> OrderedFrame:
        """Return the hot keys' rows, using the narrow ``outline`` projection if available."""
        return self.outline or self.where(self.cuts.is_hot)

    def running(self, **aggs: RunningAggregate) -> OrderedFrame:
        """Add running aggregates as columns. Successive calls share one shuffle and one sort."""
        prefixed_aggs = {f"_{name}": agg for name, agg in aggs.items()}
        return self._with_running(
            aggs, self._across_chunks(prefixed_aggs) if self.is_split else None
        )

    def arranged(self, *columns: str) -> DataFrame:
        """Repartition by chunk and key, sort within partitions and select ``columns``."""
        sorted_df = self.rows.repartition(*self.groups).sortWithinPartitions(
            *self.groups, *self.order
        )
        return sorted_df.select(*dict.fromkeys(columns))

    def result(self) -> DataFrame:
        return self.rows.drop(CHUNK_COLUMN)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def _with_running(
        self, aggs: dict[str, RunningAggregate], cross_chunk_df: DataFrame | None
    ) -> OrderedFrame:
        window = self._window()
        df = self.rows.repartition(*self.groups)
        df = df.withColumns({name: agg.inside(window) for name, agg in aggs.items()})
        if cross_chunk_df is not None:
            df = (
                join_per_chunk(df, cross_chunk_df)
                .withColumns(
                    {name: agg.merge(name, f"_{name}") for name, agg in aggs.items()}
                )
                .drop(*(f"_{name}" for name in aggs))
            )
        return replace(
            self,
            rows=df,
            outline=self.outline and self.outline._with_running(aggs, cross_chunk_df),
        )

    def _stored_outline(
        self, columns: Sequence[str], drop_repeats: bool
    ) -> OrderedFrame:
        """Materialize the hot keys' partitioning, order and given columns, filling the other columns with nulls."""
        names = list(dict.fromkeys([*self.groups, *self.order, *columns]))
        projected = replace(self, rows=self.hot_part().rows.select(names))
        materialized_df = pinned(
            (projected._without_repeats() if drop_repeats else projected).rows
        )
        nulls = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.rows.schema
            if field.name not in names
        }
        return replace(self, rows=materialized_df.withColumns(nulls))

    def _across_chunks(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the cross-chunk aggregates, one row per chunk. Only hot keys are read."""
        chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)
        return pinned(
            self.hot_part()
            .rows.groupBy(*self.groups)
            .agg(
                *(
                    agg.of_chunk(self.position()).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .select(
                CHUNK_COLUMN,
                *(
                    agg.across(name, chunk_window).alias(name)
                    for name, agg in aggs.items()
                ),
            )
        )

    def _without_repeats(self) -> OrderedFrame:
        position = self.position()
        is_duplicate = F.equal_null(position, F.lag(position).over(self._window()))
        flagged_df = self.rows.repartition(*self.groups).withColumn(
            "_is_repeat", is_duplicate
        )
        return replace(self, rows=flagged_df.where("NOT _is_repeat").drop("_is_repeat"))


def join_per_chunk(df: DataFrame, per_chunk_df: DataFrame) -> DataFrame:
    """Left join a table with one row per chunk. It has at most ``MAX_CHUNKS`` rows, so it is broadcast."""
    return df.join(F.broadcast(per_chunk_df), CHUNK_COLUMN, "left")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return (
        OrderedFrame.of(df, keys, order_by, pin=True)
        .running(**{output_col: count()})
        .result()
    )


def mark_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag that is true on the last row of each key."""
    frame = OrderedFrame.of(df, keys, order_by, pin=True).running(
        **{output_col: next_value(F.struct(*order_by))}
    )
    return frame.result().withColumn(output_col, F.isnull(output_col))


def assign_range_bucket(df: DataFrame, sort_key: Column, num_buckets: int) -> Column:
    """Assign roughly equal-sized buckets in ascending ``sort_key`` order. Equal values share a bucket."""
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    bounds = (
        df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(((sort_key > bound).cast("int") for bound in bounds or ()), F.lit(0))
