"""Window calculations over skewed groups that may be too large for one Spark task.

One polling task or one shared log can account for a third of a table, and a plain window would sort
all of it in one partition. Instead, sampled rows serve as range boundaries, so each group is split into
slices in proportion to its size, regardless of its value distribution. Windows run per slice, and any
values needed from other slices are supplied separately. Results never depend on the boundaries chosen.

Keys and order columns must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultscope.functions.text import any_of
from faultscope.session import get_shuffle_partitions

SLICE = "slice_number"
SLICE_ROWS_SETTING = "spark.faultscope.sliceRows"

_BOUNDARIES = "slice_cuts"
_POSITION = "slice_position"
_STARTS_SLICE = "starts_slice"
_IS_SPLIT_GROUP = "is_cut_group"
_MAX_BOUNDARY_BITS = 16


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregation over an ordered group.

    ``within`` computes the running value within one slice. ``summarise`` reduces a slice to one value,
    given the rows' sort key; ``fold`` aggregates the summaries of preceding slices; and ``combine``
    merges the within-slice value with that aggregate.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    fold: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` up to and including the current row and any tied rows."""
    return Scan(
        within=lambda window: F.sum(value).over(window),
        summarise=lambda _: F.sum(value),
        fold=F.sum,
        combine=lambda slice_sum, preceding_sum: slice_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def running_count(condition: Column) -> Scan:
    """Build a scan that counts rows matching ``condition`` up to and including the current row."""
    return running_sum(condition.cast("long"))


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarise=lambda _: F.max(value),
        fold=F.max,
        combine=F.greatest,
    )


def last_non_null(value: Column) -> Scan:
    """Build a forward-fill scan for the last non-null ``value`` at or before the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarise=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        fold=lambda summary: F.last(summary, ignorenulls=True),
        combine=F.coalesce,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    look_ahead: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Add a cumulative column for each of ``scans``, partitioned by ``keys`` and sorted by ``order_by``.

    Each column in ``look_ahead`` is added as ``next_<name>``, taken from the group's next row; this
    requires an ordering without ties. Without keys the whole table is one group. ``df`` is read up to
    three times, so materialize it first if it is expensive to compute.
    """
    output_columns = [*df.columns, *(f"next_{name}" for name in look_ahead)]
    if not keys:
        # Always 0, but unlike a literal it isn't optimized away as a join key.
        df = df.withColumn("whole_table", F.pmod(F.hash(*order_by), F.lit(1)))
        keys = ["whole_table"]
    sliced = _assign_slices(df, keys, order_by, F.lit(True))
    window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    window_columns = {name: scan.within(window) for name, scan in scans.items()}
    if look_ahead:
        window_columns |= {
            f"next_{name}": F.lead(name).over(window) for name in look_ahead
        }
        scanned = (
            _add_lookahead_rows(sliced).withColumns(window_columns).filter("lent = 0")
        )
    else:
        scanned = sliced.withColumns(window_columns)
    if scans:
        scanned = scanned.join(
            _aggregate_preceding_slices(sliced, keys, order_by, scans),
            [*keys, SLICE],
            "left",
        )
    return scanned.select(
        *output_columns,
        *(
            scan.combine(F.col(name), F.col(f"earlier_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def with_slice_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, starting_at: Column
) -> DataFrame:
    """Add the ``SLICE`` column, splitting large groups only before rows that match ``starting_at``."""
    return _assign_slices(df, keys, order_by, starting_at).drop(
        _STARTS_SLICE, _IS_SPLIT_GROUP
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit to each input partition before it shuffles, so groups may be of any size.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= limit)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], may_start_slice: Column
) -> DataFrame:
    """Assign each row a slice number: the count of its group's boundaries at or before it."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(128 * num_partitions)))
    boundary_bits = min((8 * num_partitions).bit_length(), _MAX_BOUNDARY_BITS)
    sort_key = F.struct(*order_by)
    sample_hash = F.xxhash64(*keys, *order_by)

    # Spark would infer this filter for only one branch of the plan, which would prevent shuffle reuse.
    df = df.filter(~any_of([F.col(key).isNull() for key in keys]))
    # Hash-based sampling is deterministic across retries, and the limit bounds the broadcast size.
    boundaries = (
        df.filter((sample_hash % rows_per_slice == 0) & may_start_slice)
        .select(*keys, *order_by)
        .orderBy(sample_hash, *keys, *order_by)
        .limit(2**boundary_bits - 1)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(sort_key)).alias(_BOUNDARIES))
    )
    df = df.join(F.broadcast(boundaries), list(keys), "left").withColumns(
        {SLICE: F.lit(0), _POSITION: sort_key}
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for step in (2**bit for bit in reversed(range(boundary_bits))):
        reached_boundary = f"get({_BOUNDARIES}, {SLICE} + {step - 1}) <= {_POSITION}"
        df = df.withColumn(
            SLICE, F.expr(f"{SLICE} + IF({reached_boundary}, {step}, 0)")
        )
    flags = {
        _STARTS_SLICE: F.expr(f"get({_BOUNDARIES}, {SLICE} - 1) = {_POSITION}"),
        _IS_SPLIT_GROUP: F.col(_BOUNDARIES).isNotNull(),
    }
    return df.withColumns(flags).drop(_BOUNDARIES, _POSITION)


def _add_lookahead_rows(sliced: DataFrame) -> DataFrame:
    """Copy the first row of each slice to the end of the previous slice, flagged with ``lent = 1``."""
    slice_offsets = F.when(F.col(_STARTS_SLICE), F.lit([0, 1])).otherwise(F.lit([0]))
    return sliced.withColumn("lent", F.explode(slice_offsets)).withColumn(
        SLICE, F.col(SLICE) - F.col("lent")
    )


def _aggregate_preceding_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """For each slice of a split group, aggregate every scan over the preceding slices."""
    sort_key = F.struct(*order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.filter(_IS_SPLIT_GROUP)
        .groupBy(*keys, SLICE)
        .agg(*(scan.summarise(sort_key).alias(name) for name, scan in scans.items()))
        .select(
            *keys,
            SLICE,
            *(
                scan.fold(name).over(preceding_window).alias(f"earlier_{name}")
                for name, scan in scans.items()
            ),
        )
    )
