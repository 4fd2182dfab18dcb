"""Per-key change tracking across the full history of a snapshot table.

The snapshot date is expected in a `date` column. Window functions run only over *states* (one row
per key and date) or over a key's distinct date spans. Window partition size is therefore bounded by
the number of dates, even for hot keys.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode_outer,
    get,
    inline,
    lag,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snaplake.operators.skew import get_shuffle_partitions, splittable_join
from snaplake.operators.snapshots import get_min_row_per_key
from snaplake.workspace import materialize

Adjacency = Literal["same_month", "calendar", "snapshot"]

# Columns that link a row's snapshot date to the previous and next ones.
CALENDAR_COLUMNS = ("date", "previous_date", "next_date")

# Maximum snapshots per span (at most 64). Bounds a key's span count regardless of its row count.
SPAN_LENGTH = 32


def _date_ordered_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per distinct `date`, with its `position`, `previous_date` and `next_date`."""
    dates_df = df.agg(sort_array(collect_set("date")).alias("days"))
    position = col("position")
    return dates_df.select("days", posexplode("days").alias("position", "date")).select(
        "date",
        "position",
        get("days", position - 1).alias("previous_date"),
        get("days", position + 1).alias("next_date"),
    )


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join the calendar on `date`, dropping rows whose date is not in it.

    A calendar has at most one row per date, so it is safe to broadcast.
    """
    return df.join(broadcast(calendar), "date")


def compact_daily_states(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Apply `get_min_row_per_key` per key and date, omitting most dates on which nothing changed.

    A state is valid from `date` (inclusive) to `next_date` (exclusive). Calendar columns are set
    per key, so `build_transitions` and `build_version_history` find the same changes as they would
    on the uncompacted history.

    Most rows in a full-snapshot table repeat the previous day, so identical rows in consecutive
    snapshots are shuffled as a single *span*. Among a key's spans over the same snapshots, only the
    minimum can be selected. Dropping the rest before repartitioning by key limits hot-key skew.
    """
    spans = _collapse_to_spans(join_calendar(df, calendar), [*keys, *columns])
    split_spans = _split_overlapping_spans(
        get_min_row_per_key(spans, [*keys, "_first", "_last"], columns), keys
    )
    start_dates = calendar.select(
        col("position").alias("_first"), "date", "previous_date"
    )
    end_dates = calendar.select(col("position").alias("_last"), "next_date")
    dated_spans = split_spans.join(broadcast(start_dates), "_first").join(
        broadcast(end_dates), "_last"
    )
    window = _date_ordered_window(keys)
    adjacent_state_date = when(
        lag("next_date").over(window) == col("date"), lag("date").over(window)
    )
    states = get_min_row_per_key(dated_spans, [*keys, *CALENDAR_COLUMNS], columns)
    return states.withColumn(
        "previous_date", coalesce(adjacent_state_date, "previous_date")
    )


def _collapse_to_spans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct value of `columns` and run of positions, `_first` to `_last`.

    Positions are aggregated into a bitmask. With `collect_set`, Spark would sort two copies of each
    row, which takes more time and memory.
    """
    offset = col("position") % SPAN_LENGTH
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), offset)).alias(
        "_flags"
    )
    blocks = df.groupBy(*columns, (col("position") - offset).alias("_block")).agg(
        bitmask
    )
    block_positions = sequence("_block", col("_block") + SPAN_LENGTH - 1)
    positions_df = blocks.withColumn(
        "_held", F.filter(block_positions, lambda _, i: bit_get("_flags", i) == 1)
    )
    run_starts = array_except("_held", transform("_held", lambda pos: pos + 1))
    run_ends = array_except("_held", transform("_held", lambda pos: pos - 1))
    return positions_df.select(
        *columns, inline(arrays_zip(run_starts, run_ends)).alias("_first", "_last")
    )


def _split_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode spans that overlap another span of the same key into single-snapshot spans."""
    first, last = col("_first"), col("_last")
    window = Window.partitionBy(*keys).orderBy(first, last)
    max_previous_end = F.max(last).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end >= first) | (lead(first).over(window) <= last)
    flagged_spans = spans.repartition(get_shuffle_partitions(spans), *keys).withColumn(
        "_overlaps", overlaps
    )
    exploded_position = explode_outer(when(col("_overlaps"), sequence(first, last)))
    return flagged_spans.withColumn("_single", exploded_position).withColumns(
        {"_first": coalesce("_single", first), "_last": coalesce("_single", last)}
    )


def with_previous_values(
    states: DataFrame, keys: Sequence[str], **columns: str
) -> DataFrame:
    """Add lagged columns from each key's most recent earlier date, e.g. `prev_count="row_count"`."""
    return states.withColumns(
        {
            name: lag(column).over(_date_ordered_window(keys))
            for name, column in columns.items()
        }
    )


def build_transitions(
    states: DataFrame, keys: Sequence[str], state: Column
) -> DataFrame:
    """Pair each key's state in a snapshot with its state in the previous snapshot.

    `states` must include `previous_date` and `next_date`, and `state` must never be null. The
    result has the keys, the later `date`, `before` and `after` (null where the key is absent), and
    `seen_before`. A single window gives the same result as a full outer join of every pair of
    consecutive snapshots.
    """
    window = _date_ordered_window(keys)
    history = states.select(*keys, *CALENDAR_COLUMNS, state.alias("state"))
    history = history.withColumns(
        {
            "last_seen": lag("date").over(window),
            "last_state": lag("state").over(window),
            "next_seen": lead("date").over(window),
        }
    )
    current_transition = struct(
        col("date"),
        when(col("last_seen") == col("previous_date"), col("last_state")).alias(
            "before"
        ),
        col("state").alias("after"),
        col("last_seen").isNotNull().alias("seen_before"),
    )
    removal_transition = struct(
        col("next_date").alias("date"),
        col("state").alias("before"),
        lit(None).alias("after"),
        lit(True).alias("seen_before"),
    )
    transitions = array(
        when(col("previous_date").isNotNull(), current_transition),
        when(~col("next_seen").eqNullSafe(col("next_date")), removal_transition),
    )
    return history.select(*keys, inline(transitions)).filter(col("date").isNotNull())


def filter_changed(transitions: DataFrame) -> DataFrame:
    """Keep the transitions where `before` and `after` differ, using a null-safe comparison."""
    return transitions.filter(~col("before").eqNullSafe(col("after")))


def classify_change(
    added: str = "ADDED", removed: str = "REMOVED", changed: str = "CHANGED"
) -> Column:
    """Return a `change` column with the change type of a transition whose states differ."""
    change_type = when(col("before").isNull(), added).when(
        col("after").isNull(), removed
    )
    return change_type.otherwise(changed).alias("change")


def build_version_history(
    states: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive snapshots with the same values into SCD Type 2 versions.

    Each row has a 1-based `version`, `valid_from` and an exclusive `valid_to`, which is null if the
    version is still current in the latest snapshot.
    """
    window = _date_ordered_window(keys)
    state = struct(*columns)
    is_same_version = (lag("date").over(window) == col("previous_date")) & (
        lag(state).over(window).eqNullSafe(state)
    )
    flagged_states = states.withColumn("_starts", when(is_same_version, 0).otherwise(1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versioned_states = flagged_states.select(
        *keys,
        F.sum("_starts").over(running_window).cast("int").alias("version"),
        *columns,
        F.max(when(col("_starts") == 1, col("date")))
        .over(running_window)
        .alias("valid_from"),
        col("next_date").alias("valid_to"),
        (lead("_starts", default=1).over(window) == 1).alias("_ends"),
    )
    return versioned_states.filter("_ends").drop("_ends")


def find_snapshot_gaps(
    states: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Find the runs of snapshots in which a key is missing after its first appearance.

    Returns the keys with `missing_from`, `missing_to`, `snapshots_missed`, `last_seen` and
    `still_missing`.
    """
    global_window = Window.partitionBy()
    # A gap ends when the key reappears, or else one position past the end of the calendar.
    end_sentinel = struct(
        (F.max("position").over(global_window) + 1).alias("position"),
        F.max("date").over(global_window).alias("previous_date"),
    )
    dated_states = join_calendar(
        states, calendar.withColumn("past_the_end", end_sentinel)
    )
    next_appearance = lead(struct("position", "previous_date")).over(
        _date_ordered_window(keys)
    )
    gap_end = coalesce("comeback", "past_the_end")
    gaps = dated_states.withColumn("comeback", next_appearance).select(
        *keys,
        col("next_date").alias("missing_from"),
        gap_end["previous_date"].alias("missing_to"),
        (gap_end["position"] - col("position") - 1)
        .cast("long")
        .alias("snapshots_missed"),
        col("date").alias("last_seen"),
        col("comeback").isNull().alias("still_missing"),
    )
    return gaps.filter(col("snapshots_missed") > 0)


def drop_unchanged_days(
    df: DataFrame, keys: Sequence[str], content_column: str, last_by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows for the dates on which a key's content may differ from its previous appearance.

    Calendar columns are set per key from the retained dates, so `build_transitions` finds the same
    changes as it would on the full history. Keys that never change are dropped. Most rows in a
    full-snapshot table repeat the previous day, and detecting them by hash avoids unpacking
    `content_column`.

    If `last_by` is given, only the rows with the greatest values in those columns are considered
    for each key and date.
    """
    # The hash skips nulls in nested values, so also hash the string form, which includes them.
    content_hash = xxhash64(content_column, col(content_column).cast("string"))
    daily_keys = [*keys, "date", *last_by]
    daily_hashes = df.withColumn("digest", content_hash).groupBy(*daily_keys)
    daily_hashes = daily_hashes.agg(
        when(F.min("digest") == F.max("digest"), F.min("digest")).alias("sole")
    )
    if last_by:
        latest = F.max(struct(*last_by, "sole")).alias("last")
        daily_hashes = (
            daily_hashes.groupBy(*keys, "date")
            .agg(latest)
            .select(*keys, "date", "last.*")
        )
    window = _date_ordered_window(keys)
    is_unchanged = col("sole") == lag("sole").over(window)
    changed_days = daily_hashes.withColumn("repeats", is_unchanged).filter(
        ~col("repeats").eqNullSafe(True)
    )
    calendar = changed_days.select(
        *daily_keys,
        lag("date").over(window).alias("previous_date"),
        lead("date").over(window).alias("next_date"),
    ).filter(coalesce("previous_date", "next_date").isNotNull())
    return splittable_join(df, materialize(calendar, "changed-days"), daily_keys)


def find_drifted_pairs(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    adjacency: Adjacency = "same_month",
    null_safe: bool = False,
) -> DataFrame:
    """Find rows whose `column` differs from that of rows with the same key on the previous day.

    Each row is returned once per differing `old_value`, with `copies` counting the previous day's
    rows that had that value. `adjacency` defines the previous day: the previous calendar day within
    the `same_month`, the previous `calendar` day, or the previous `snapshot`. Changes to or from
    null are included only if `null_safe` is set.
    """
    previous_df = df.groupBy(*keys, "date", col(column).alias("old_value"))
    previous_df = previous_df.agg(count("*").alias("copies"))
    if adjacency == "snapshot":
        previous_df = join_calendar(previous_df, build_snapshot_calendar(df))
        next_date = col("next_date")
    elif adjacency == "calendar":
        next_date = date_add("date", 1)
    elif adjacency == "same_month":
        next_date = when(col("date") < last_day("date"), date_add("date", 1))
    else:
        raise ValueError(f"Unknown adjacency: {adjacency!r}")
    previous_df = previous_df.select(
        *keys, next_date.alias("date"), "old_value", "copies"
    )
    old_value = col("old_value")
    new_value = col(column)
    has_changed = (
        ~old_value.eqNullSafe(new_value) if null_safe else old_value != new_value
    )
    return splittable_join(df, previous_df, [*keys, "date"]).filter(has_changed)
