"""Lag, lead and streak detection over each key's ordered rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    dense_rank,
    desc,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from fareflow.functions.clock import time_slot

BUCKET_DURATION = timedelta(minutes=1)

HOT_KEY_THRESHOLD = 20_000
MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 1 / 200


def hot_values(df: DataFrame, column: str) -> list:
    """Return the values estimated by sampling to occur in at least ``HOT_KEY_THRESHOLD`` rows.

    Only the ``MAX_HOT_KEYS`` most frequent are returned, so a value cut off by that limit accounts
    for at most ``1 / MAX_HOT_KEYS`` of the rows. The list is approximate: use it to choose a query
    plan, never to determine a result.
    """
    counts = (
        df.select(column)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(column)
        .count()
    )
    hot_keys = counts.filter(
        col("count") >= HOT_KEY_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row[column] for row in hot_keys.take(MAX_HOT_KEYS)]


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    wrap: bool = False,
    slices: Sequence[Column] | None = None,
    hot: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with columns from adjacent rows of the same key.

    Equivalent to ``lag`` and ``lead`` partitioned by key, but no task processes an entire hot key.
    The first window finds neighbours within buckets of the key. Each later window combines only
    the boundary rows of the buckets to fill in their missing neighbours, leaving interior rows
    distributed. Keys for which ``hot`` is false use a single window; by default all keys are
    treated as hot.

    ``order_by`` must be unique within a key. ``slices`` lists bucket expressions from fine to
    coarse, each of which must split the ordering into contiguous ranges. It defaults to one-minute
    buckets of the first ordering column, a timestamp without time zone. A struct is null where
    there is no adjacent row; with ``wrap``, a key's first row follows its last.
    """

    def build_lag_lead_exprs(
        window: WindowSpec, is_first_pass: bool, wrap_around: bool
    ) -> dict[str, Column]:
        candidates = {}
        if previous:
            candidates["previous"] = [lag(struct(*previous)).over(window)]
        if following:
            lead_struct = struct(*following)
            wrap_fallback = [first(lead_struct).over(window)] if wrap_around else []
            candidates["following"] = [lead(lead_struct).over(window), *wrap_fallback]
        return {
            name: coalesce(*exprs) if is_first_pass else coalesce(name, *exprs)
            for name, exprs in candidates.items()
        }

    def apply_windows(subset: DataFrame, bucket_exprs: Sequence[Column]) -> DataFrame:
        salt_cols = []
        for bucket_expr in bucket_exprs:
            window = Window.partitionBy("_slice", *keys, *salt_cols).orderBy(*order_by)
            is_interior = lag(lit(True)).over(window) & lead(lit(True)).over(window)
            salt = coalesce(*salt_cols, when(is_interior, xxhash64("_slice")))
            new_cols = {
                **build_lag_lead_exprs(window, not salt_cols, False),
                "_settled_in": salt,
            }
            subset = subset.withColumn("_slice", bucket_expr).withColumns(new_cols)
            salt_cols = ["_settled_in"]
        key_window = Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        return subset.withColumns(
            build_lag_lead_exprs(key_window, not salt_cols, wrap)
        ).drop("_slice", *salt_cols)

    if slices is None:
        slices = [time_slot(col(order_by[0]), BUCKET_DURATION)]
    if hot is None:
        return apply_windows(df, slices)
    return apply_windows(df.filter(~hot), []).unionByName(
        apply_windows(df.filter(hot), slices)
    )


def date_streak_id(keys: Sequence[str], date_col: str) -> Column:
    """Return an ID for each run of consecutive dates within a key (gaps and islands).

    The window covers the entire key, so apply it to rows already aggregated by day.
    """
    return date_sub(
        date_col, dense_rank().over(Window.partitionBy(*keys).orderBy(date_col))
    )
