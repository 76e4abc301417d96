"""Incrementally maintain the report's viewer counts and gender and age shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count_if, get
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.bits import count_per_bit
from showtally.operators.concurrency import run_concurrently
from showtally.operators.joins import filter_possible_matches
from showtally.operators.lineage import materialize
from showtally.plans.audience.plays import (
    attach_titles,
    filter_qualified_plays,
    aggregate_title_viewers,
)
from showtally.plans.audience.profiles import DEMOGRAPHIC_CELLS, attach_segment_mask
from showtally.plans.audience.report import SHARE_COLUMNS, with_shares
from showtally.plans.audience.window import ReportWindow
from showtally.sources.store import Draft, Store
from showtally.streaming.runner import start_stream

SHARES_TABLE = "shares"
_COUNTED_TABLE = "counted_viewers"
_COUNTS_TABLE = "cell_counts"
_VIEWER_KEY = ["title", "user_no"]
_COUNTED_SCHEMA = "title string, user_no long, mask long"
_COUNTS_SCHEMA = "title string, total_uv long, known_uv long, cell_uv array<long>"


def _get_uncounted_viewers(viewers: DataFrame, counted_viewers: DataFrame) -> DataFrame:
    """Return viewers who are `new` or have uncounted demographic cells.

    The returned `mask` contains only the uncounted cells.
    """
    previous_masks = counted_viewers.groupBy(*_VIEWER_KEY).agg(
        bit_or("mask").alias("before")
    )
    return (
        viewers.join(previous_masks, _VIEWER_KEY, "left")
        .selectExpr(
            *_VIEWER_KEY, "mask & ~coalesce(before, 0) AS mask", "before IS NULL AS new"
        )
        .filter("new OR mask <> 0")
    )


def _add_to_counts(counts: DataFrame, uncounted_viewers: DataFrame) -> DataFrame:
    """Add uncounted viewers to the running `cell_counts` totals.

    `known_uv` may double-count a viewer; it is only used to check for a nonzero count.
    """
    increments = uncounted_viewers.groupBy("title").agg(
        count_if("new").alias("total_uv"),
        count_if(col("mask") != 0).alias("known_uv"),
        count_per_bit("mask", len(DEMOGRAPHIC_CELLS)).alias("cell_uv"),
    )
    cell_totals = array(
        *[F.sum(get("cell_uv", cell)) for cell in range(len(DEMOGRAPHIC_CELLS))]
    )
    return (
        counts.unionByName(increments)
        .groupBy("title")
        .agg(
            F.sum("total_uv").alias("total_uv"),
            F.sum("known_uv").alias("known_uv"),
            cell_totals.alias("cell_uv"),
        )
    )


def stream_shares(
    log: DataFrame,
    redirects: DataFrame,
    content: DataFrame,
    profiles: DataFrame,
    window: ReportWindow,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact demographic shares for the report window, regardless of log arrival order.

    The store tracks the demographic cells in which each viewer has been counted. Each batch adds
    only its delta to the per-title counts, so earlier log rows are never reread. Profiles and
    counted viewers are prefiltered by the batch's keys before any aggregation or shuffle.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        plays = attach_titles(
            filter_qualified_plays(batch_df, window), redirects, content
        )
        viewers = materialize(aggregate_title_viewers(plays))
        viewer_masks = attach_segment_mask(
            viewers, filter_possible_matches(profiles, viewers, ["user_no"]), window
        )
        counted_viewers = draft.base.read(_COUNTED_TABLE, _COUNTED_SCHEMA)
        counted_viewers = filter_possible_matches(counted_viewers, viewers, _VIEWER_KEY)
        uncounted_viewers = materialize(
            _get_uncounted_viewers(viewer_masks, counted_viewers)
        )

        def update_shares() -> None:
            counts = draft.base.read(_COUNTS_TABLE, _COUNTS_SCHEMA)
            draft.replace(_COUNTS_TABLE, _add_to_counts(counts, uncounted_viewers))
            draft.replace(
                SHARES_TABLE, with_shares(draft.preview().read(_COUNTS_TABLE))
            )

        run_concurrently(
            store.spark,
            update_shares,
            lambda: draft.append(_COUNTED_TABLE, uncounted_viewers.drop("new")),
        )
        draft.notes["window"] = date_range

    date_range = f"{window.start} to {window.as_of}"
    if (stored_range := store.current().notes.get("window", date_range)) != date_range:
        raise ValueError(
            f"{store.root} holds the shares of {stored_range}; use one store per window"
        )
    return start_stream(log, store, process_batch, every)


def read_shares(store: Store) -> DataFrame:
    """Read the current `total_uv` and twelve demographic shares for each reportable title."""
    share_fields = ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    return store.read(SHARES_TABLE, f"title string, total_uv long, {share_fields}")
