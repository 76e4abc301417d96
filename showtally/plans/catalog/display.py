"""Group and order catalog items for display on a site's pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from showtally.functions.text import or_empty
from showtally.operators.ordering import number_rows
from showtally.plans.catalog.records import COMING_SOON, filter_by_status


def group_coming_soon_by_month(items: DataFrame) -> DataFrame:
    """Number coming-soon items in display order per site and month label ('' if undated)."""
    month = or_empty("premiere_month").alias("premiere_month")
    coming_soon_items = filter_by_status(items, COMING_SOON).select(
        "site_id", "slug", month, "title", "premiere", "sort_order"
    )
    sort_keys = [asc_nulls_last("premiere"), asc_nulls_last("sort_order"), "slug"]
    numbered_items = number_rows(
        coming_soon_items,
        sort_keys,
        ["site_id", "premiere_month"],
        size_name="month_size",
    )
    position = col("position").cast("int")
    return numbered_items.select(
        "site_id", "slug", "premiere_month", position, "month_size", "title", "premiere"
    )
