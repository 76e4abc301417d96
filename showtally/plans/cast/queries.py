"""Cast and portrait queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from showtally.functions.urls import url_basename
from showtally.operators.ordering import number_rows
from showtally.plans.audience.queries import WINDOW, load_titled_plays
from showtally.plans.audience.report import demographic_shares
from showtally.plans.audience.titles import get_title_metadata
from showtally.plans.audience.window import ReportWindow
from showtally.plans.cast import cache, names, search
from showtally.plans.catalog.records import ON_AIR, filter_by_status
from showtally.plans.sync.pushes import get_latest_pushes
from showtally.sources.store import Store
from showtally.sources.tables import Tables

# Editors can put JSON files of hand-picked portraits in this subfolder of the cache's store.
HAND_PICKED_FOLDER = "hand_picked"


def load_latest_lineups(tables: Tables) -> DataFrame:
    """The raw rows of each site's newest lineup, accepted or not."""
    newest = get_latest_pushes(tables["feed_pushes"])
    return tables["lineup_rows"].join(newest, "push_id", "left_semi")


def load_report_cast(tables: Tables, window: ReportWindow) -> DataFrame:
    """The audience report's `title` and `cast_info`, without the work for its other columns."""
    reported = demographic_shares(
        load_titled_plays(tables, window), tables["user_profile"], window
    )
    return get_title_metadata(tables["content_meta"]).join(
        reported.select("title"), "title"
    )


def _load_required_names(tables: Tables, window: ReportWindow) -> DataFrame:
    return names.get_on_air_cast(
        load_latest_lineups(tables), load_report_cast(tables, window)
    )


def onair_cast(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """The distinct cast of the reported titles that are on air, numbered by name."""
    return number_rows(
        _load_required_names(Tables(spark, data_dir), window), ["person_name"]
    )


def cast_lookup_requests(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """The search request for every on-air cast member who still lacks a portrait."""
    tables = Tables(spark, data_dir)
    return cache.build_lookup_requests(
        _load_required_names(tables, window), tables.or_empty("image_cache")
    )


def person_search_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portrait in each search response, telling failed calls from people without one."""
    answers = search.parse_responses(Tables(spark, data_dir)["person_search"])
    file_name = url_basename("image_url").alias("file_name")
    return answers.select("person_name", "image_url", file_name, "failed")


def cast_image_refresh(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Look up the on-air cast without a portrait, save the merged cache, and return it."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, output)
    refresh = cache.refresh_cache(
        load_latest_lineups(tables),
        load_report_cast(tables, window),
        cache.load_saved_cache(store, tables.or_empty("image_cache")),
        search.make_recorded_resolver(tables["person_search"]),
        store,
    )
    return refresh.entries.select("person_name", "image_url", "looked_up", "failed")


def cast_image_coverage(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """How many portraits are needed, pending and resolved, before and after a refresh."""
    tables = Tables(spark, data_dir)
    entries = cache.refresh_entries(
        _load_required_names(tables, window),
        tables.or_empty("image_cache"),
        search.make_recorded_resolver(tables["person_search"]),
    )
    return entries.agg(
        *[count.alias(name) for name, count in cache.coverage_counts().items()]
    )


def image_cache_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cache as JSON, and load it back together with any hand-picked portraits."""
    store = Store.at(spark, output)
    folder = cache.save_cache(Tables(spark, data_dir).or_empty("image_cache"), store)
    return cache.load_cache(spark, folder, store.child(HAND_PICKED_FOLDER).root)


def image_cache_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries that match no cast member, with the name that was probably meant."""
    tables = Tables(spark, data_dir)
    credited = names.get_all_cast_names(tables["content_meta"])
    return cache.find_unused_entries(tables.or_empty("image_cache"), credited)


def catalog_cast_portraits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cast of every on-air catalog item in billing order, with cached portraits."""
    tables = Tables(spark, data_dir)
    on_air = filter_by_status(tables["catalog_target"], ON_AIR)
    return names.get_cast_portraits(on_air, tables.or_empty("image_cache"))
