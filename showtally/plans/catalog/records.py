"""Parse the raw string columns of a lineup file into keyed, typed catalog records."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from showtally.functions.cells import as_bool, month_label, strict_date, strict_int
from showtally.functions.keys import program_code, title_slug
from showtally.functions.text import (
    blank_to_null,
    clean_text,
    decode,
    fold,
    is_blank,
    default_if_empty,
    or_empty,
)
from showtally.functions.urls import allowed_url
from showtally.operators.ordering import number_lines
from showtally.plans.sync.feed import Feed
from showtally.sources.csv_files import CsvLayout, read_csv_files
from showtally.sources.schemas import CATALOG_FIELDS, LINEUP_COLUMNS

# Valid statuses, the allowlist of poster hosts, and display labels for platform codes.
ON_AIR = "onair"
COMING_SOON = "soon"
POSTER_HOSTS = ("img.primary.example", "img.partner.example")
PLATFORM_LABELS = {"t": "Primary", "tw": "Primary·Partner", "w": "Partner"}

_TEXT_COLUMNS = ("genre", "sub_genres", "rating", "cast_names", "air_days", "synopsis")
_URL_COLUMNS = ("special_url", "primary_url", "partner_url")
_FLAG_COLUMNS = tuple(
    col_name for col_name in LINEUP_COLUMNS if col_name.startswith("is_")
)


class LineupFeed(Feed):
    """Feed definition that maps lineup files to the catalog collection.

    An entry is keyed by the program code in its poster URL, which is stable across title
    changes. If there is no code, the key falls back to the title slug.
    """

    name = "lineup"
    rows_table = "lineup_rows"
    target_table = "catalog_target"
    layout = CsvLayout(
        columns=LINEUP_COLUMNS,
        required=("status", "title", "genre", "poster_url"),
        headings={"cast_names": "cast", "air_days": "days"},
    )
    fields = CATALOG_FIELDS
    schema_version = "lineup-v3"
    sticky = ("episodes", "poster")
    retired = ("previous_rank", "is_new", "ad_info")

    def __init__(
        self,
        poster_hosts: Sequence[str] = POSTER_HOSTS,
        platform_labels: Mapping[str, str] = PLATFORM_LABELS,
    ):
        self.poster_hosts = poster_hosts
        self.platform_labels = platform_labels

    @cached_property
    def _cleaned_cells(self) -> dict[str, Column]:
        """Expressions that derive an entry's key and typed fields from its raw columns."""
        code = program_code("poster_url")
        return {
            "slug": coalesce(code, title_slug("title")),
            "has_code": isnotnull(code),
            "status": fold(default_if_empty("status", ON_AIR)),
            "premiere": strict_date("premiere"),
            "premiere_month": month_label("premiere"),
            "episodes": strict_int("episodes"),
            "poster": allowed_url("poster_url", self.poster_hosts),
            "platform": decode(clean_text("platform"), self.platform_labels),
            "preview_url": clean_text("preview_url"),
            **{name: or_empty(name) for name in _TEXT_COLUMNS},
            **{name: blank_to_null(name) for name in _URL_COLUMNS},
            **{name: as_bool(name) for name in _FLAG_COLUMNS},
        }

    def entries(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~is_blank("title")).withColumns(self._cleaned_cells)

    def records(self, rows: DataFrame) -> DataFrame:
        return number_lines(self.entries(rows), "push_id", "line_no", "sort_order")

    def has_known_labels(self) -> Column:
        return col("status").isin(ON_AIR, COMING_SOON)


LINEUP = LineupFeed()


def filter_by_status(items: DataFrame, status: str) -> DataFrame:
    """Return the catalog items whose stored status exactly matches `status`."""
    return items.filter(col("status") == status)


def read_lineup_csv(
    spark: SparkSession, path: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Read lineup files as string columns. Invalid files raise an error, as in `read_csv_files`.

    Rows are identified by the files' integer `id_columns`, or by `file` and `row_no` if none
    are given.
    """
    layout = replace(LINEUP.layout, columns=(*id_columns, *LINEUP_COLUMNS))
    id_exprs = [col(name).try_cast("long").alias(name) for name in id_columns] or [
        "file",
        "row_no",
    ]
    return read_csv_files(spark, path, layout).select(*id_exprs, *LINEUP_COLUMNS)
