"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by a nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


WATCH_LOG = build_schema(
    utc_time=STRING,
    user_no=LONG,
    media_type=STRING,
    media_code=STRING,
    related_media_code=STRING,
    log_type_cnt=MapType(STRING, LONG),
    loaded_at=TIMESTAMP,
)
CODE_REDIRECT = build_schema(media_code_from=STRING, media_code_to=STRING)
USER_PROFILE = build_schema(user_no=LONG, birth=DATE, gender=STRING)
CONTENT_META = build_schema(
    media_code=STRING,
    media_type=STRING,
    program_title=STRING,
    item_title=STRING,
    genre=STRING,
    sub_genres=STRING,
    casting=ArrayType(STRING),
)

FEED_PUSHES = build_schema(
    push_id=LONG,
    site_id=LONG,
    pushed_at=TIMESTAMP,
    lineup_header=ArrayType(STRING),
    ranking_header=ArrayType(STRING),
    settings=ArrayType(build_schema(setting_key=STRING, setting_value=STRING)),
)
LINEUP_COLUMNS = (
    "status",
    "title",
    "genre",
    "sub_genres",
    "rating",
    "cast_names",
    "premiere",
    "air_days",
    "episodes",
    "poster_url",
    "synopsis",
    "preview_url",
    "platform",
    "primary_url",
    "is_original",
    "is_primary_only",
    "partner_url",
    "is_partner_original",
    "is_partner_only",
    "is_special",
    "special_url",
)
RANKING_COLUMNS = ("gender", "age", "rank_text", "title", "main_genre", "sub_genre")
LINEUP_ROWS = build_schema(
    push_id=LONG, line_no=LONG, **dict.fromkeys(LINEUP_COLUMNS, STRING)
)
RANKING_ROWS = build_schema(
    push_id=LONG, line_no=LONG, **dict.fromkeys(RANKING_COLUMNS, STRING)
)

# The fields of a synced record. Field order affects the row hash.
CATALOG_FIELDS = build_schema(
    title=STRING,
    status=STRING,
    genre=STRING,
    sub_genres=STRING,
    rating=STRING,
    cast_names=STRING,
    premiere=DATE,
    premiere_month=STRING,
    air_days=STRING,
    episodes=INT,
    is_original=BOOLEAN,
    is_primary_only=BOOLEAN,
    is_special=BOOLEAN,
    special_url=STRING,
    poster=STRING,
    sort_order=INT,
    updated_at=STRING,
    platform=STRING,
    synopsis=STRING,
    preview_url=STRING,
    primary_url=STRING,
    partner_url=STRING,
    is_partner_original=BOOLEAN,
    is_partner_only=BOOLEAN,
)
RANKING_FIELDS = build_schema(
    title=STRING, gender=STRING, age=STRING, rank_no=INT, genre=STRING
)

ITEM_KEYS = build_schema(item_id=STRING, site_id=LONG, slug=STRING)
CATALOG_TARGET = build_schema(
    *ITEM_KEYS,
    *CATALOG_FIELDS,
    previous_rank=INT,
    is_new=BOOLEAN,
    ad_info=STRING,
    editor_note=STRING
)
RANKING_TARGET = build_schema(*ITEM_KEYS, *RANKING_FIELDS, old_content=STRING)
SYNC_STATE = build_schema(
    site_id=LONG,
    feed=STRING,
    slug=STRING,
    row_hash=STRING,
    schema_version=STRING,
    last_sync=TIMESTAMP,
)

FEED_FOLDERS = build_schema(
    folder_id=LONG,
    site_id=LONG,
    pushed_at=TIMESTAMP,
    lineup_csv=STRING,
    settings_csv=STRING,
    ranking_csv=STRING,
)
EDITED_REPORT = build_schema(
    line_no=LONG, title=STRING, branded=STRING, cast_info=STRING
)

IMAGE_CACHE = build_schema(person_name=STRING, image_url=STRING)
PERSON_SEARCH = build_schema(person_name=STRING, http_status=INT, response=STRING)

TABLES = {
    "watch_log": WATCH_LOG,
    "code_redirect": CODE_REDIRECT,
    "user_profile": USER_PROFILE,
    "content_meta": CONTENT_META,
    "feed_pushes": FEED_PUSHES,
    "lineup_rows": LINEUP_ROWS,
    "ranking_rows": RANKING_ROWS,
    "catalog_target": CATALOG_TARGET,
    "ranking_target": RANKING_TARGET,
    "sync_state": SYNC_STATE,
    "image_cache": IMAGE_CACHE,
    "person_search": PERSON_SEARCH,
    "feed_folders": FEED_FOLDERS,
    "edited_report": EDITED_REPORT,
}
