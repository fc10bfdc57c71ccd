"""Parse saved API responses from the business directory, the geocoder and the video search.

A *page* is one logged request with its status and raw body. The ``*_answers`` functions keep one
row per page and add ``entries``, the parsed list, and ``problem``, which is null for a valid page.
The ``read_*`` functions explode these parsed responses into one row per entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from hearthmap.functions.numbers import leading_number
from hearthmap.functions.text import non_empty

# The schema of one entry in each service's response.
BUSINESS_FIELDS = {
    "name": "string",
    "rating": "double",
    "url": "string",
    "phone": "string",
    "coordinates": "struct<latitude: double, longitude: double>",
    "location": "struct<address1: string, city: string, state: string>",
}
GEOCODE_ENTRY_SCHEMA = "lat: string, lon: string"
VIDEO_ENTRY_SCHEMA = (
    "id: struct<videoId: string>, snippet: struct<title: string, channelTitle: string, publishedAt: string, "
    "thumbnails: struct<medium: struct<url: string>, default: struct<url: string>>>"
)

# Error codes for the ``problem`` column.
NO_RESPONSE = "no_answer"
HTTP_ERROR = "http_error"
UNREADABLE_BODY = "unreadable_body"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The single field of the variant that wraps a body kept as raw text.
TEXT_SUFFIX = "_text"


def business_answers(pages: DataFrame, *fields: str) -> DataFrame:
    """Parse business directory pages, extracting the given fields of each business (all by default).

    Bodies may be strings, or variants from ``with_parsed_bodies``, in which case most need no parsing.
    """
    entry_schema = _build_business_schema(*fields)
    if not isinstance(pages.schema["body"].dataType, VariantType):
        return _parse_pages(pages, entry_schema, "businesses")
    raw_text = try_variant_get("body", f"$.{TEXT_SUFFIX}", "string")
    preparsed = when(
        isnotnull("body") & raw_text.isNull(),
        struct(_extract_business_entries("body", entry_schema).alias("entries")),
    )
    responses = _parse_pages(
        pages.withColumns({"ready": preparsed, "body": raw_text}),
        entry_schema,
        "businesses",
    )
    is_text = isnull("ready")
    entries = when(is_text, col("entries")).otherwise(col("ready.entries"))
    return responses.withColumns(
        {"entries": entries, "problem": when(is_text, col("problem"))}
    ).drop("ready")


def with_parsed_bodies(pages: DataFrame) -> DataFrame:
    """Convert the ``body`` of business directory pages to a variant, which keeps all fields and needs no reparsing.

    Spark is more lenient with variants: it ignores trailing text and casts "4" to a number. A body is therefore kept
    as raw text wrapped in a variant, unless the page is valid and both forms produce identical entries.
    """
    responses = business_answers(
        pages.withColumns({"text": col("body"), "parsed": try_parse_json("body")})
    )
    is_equivalent = (
        isnull("problem")
        & isnotnull("parsed")
        & try_variant_get("parsed", f"$.{TEXT_SUFFIX}", "string").isNull()
        & _extract_business_entries("parsed", _build_business_schema()).eqNullSafe(
            col("entries")
        )
    )
    return responses.withColumn(
        "body", when(is_equivalent, col("parsed")).otherwise(wrap_as_variant("text"))
    ).select(pages.columns)


def wrap_as_variant(text_col: str) -> Column:
    """Wrap a raw body in a variant without parsing it."""
    return when(
        isnotnull(text_col), to_variant_object(struct(col(text_col).alias(TEXT_SUFFIX)))
    )


def geocode_answers(pages: DataFrame) -> DataFrame:
    """Parse geocoder pages; the best hit comes first."""
    return _parse_pages(pages, GEOCODE_ENTRY_SCHEMA)


def video_answers(pages: DataFrame) -> DataFrame:
    """Parse video search pages, adding ``next_page_token`` as well."""
    return _parse_pages(
        pages, VIDEO_ENTRY_SCHEMA, "items", "nextPageToken"
    ).withColumnRenamed("nextPageToken", "next_page_token")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``request_id``."""
    return pages.dropDuplicates(["request_id"])


def filter_valid_pages(responses: DataFrame) -> DataFrame:
    """Return the pages with a success status and a parseable body."""
    return responses.filter("problem IS NULL")


def filter_failed_pages(responses: DataFrame) -> DataFrame:
    """Return the failed pages with their failure reason and raw body, for a quarantine table."""
    failed_df = responses.filter("problem IS NOT NULL")
    return failed_df.selectExpr(
        "request_id", "fetched_at", "status", "problem AS reason", "body"
    )


def reply_status(is_valid: Column) -> Column:
    """Return the HTTP status that the site's proxy responds with, given whether the request itself was valid."""
    upstream_status = when(col("problem") == HTTP_ERROR, col("status"))
    return (
        when(~is_valid, 400)
        .when(isnull("problem"), 200)
        .otherwise(coalesce(upstream_status, lit(500)))
    )


def read_business_pages(responses: DataFrame, *page_cols: str) -> DataFrame:
    """Return one row per business, with ``page_cols``, the 0-based ``pos`` and the entry's fields."""
    return responses.select(
        *page_cols, posexplode("entries").alias("pos", "entry")
    ).select(*page_cols, "pos", "entry.*")


def read_geocode_hits(responses: DataFrame, *page_cols: str) -> DataFrame:
    """Return one row per geocoder hit, with ``page_cols``, the 0-based ``hit_rank``, ``lat`` and ``lng``."""
    hits = responses.select(
        *page_cols, posexplode("entries").alias("hit_rank", "entry")
    )
    return hits.select(*page_cols, "hit_rank", *parse_hit_coordinates(col("entry")))


def parse_hit_coordinates(entry: Column) -> list[Column]:
    """Parse ``lat`` and ``lng`` from the loosely formatted strings of a geocoder hit."""
    return [
        leading_number(entry["lat"]).alias("lat"),
        leading_number(entry["lon"]).alias("lng"),
    ]


def read_video_pages(
    responses: DataFrame, *page_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per video, with ``page_cols``, the 0-based ``pos`` and five flattened fields.

    With ``keep_empty``, a page without videos produces one row in which ``pos`` and the video fields are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return responses.select(
        *page_cols, explode("entries").alias("pos", "entry")
    ).select(
        *page_cols,
        "pos",
        expr("entry.id.videoId AS video_id"),
        expr("entry.snippet.title AS title"),
        expr("entry.snippet.channelTitle AS channel"),
        select_thumbnail(
            "entry.snippet.thumbnails.medium.url",
            "entry.snippet.thumbnails.default.url",
        ).alias("thumb"),
        expr("entry.snippet.publishedAt AS published"),
    )


def select_thumbnail(medium_col: str, default_col: str) -> Column:
    """Return the medium thumbnail, falling back to the default one if it is null or empty."""
    return coalesce(non_empty(medium_col), default_col)


def _build_business_schema(*fields: str) -> str:
    return ", ".join(
        f"{field}: {BUSINESS_FIELDS[field]}" for field in fields or BUSINESS_FIELDS
    )


def _extract_business_entries(body_col: str, entry_schema: str) -> Column:
    return try_variant_get(body_col, "$.businesses", f"array<struct<{entry_schema}>>")


def _parse_pages(
    pages: DataFrame,
    entry_schema: str,
    list_field: str | None = None,
    *text_fields: str,
) -> DataFrame:
    """Add ``problem``, ``entries`` and the ``text_fields``. Only failed pages keep their ``body``.

    Entries are read from the body's ``list_field``, or from the body itself if none is given. Fields of the wrong
    type and entries that are not objects become null without invalidating the rest of the page.
    """
    # Spark's parser stops after the first JSON value. To detect trailing content, wrap the body in an array followed
    # by a sentinel it cannot forge: its own hash. The sentinel is the second element only if the body is one value.
    sentinel = xxhash64("body").cast("string")
    opening, closing = ("{", "}") if list_field else ("[{", "}]")
    envelope = concat(
        lit('{"bodies":['),
        "body",
        lit(f',{opening}"seal":"'),
        sentinel,
        lit(f'"{closing}]}}'),
    )

    def build_body_schema(entry_type: str) -> str:
        text_fields_ddl = "".join(
            f", {name}: string" for name in ("seal", *text_fields)
        )
        return (
            f"struct<{list_field}: array<{entry_type}>{text_fields_ddl}>"
            if list_field
            else f"array<{entry_type}>"
        )

    def build_response(
        body: Column, transform_entry: Callable[[Column], Column] | None
    ) -> Column:
        entries = body[list_field] if list_field else body
        entries = transform(entries, transform_entry) if transform_entry else entries
        return struct(
            entries.alias("entries"), *(body[name].alias(name) for name in text_fields)
        )

    def extract_response(parsed: Column) -> Column:
        body = get(parsed["bodies"], 0)
        trailer = get(parsed["bodies"], 1)
        has_sentinel = (trailer if list_field else get(trailer, 0))["seal"] == sentinel
        parsed_cleanly = (
            parsed["flawed"].isNull()
            & has_sentinel
            & body.isNotNull()
            & expr("NOT contains(body, 'bodies')")
        )
        fast_path = build_response(
            body, None if list_field else lambda hit: hit.dropFields("seal")
        )
        # Fallback for all other pages: validate the JSON syntax first, then parse each entry separately.
        is_single_value = expr(
            f"startswith(trim(LEADING ' \\t\\r\\n' FROM body), '{opening[0]}') AND "
            "json_array_length('[' || body || ']') = 1 AND json_array_length('[' || body || ',0]') = 2"
        )
        is_valid = (
            is_single_value
            & from_json(envelope, "unread int, flawed string", STRICT_JSON_OPTIONS)[
                "flawed"
            ].isNull()
        )
        body_with_raw_entries = from_json("body", build_body_schema("string"))
        fallback = build_response(
            body_with_raw_entries,
            lambda raw: when(
                raw.startswith("{"), from_json(raw, f"struct<{entry_schema}>")
            ),
        )
        return when(parsed_cleanly, fast_path).when(is_success & is_valid, fallback)

    is_success = expr("status BETWEEN 200 AND 299")
    body_schema = build_body_schema(
        f"struct<{entry_schema}>"
        if list_field
        else f"struct<{entry_schema}, seal: string>"
    )
    parsed_envelope = from_json(
        envelope, f"bodies array<{body_schema}>, flawed string", STRICT_JSON_OPTIONS
    )
    error_code = (
        when(isnull("status"), NO_RESPONSE)
        .when(~is_success, HTTP_ERROR)
        .when(isnull("answer"), UNREADABLE_BODY)
    )
    return (
        pages.withColumn(
            "answer",
            F.explode(
                transform(array(when(is_success, parsed_envelope)), extract_response)
            ),
        )
        .withColumn("problem", error_code)
        .selectExpr(
            "* EXCEPT (answer, body)",
            "answer.*",
            "if(problem IS NULL, NULL, body) AS body",
        )
    )
