"""Parse the directory's paginated member responses and refresh the stored memberships.

A listing is the set of pages fetched for one group at one time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    posexplode,
    when,
)

from weirhouse.functions.json_text import parse_strict_json
from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import replace_by_key
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.workspace import stage_to_parquet

LISTING_KEY = ["group_id", "fetched_at"]

# Parse elements as strings first so that one schema mismatch does not invalidate the whole page.
PAGE_SCHEMA = "`@odata.nextLink` string, value array<string>"
MEMBER_SCHEMA = "`@odata.type` string, id string, mail string"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate and parse pages, adding ``has_next`` and ``items`` (null if unreadable).

    A page is readable if it has status 200 and one complete JSON object with a ``value`` array.
    The result is staged so each body is parsed once. Only unreadable pages retain the raw body.
    """
    body = when(
        col("http_status") == 200, parse_strict_json(col("body_json"), PAGE_SCHEMA)
    )
    parsed_pages = (
        pages.distinct()
        .withColumn("body", body)
        .selectExpr(
            "page_id",
            *LISTING_KEY,
            "page_no",
            "http_status",
            "IF(body.value IS NULL, body_json, NULL) AS body_json",
            "body.`@odata.nextLink` IS NOT NULL AS has_next",
            "body.value AS items",
        )
    )
    return stage_to_parquet(parsed_pages, "pages")


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that need refetching, with their raw body and failure reason."""
    problem_expr = """CASE WHEN http_status != 200 THEN 'error_status'
                      WHEN body_json IS NULL THEN 'no_body' ELSE 'malformed' END AS problem"""
    return (
        parsed_pages.filter("items IS NULL")
        .drop("items", "has_next")
        .selectExpr("*", problem_expr)
    )


def extract_members(parsed_pages: DataFrame) -> DataFrame:
    """Explode readable pages into one row per member entry."""
    return (
        parsed_pages.select("page_id", *LISTING_KEY, "has_next", posexplode("items"))
        .withColumn("member", from_json("col", MEMBER_SCHEMA))
        .selectExpr(
            "page_id",
            "pos + 1 AS item_no",
            *LISTING_KEY,
            "member.id AS member_id",
            "substring_index(member.`@odata.type`, '.', -1) AS member_type",
            "member.mail",
            "has_next",
        )
    )


def check_listing_completeness(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per listing, marked ``complete`` if readable from page 1 to a final page."""
    is_readable = col("items").isNotNull() & (col("page_no") >= 1)
    pages = parsed_pages.groupBy(*LISTING_KEY, "page_no").agg(
        bool_or(is_readable).alias("readable"),
        bool_or(is_readable & ~col("has_next")).alias("is_last"),
    )
    last_pages = pages.groupBy(*LISTING_KEY).agg(
        expr("min(page_no) FILTER (WHERE is_last) AS last_page")
    )
    is_required = col("page_no") <= coalesce("last_page", "page_no")
    checked_listings = (
        skew_join(pages, last_pages, LISTING_KEY)
        .groupBy(*LISTING_KEY, "last_page")
        .agg(count_if(col("readable") & is_required).alias("readable_pages"))
        .withColumn("complete", col("readable_pages").eqNullSafe(col("last_page")))
    )
    return stage_to_parquet(checked_listings, "listings")


def refresh_members(
    members: StoredTable, listings: StoredTable, pages: DataFrame
) -> DataFrame:
    """Replace each group's members with its latest complete listing; return incomplete listings.

    ``listings`` tracks every listing seen, so a late-arriving older listing cannot
    overwrite a newer one. It is written first, and ``members`` is replaced
    atomically, so an interrupted refresh is safe to rerun.
    """
    parsed_pages = parse_pages(pages)
    checked_listings = check_listing_completeness(parsed_pages)
    _upsert_listings(listings, checked_listings)
    latest_listings = get_latest_complete_listings(listings.read()).join(
        checked_listings.filter("complete"), LISTING_KEY, "left_semi"
    )
    members.reload(
        apply_listings(members.read(), parsed_pages, latest_listings).distinct()
    )
    return checked_listings.filter("NOT complete").drop("complete")


def _upsert_listings(listings: StoredTable, checked_listings: DataFrame) -> None:
    """Upsert listings into the stored table without overwriting those already complete."""
    if listings.exists():
        existing = listings.read()
        updated = replace_by_key(existing, checked_listings, LISTING_KEY)
        checked_listings = replace_by_key(
            updated, existing.filter("complete"), LISTING_KEY
        )
    listings.reload(checked_listings)


def get_latest_complete_listings(listings: DataFrame) -> DataFrame:
    """Return the latest complete listing for each group that has one."""
    complete_listings = listings.filter("complete")
    return complete_listings.groupBy("group_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )


def apply_listings(
    members: DataFrame, parsed_pages: DataFrame, selected_listings: DataFrame
) -> DataFrame:
    """Replace the members of each group in ``selected_listings``, leaving other groups unchanged."""
    refreshed_members = (
        extract_members(
            skew_join(parsed_pages, selected_listings, LISTING_KEY, "left_semi")
        )
        .filter("member_id IS NOT NULL AND member_type IS NOT NULL")
        .selectExpr(
            "group_id", "member_id", "member_type", "mail", "fetched_at AS refreshed_at"
        )
    )
    unchanged_members = skew_join(members, selected_listings, "group_id", "left_anti")
    return refreshed_members.unionByName(unchanged_members, allowMissingColumns=True)
