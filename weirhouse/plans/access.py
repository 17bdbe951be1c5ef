"""Access control jobs for sessions, groups and memberships."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from weirhouse.access import audits, directory, listings, nesting, refusals
from weirhouse.functions.json_text import context_tags
from weirhouse.plans.inputs import LAST_QUARTER, Inputs
from weirhouse.workspace import stage_to_parquet


def connection_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session's environment, acting group, storage, login, group and application."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs["access_sessions"]
    entries = inputs["directory_entries"]
    return directory.resolve_connections(sessions, entries, inputs.settings)


def access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each session's user may access the requested group, with the reason."""
    return Inputs(spark, data_dir).checked_sessions.select(
        "session_id", "allowed", "reason"
    )


def refusal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify access denials for a help desk: misspelt name, excessive nesting or valid denial."""
    inputs = Inputs(spark, data_dir)
    return refusals.explain_denials(
        inputs.checked_sessions, inputs.directory, inputs.settings
    )


def session_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all tags in each session's JSON context into name/value rows."""
    tags = inline(context_tags(col("context_json"))).alias("tag_name", "tag_value")
    return Inputs(spark, data_dir)["access_sessions"].select("session_id", tags)


def group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every requested group name to identify missing, ambiguous and misspelt names."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs["access_sessions"]
    entries = inputs["directory_entries"]
    return directory.look_up_groups(sessions, entries, inputs.settings)


def effective_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's effective members: direct users, users of child groups, and admins."""
    inputs = Inputs(spark, data_dir)
    return inputs.directory.effective_members(inputs.settings)


def member_pages_flatten(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Flatten the directory's raw JSON pages into member rows and quarantine unreadable pages."""
    inputs = Inputs(spark, data_dir, folder)
    pages = listings.parse_pages(inputs["member_pages"])
    inputs.output("unreadable_pages").overwrite(listings.unreadable_pages(pages))
    return listings.extract_members(pages).drop("fetched_at")


def membership_refresh(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Merge new listings into the stored memberships; incomplete listings never remove members.

    Returns the memberships. Listings that need refetching are written to ``incomplete_listings``.
    """
    inputs = Inputs(spark, data_dir, folder)
    members_table = inputs.output("members")
    listings_table = inputs.output("listings")
    if not members_table.exists():
        null_timestamp = lit(None).cast("timestamp_ntz")
        initial_members = inputs["group_members"].withColumn(
            "refreshed_at", null_timestamp
        )
        members_table.attach(inputs.path("group_members"), initial_members.schema)
    incomplete_listings = listings.refresh_members(
        members_table, listings_table, inputs["member_pages"]
    )
    inputs.output("incomplete_listings").overwrite(incomplete_listings)
    return members_table.read()


def access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show who would gain or lose access to each group if the new listings were applied."""
    inputs = Inputs(spark, data_dir)
    pages = listings.parse_pages(inputs["member_pages"])
    latest_listings = listings.get_latest_complete_listings(
        listings.check_listing_completeness(pages)
    )
    refreshed_members = stage_to_parquet(
        listings.apply_listings(inputs["group_members"], pages, latest_listings),
        "members",
    )
    return directory.get_admission_changes(
        inputs.directory, refreshed_members, inputs.settings
    )


def dormant_members(
    spark: SparkSession, data_dir: str, *, since: datetime = LAST_QUARTER
) -> DataFrame:
    """Find direct members who have not used their group recently, as candidates for removal."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs["access_sessions"]
    return audits.idle_members(inputs.directory, sessions, since, inputs.settings)


def elevated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regular members who used an admin role, with their write activity."""
    inputs = Inputs(spark, data_dir)
    calls = inputs["access_calls"]
    sessions = inputs["access_sessions"]
    return audits.members_acting_as_admins(
        inputs.directory, calls, sessions, inputs.settings
    )


def nested_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group nested within another, at any depth (the transitive closure)."""
    return nesting.get_all_descendants(Inputs(spark, data_dir)["group_members"])


def deep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who belong to a group only through nesting beyond the access check's depth."""
    return nesting.find_deeply_nested_members(Inputs(spark, data_dir)["group_members"])


def group_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that contain themselves, with the cycle each belongs to."""
    return nesting.find_nesting_cycles(Inputs(spark, data_dir)["group_members"])


def similar_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8, min_users: int = 5
) -> DataFrame:
    """Find all pairs of groups with nearly the same users, as candidates for merging."""
    members = Inputs(spark, data_dir)["group_members"]
    return nesting.find_near_duplicate_groups(members, threshold, min_users)
