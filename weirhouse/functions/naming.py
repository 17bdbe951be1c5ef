"""Column expressions for a session's environment, acting group and derived names.

``Settings`` provides the same lookups for a single caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from weirhouse.settings import Settings


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    literals = [lit(text) for pair in mapping.items() for text in pair]
    return try_element_at(create_map(*literals).cast("map<string,string>"), key)


def environment(settings: Settings) -> Column:
    """Map ``resource_group`` to its environment, or null if it is unknown."""
    return map_lookup(col("resource_group"), settings.environments)


def in_test_environment(settings: Settings) -> Column:
    """Return whether ``resource_group`` maps to the test environment; never null."""
    return environment(settings).eqNullSafe(settings.test_environment)


def acting_group(settings: Settings) -> Column:
    """Return the warehouse principal that a session runs as."""
    role = map_lookup(environment(settings), settings.environment_roles)
    return when(in_test_environment(settings), col("group_name")).otherwise(
        coalesce(role, lit(settings.fallback_role))
    )


def identity_owner(settings: Settings) -> Column:
    """Return the group whose login and service principal a session uses."""
    return when(in_test_environment(settings), col("group_name")).otherwise(
        settings.admin_group
    )


def storage_account(settings: Settings) -> Column:
    """Return the data lake storage account for a session's environment."""
    return concat(lit(settings.storage_prefix), lower(environment(settings)))


def login_name(group_name: Column) -> Column:
    """Derive a group's warehouse login, e.g. ``APP_WEB_BI`` becomes ``appspwebbi``."""
    return translate(application_name(group_name), "_", "")


def application_name(group_name: Column) -> Column:
    """Derive a group's service principal name, e.g. ``APP_WEB_BI`` becomes ``app_sp_web_bi``."""
    return regexp_replace(lower(group_name), r"\A([^_]*)_?", "$1_sp_")
