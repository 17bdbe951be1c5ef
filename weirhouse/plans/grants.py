"""Jobs that audit permissions in the first warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.access import audits, entitlements
from weirhouse.plans.inputs import LAST_QUARTER, Inputs


def grants_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the object and grantee names for each entry in the permission catalog."""
    inputs = Inputs(spark, data_dir)
    return inputs.catalog.resolved(inputs["db_objects"], inputs.settings)


def schema_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemas each principal is allowed to export from."""
    return Inputs(spark, data_dir).catalog.schema_grants()


def granted_schema_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each principal's granted schemas into a comma-separated list."""
    return Inputs(spark, data_dir).catalog.schema_lists()


def grant_deny_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemas that can be exported despite a warehouse DENY on all or part of the schema."""
    inputs = Inputs(spark, data_dir)
    return inputs.catalog.deny_conflicts(inputs["db_objects"])


def orphaned_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find permission entries whose grantee, grantor or securable was dropped, for cleanup."""
    inputs = Inputs(spark, data_dir)
    return inputs.catalog.orphans(inputs["db_objects"])


def read_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each group's permissions on the tables it queries, which access checks never verify."""
    inputs = Inputs(spark, data_dir)
    calls = inputs["access_calls"]
    sessions = inputs["access_sessions"]
    queried_tables = entitlements.get_queried_tables(calls, sessions, inputs.settings)
    objects = inputs["db_objects"]
    role_members = inputs["db_role_members"]
    return entitlements.classify_read_entitlements(
        queried_tables, inputs.catalog, objects, role_members, inputs.settings
    )


def grant_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each schema permission to the database owner, to find long or broken grant chains."""
    inputs = Inputs(spark, data_dir)
    return inputs.catalog.grant_chains(inputs.settings)


def user_schema_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemas each user can export in the test environment, and through which groups."""
    inputs = Inputs(spark, data_dir)
    return audits.schemas_by_person(inputs.directory, inputs.catalog, inputs.settings)


def unused_schema_grants(
    spark: SparkSession, data_dir: str, *, since: datetime = LAST_QUARTER
) -> DataFrame:
    """Find schema grants unused by their group since the cutoff, as candidates for revocation."""
    inputs = Inputs(spark, data_dir)
    calls = inputs["access_calls"]
    sessions = inputs["access_sessions"]
    return audits.idle_grants(inputs.catalog, calls, sessions, since, inputs.settings)


def partial_name_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denied exports that a substring match on the granted schema names would allow."""
    inputs = Inputs(spark, data_dir)
    calls = inputs["access_calls"]
    sessions = inputs["access_sessions"]
    return audits.near_miss_exports(inputs.catalog, calls, sessions, inputs.settings)


def group_setup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every group has the required application, login, principal and grants."""
    inputs = Inputs(spark, data_dir)
    return audits.setup_gaps(
        inputs["directory_entries"], inputs.catalog, inputs.settings
    )
