"""Deployment settings and caller identity."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

SETTINGS_KEY = "spark.weirhouse.settings"


@dataclass(frozen=True)
class Caller:
    """A user, the group they request to act as, and their cluster's resource group."""

    user_name: str | None
    group_name: str
    resource_group: str | None
    job_type: str | None = None
    pre_authorized: bool = False


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration.

    In the test environment a caller acts as their own group. In other environments
    they assume the environment's role, or ``fallback_role`` if none is configured.
    """

    environments: Mapping[str, str] = field(
        default_factory=lambda: {"rg-uat": "UAT", "rg-nft": "NFT", "rg-pro": "PRO"}
    )
    test_environment: str = "UAT"
    environment_roles: Mapping[str, str] = field(
        default_factory=lambda: {"NFT": "APP_ADMIN_NFT"}
    )
    fallback_role: str = "APP_ADMIN_PRO"

    group_prefix: str = "APP"
    application_prefix: str = "app"
    admin_group: str = "APP_ADMIN"
    admin_group_id: str = "00000000-0000-4000-8000-000000000001"
    service_users: Sequence[str] = ("svc-runner", "svc-batch@corp.example")
    # Scheduled job types in which service users are exempt from the group membership check.
    service_job_types: Sequence[str] = ("EPHEMERAL", "WORKFLOW")

    database: str = "DWH"
    database_owner: str = "dbo"
    cloud_database: str = "ANALYTICS"
    cloud_compute: str = "GENERAL"

    storage_prefix: str = "lake"
    lake_host: str = "dfs.lake.example"
    mount_prefix: str = "/mnt/APP/"
    mount_time_zone: str = "Europe/Madrid"

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Return the defaults, overridden by the JSON object in ``spark.weirhouse.settings``."""
        return cls(**json.loads(spark.conf.get(SETTINGS_KEY, "{}")))

    def environment(self, caller: Caller) -> str | None:
        """Return the environment of the caller's cluster, or ``None`` if it is unknown."""
        return self.environments.get(caller.resource_group)

    def acting_group(self, caller: Caller) -> str:
        """Return the warehouse principal whose grants apply to the caller."""
        environment = self.environment(caller)
        if environment == self.test_environment:
            return caller.group_name
        return self.environment_roles.get(environment, self.fallback_role)

    def login_name(self, caller: Caller) -> str:
        """Return the caller's warehouse login, e.g. ``appspcore`` for ``APP_CORE``."""
        is_test_env = self.environment(caller) == self.test_environment
        login_group = caller.group_name if is_test_env else self.admin_group
        prefix, _, team = login_group.lower().partition("_")
        return f"{prefix}sp{team.replace('_', '')}"

    def storage_account(self, environment: str) -> str:
        """Return an environment's storage account name, which its main container shares."""
        return self.storage_prefix + environment.lower()
