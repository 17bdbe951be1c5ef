"""The first warehouse's permission catalog, and the schema grants required for exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    min_by,
    when,
)

from weirhouse.operators.frames import union
from weirhouse.operators.graph import hops_from
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Settings

# Catalog permission classes: the type of securable that an entry's major_id identifies.
DATABASE, OBJECT, SCHEMA, PRINCIPAL = 0, 1, 3, 4

# Predicates for read permissions and for the schema grants that authorize exports.
READ_PERMISSION_PREDICATE = "permission_name IN ('SELECT', 'CONTROL')"
_SCHEMA_READ_GRANT_PREDICATE = f"perm_class = {SCHEMA} AND class_desc = 'SCHEMA' AND state_desc = 'GRANT' AND {READ_PERMISSION_PREDICATE}"


@dataclass(frozen=True)
class Catalog:
    """Permission entries, with the principals and schemas that they refer to.

    Only a plain GRANT on a schema authorizes exports, and DENY does not override it.
    Grants with grant option, ownership and object-level grants do not count.
    """

    permissions: DataFrame
    principals: DataFrame
    schemas: DataFrame

    def resolved(self, objects: DataFrame, settings: Settings) -> DataFrame:
        """Return all entries with their object and grantee names, or null for unknown ids."""
        names = union(
            df.selectExpr(
                f"{perm_class} AS perm_class",
                f"{id_col} AS major_id",
                f"{name_col} AS object_name",
            )
            for perm_class, df, id_col, name_col in (
                (OBJECT, objects, "object_id", "object_name"),
                (SCHEMA, self.schemas, "schema_id", "schema_name"),
            )
        )
        grantees = self.principals.selectExpr(
            "principal_id AS grantee_principal_id", "principal_name AS grantee_name"
        )
        entries_with_names = skew_join(
            self.permissions, names, ["perm_class", "major_id"], "left"
        )
        object_name = when(col("perm_class") == DATABASE, settings.database)
        return skew_join(
            entries_with_names, grantees, "grantee_principal_id", "left"
        ).select(
            "perm_class",
            "major_id",
            "column_no",
            "grantee_principal_id",
            "grantor_principal_id",
            "permission_name",
            "class_desc",
            "state_desc",
            object_name.otherwise(col("object_name")).alias("object_name"),
            "grantee_name",
        )

    def tables(self, objects: DataFrame) -> DataFrame:
        """Return the object, schema and schema owner ids for each ``table_ref``.

        ``table_ref`` is the lowercase ``schema.table``. Duplicates resolve to the smallest id.
        """
        return (
            skew_join(objects, self.schemas, "schema_id")
            .groupBy(
                lower(concat_ws(".", "schema_name", "object_name")).alias("table_ref")
            )
            .agg(
                F.min("object_id").alias("object_id"),
                min_by("schema_id", "object_id").alias("schema_id"),
                min_by("owner_id", "object_id").alias("owner_id"),
            )
        )

    def orphans(self, objects: DataFrame) -> DataFrame:
        """Return orphaned entries, once per ``missing`` ``grantee``, ``grantor`` or ``subject``.

        These entries reference dropped entities and would apply to anything that reuses the id.
        """
        ids_by_class = {
            OBJECT: objects.select("object_id"),
            SCHEMA: self.schemas.select("schema_id"),
            PRINCIPAL: self.principals.select("principal_id"),
        }
        existing_ids = union(
            df.toDF("id").withColumn("kind", lit(perm_class))
            for perm_class, df in ids_by_class.items()
        )
        references = self.permissions.selectExpr(
            "*",
            f"""stack(3, 'grantee', {PRINCIPAL}, grantee_principal_id,
                         'grantor', {PRINCIPAL}, grantor_principal_id,
                         'subject', perm_class, major_id) AS (missing, kind, id)""",
        ).filter(col("kind").isin(*ids_by_class))
        return skew_join(references, existing_ids, ["kind", "id"], "left_anti").drop(
            "kind", "id"
        )

    def opening_entries(self) -> DataFrame:
        """Return export grants for existing principals and schemas, with their ids and names."""
        entries = self.permissions.filter(_SCHEMA_READ_GRANT_PREDICATE).selectExpr(
            "grantee_principal_id AS principal_id",
            "major_id AS schema_id",
            "permission_name",
        )
        principals = self.principals.select("principal_id", "principal_name")
        schemas = self.schemas.select("schema_id", "schema_name")
        return skew_join(
            skew_join(entries, principals, "principal_id"), schemas, "schema_id"
        )

    def schema_grants(self) -> DataFrame:
        """Return one row per ``principal_name`` and ``schema_name`` that it may export."""
        return (
            self.opening_entries()
            .groupBy("principal_name", "schema_name")
            .agg(
                count("*").alias("grant_count"),
                expr("bool_or(permission_name = 'CONTROL') AS has_control"),
            )
        )

    def is_granted(self, principal: str, schema: str) -> bool:
        """Return whether the principal may export the schema (exact name, not substring match)."""
        predicate = (col("principal_name") == principal) & (
            col("schema_name") == schema
        )
        return not self.opening_entries().filter(predicate).isEmpty()

    def schema_lists(self) -> DataFrame:
        """Return every principal with its granted schemas as a sorted, comma-separated string.

        A name appears once per entry. Entries are pre-aggregated, so the task that
        concatenates a list receives one row per schema regardless of the number of grantors.
        """
        repeated_name_sql = "repeat(',' || schema_name, int(count))"
        schemas_by_principal = (
            self.opening_entries()
            .groupBy("principal_id", "schema_name")
            .count()
            .groupBy("principal_id")
            .agg(
                expr(
                    f"listagg({repeated_name_sql}) WITHIN GROUP (ORDER BY schema_name) AS listed"
                ),
                F.sum("count").alias("entries"),
            )
        )
        return self.principals.join(
            schemas_by_principal, "principal_id", "left"
        ).selectExpr(
            "principal_name",
            "substr(listed, 2) AS schema_list",
            "coalesce(entries, 0) AS entry_count",
        )

    def visible_rows(
        self, df: DataFrame, objects: DataFrame, principal: str
    ) -> DataFrame:
        """Filter ``df`` by ``object_id`` to the principal's granted schemas, and add names."""
        principal_grants = self.opening_entries().filter(
            col("principal_name") == principal
        )
        schemas = principal_grants.select("schema_id", "schema_name").distinct()
        visible_objects = skew_join(objects, schemas, "schema_id")
        names = visible_objects.select("object_id", "schema_name", "object_name")
        return skew_join(df, names, "object_id")

    def deny_conflicts(self, objects: DataFrame) -> DataFrame:
        """Return schemas a principal may export despite a DENY on the schema or its objects."""
        denials = (
            self.permissions.filter(
                f"state_desc = 'DENY' AND {READ_PERMISSION_PREDICATE}"
            )
            .selectExpr(
                "grantee_principal_id AS principal_id", "perm_class", "major_id"
            )
            .distinct()
        )
        schema_denials, object_denials = (
            denials.filter(col("perm_class") == perm_class).withColumnRenamed(
                "major_id", id_col
            )
            for perm_class, id_col in ((SCHEMA, "schema_id"), (OBJECT, "object_id"))
        )
        denied = union(
            [schema_denials, skew_join(object_denials, objects, "object_id")]
        )
        granted = self.opening_entries().drop("permission_name").distinct()
        return (
            skew_join(denied, granted, ["principal_id", "schema_id"])
            .groupBy("principal_name", "schema_name")
            .agg(
                expr("bool_or(object_id IS NULL) AS schema_denied"),
                count_distinct("object_id").alias("denied_objects"),
                F.min("object_name").alias("first_object"),
            )
        )

    def grant_chains(self, settings: Settings) -> DataFrame:
        """Find the shortest grant chain from the database owner to each schema permission held.

        Every grant but the last must include the grant option. ``chain_length`` is null
        when no chain leads back to the owner.
        """
        permission_fields = "'schema_id', major_id, 'permission_name', permission_name"
        grants = self.permissions.filter(
            f"perm_class = {SCHEMA} AND state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')"
        ).selectExpr(
            f"named_struct({permission_fields}, 'grantee_principal_id', grantor_principal_id) AS source",
            f"named_struct({permission_fields}, 'grantee_principal_id', grantee_principal_id) AS target",
            "grantor_principal_id AS principal_id",
            "state_desc != 'GRANT' AS passes_on",
        )
        owner = self.principals.filter(col("principal_name") == settings.database_owner)
        owner_grants = skew_join(grants, owner, "principal_id", "left_semi")
        start_nodes = owner_grants.selectExpr("source AS node")
        authorized_grantors = hops_from(
            start_nodes, grants.filter("passes_on")
        ).selectExpr("node AS source", "hops")
        edges = grants.select("source", "target").distinct()
        return (
            skew_join(edges, authorized_grantors, "source", "left")
            .groupBy("target")
            .agg(
                expr("min(hops) + 1 AS chain_length"), count("*").alias("grantor_count")
            )
            .select("target.*", "chain_length", "grantor_count")
        )
