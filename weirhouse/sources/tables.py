"""Schemas and readers for the source tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "directory_entries": """
        entry_id string, entry_type string, display_name string, app_id string,
        created_at timestamp_ntz""",
    "group_members": "group_id string, member_id string, member_type string, mail string",
    "member_pages": """
        page_id bigint, group_id string, fetched_at timestamp_ntz, page_no int, http_status int,
        body_json string""",
    "db_principals": "principal_id bigint, principal_name string, type_desc string",
    "db_role_members": "role_principal_id bigint, member_principal_id bigint",
    "db_schemas": "schema_id bigint, schema_name string, owner_id bigint",
    "db_objects": """
        object_id bigint, schema_id bigint, object_name string, type_desc string,
        created_at timestamp_ntz""",
    "db_permissions": """
        perm_class int, class_desc string, major_id bigint, column_no int,
        grantee_principal_id bigint, grantor_principal_id bigint, permission_name string,
        state_desc string""",
    "access_sessions": """
        session_id bigint, opened_at timestamp_ntz, user_name string, group_name string,
        resource_group string, pre_authorized boolean, context_json string""",
    "access_calls": """
        call_id bigint, session_id bigint, called_at timestamp_ntz, logged_at timestamp_ntz,
        call_kind string, schema_name string, table_name string, query_text string,
        predicates array<string>, lower_bound bigint, upper_bound bigint, num_partitions int,
        save_mode string, keep_definition boolean, column_names array<string>,
        column_types array<string>, input_rows bigint, role_name string,
        export_args struct<target_path string, target_env string, date_var string,
                           date_ini string, date_end string>,
        mount_args struct<storage_account string, container string, lake_path string,
                          mount_path string>,
        duration_ms bigint, timed_out boolean""",
    "stock_moves": """
        move_id bigint, object_id bigint, site_no int, sku string, move_kind string,
        move_date date, booked_at timestamp_ntz, quantity int, amount decimal(18,4), note string,
        label_bytes binary""",
    "move_changes": """
        change_id bigint, move_id bigint, change_kind string, changed_at timestamp_ntz,
        landed_at timestamp_ntz, sku string, move_date date, quantity int, amount decimal(18,4)""",
    "lake_lines": "file_path string, line_no int, landed_at timestamp_ntz, line_text string",
}

BATCH_BYTES = 64 << 30
# By default, Spark skips files a week older than the newest, which can drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
    # The file stream source rejects single-file paths, so use a glob matching a file or directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(TABLE_SCHEMAS[name]).parquet(pattern)
