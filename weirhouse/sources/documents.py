"""Read JSON documents from files maintained by administrators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    ltrim,
    raise_error,
)
from pyspark.sql.types import StructType

from weirhouse.functions.json_text import STRICT_JSON, parse_strict_json

SCHEMA_DOCUMENT = "schema string, objects array<struct<name string, type string>>"
_BYTE_ORDER_MARK = "\ufeff"


def read_documents(
    spark: SparkSession, folder: str, schema: StructType | str, name: str | None = None
) -> DataFrame:
    """Read one row per document from ``folder``, or only from its ``<name>.json`` file.

    Each UTF-8 file contains one document or an array of documents and may span multiple lines.
    A file that is missing, malformed or does not match ``schema`` raises an error naming the file.
    """
    path = folder if name is None else f"{folder}/{name}.json"
    _require_single_json_value(spark.read.text(path, wholetext=True))
    reader = spark.read.schema(schema).options(**STRICT_JSON)
    return reader.json(path, multiLine=True, mode="FAILFAST")


def _require_single_json_value(files_df: DataFrame) -> None:
    """Require exactly one JSON value per file, since Spark silently ignores any after the first."""
    content = ltrim("value", lit(_BYTE_ORDER_MARK))
    parsed = parse_strict_json(
        concat(lit('{"content":'), content, lit("}")), "content string"
    )
    error_message = concat(
        "_metadata.file_path", lit(" does not hold exactly one JSON value")
    )
    files_df.filter(parsed.isNull()).select(raise_error(error_message)).first()


def explode_schema_objects(documents_df: DataFrame) -> DataFrame:
    """Explode schema documents to one row per object. An empty list yields one null object."""
    return documents_df.select(
        col("schema").alias("schema_name"),
        inline_outer("objects").alias("object_name", "type_desc"),
        coalesce(array_size("objects"), lit(0)).alias("object_count"),
    )
