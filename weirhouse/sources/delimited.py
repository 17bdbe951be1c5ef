"""Parse unquoted delimited text and validate each line against a record layout."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    struct,
    trim,
    when,
)

from weirhouse.functions.dates import to_utc_ntz
from weirhouse.functions.digests import set_digest
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.sinks.stored_table import StoredTable

LINE_KEY = ["file_path", "line_no"]
IS_LOADED = "status = 'ok'"
IS_SKIPPED = "status IN ('blank', 'header')"
IS_REJECTED = f"NOT ({IS_LOADED} OR {IS_SKIPPED})"


@dataclass(frozen=True)
class FieldSpec:
    """A field whose trimmed text must match ``pattern`` and, unless empty, cast to ``sql_type``.

    Empty fields parse as null. ``problem`` is the status assigned when validation fails.
    """

    name: str
    sql_type: str
    pattern: str
    problem: str

    def value(self, text: Column) -> Column:
        """Cast the text to the field's type, returning null if it is empty or the cast fails."""
        return nullif(text, lit("")).try_cast(self.sql_type)

    def accepts(self, text: Column) -> Column:
        """Return a boolean column indicating whether the text is valid for this field."""
        matches = text.rlike(rf"(?s)\A(?:{self.pattern})\z")
        return matches & ((text == "") | self.value(text).isNotNull())


@dataclass(frozen=True)
class RecordLayout:
    """The fields of a record. A line that starts with the first field's name is a header."""

    fields: Sequence[FieldSpec]
    separator: str = ";"

    def judge(self, lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Validate each ``line_text``, adding a ``status`` and, if ``ok``, the parsed fields.

        Other statuses are ``blank``, ``header``, ``bad_width`` or the first invalid field's
        ``problem``. ``passthrough_cols`` are extra columns to keep. Supports streaming DataFrames.
        """
        raw_values = [trim(get("_fields", i)) for i in range(len(self.fields))]
        status = (
            when(expr("coalesce(trim(line_text), '') = ''"), "blank")
            .when(raw_values[0] == self.fields[0].name, "header")
            .when(size("_fields") != len(self.fields), "bad_width")
        )
        for field, text in zip(self.fields, raw_values):
            status = status.when(~field.accepts(text), field.problem)
        parsed_values = [
            when(expr(IS_LOADED), field.value(text)).alias(field.name)
            for field, text in zip(self.fields, raw_values)
        ]
        # Explode a single-element array so downstream filters don't repeat the split per predicate.
        split_fields = explode(array(split("line_text", re.escape(self.separator))))
        return (
            lines_df.withColumn("_fields", split_fields)
            .withColumn("status", explode(array(status.otherwise("ok"))))
            .select(*LINE_KEY, "line_text", "status", *parsed_values, *passthrough_cols)
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files under ``folder`` as ``(file_path, line_no, landed_at, line_text)``.

    Large files are read in parallel splits, and lines are numbered consecutively across splits.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("line_text"),
    )
    order_cols = ["file_block_start", "serial"]
    numbered_df = with_preceding_aggregates(
        lines_df, ["file_path"], order_cols, sums={"above": lit(1)}
    )
    return numbered_df.selectExpr(
        "file_path", "int(above + 1) AS line_no", "landed_at", "line_text"
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return files with the same content as an earlier file, identified by ``original_path``.

    Files are compared by digest, so no file's lines are collected on a single node.
    """
    files_df = lines_df.groupBy("file_path").agg(
        set_digest("line_no", "line_text").alias("content"),
        count("*").alias("line_count"),
        F.min("landed_at").alias("landed_at"),
    )
    originals_df = files_df.groupBy("content").agg(
        min_by("file_path", struct("landed_at", "file_path")).alias("original_path"),
        F.min("landed_at").alias("original_landed_at"),
        F.max("line_count").alias("line_count"),
    )
    return (
        skew_join(files_df, originals_df, ["content", "line_count"])
        .filter("file_path != original_path")
        .select(
            "file_path",
            "landed_at",
            "line_count",
            "original_path",
            "original_landed_at",
        )
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid parsed records with their source file and line number."""
    return validated_df.filter(IS_LOADED).drop("line_text", "status")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and the rejection reason in ``status``."""
    return validated_df.filter(IS_REJECTED).select(*LINE_KEY, "line_text", "status")


def load_lines(
    lines_df: DataFrame,
    layout: RecordLayout,
    table: StoredTable,
    quarantine: StoredTable,
) -> DataFrame:
    """Idempotently append valid records to ``table`` and rejected lines to ``quarantine``.

    Return the contents of both tables plus the skipped lines, each with its status.
    """
    validated_df = layout.judge(lines_df)
    table.append_missing(get_valid_records(validated_df), LINE_KEY)
    quarantine.append_missing(get_rejected_lines(validated_df), LINE_KEY)
    result_dfs = [
        table.read().withColumn("status", lit("ok")),
        quarantine.read(),
        validated_df.filter(IS_SKIPPED),
    ]
    return union(result_dfs).select(*validated_df.columns).drop("line_text")
