"""Tests for lake folders, mounts, JSON and text sources. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import os
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_sql,
    row_multiset,
    configured,
    get_parquet_mtimes,
    make_df,
)
from weirhouse import Lake
from weirhouse.operators.ordered import MIN_RANGE_ROWS_KEY
from weirhouse.plans import activity, activity_sql, loads
from weirhouse.plans.inputs import TRUSTED
from weirhouse.sources.delimited import read_lines
from weirhouse.sources.documents import (
    SCHEMA_DOCUMENT,
    explode_schema_objects,
    read_documents,
)

GENERATED_MOUNT_POINT = r"/mnt/APP/\d{14}[a-z]{20}/"
MALFORMED_DOCUMENTS = {
    "cut_off": '{\n  "schema": "core",\n  "objects": [',
    "run_together": '{"schema": "a", "objects": []}\n{"schema": "b", "objects": []}',
    "wrong_shape": '{"schema": "a", "objects": 5}',
}


def test_lake_without_root_uses_configured_host(spark):
    lake = Lake(spark)
    address = lake.resolve(lake.mount("lakeuat", "raw", "moves/") + "2024")
    assert address == "abfss://raw@lakeuat.dfs.lake.example/moves/2024"


def test_rows_include_source_folder_with_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    folders = ["", "moves", "moves/año 1+1", "moves/100%/x"]
    for i, folder in enumerate(folders):
        target = lake.address("lakeuat", "raw", folder)
        make_df(spark, "no int", [(i,)]).write.parquet(target, "append")
    Path(lake.address("lakeuat", "texts", "in")).mkdir(parents=True)
    Path(lake.address("lakeuat", "texts", "in/a b%.txt")).write_text("line")

    assert row_multiset(lake.read(lake.mount("lakeuat", "raw", ""))) == row_multiset(
        zip(folders, range(4))
    )
    text_df = lake.read(lake.mount("lakeuat", "texts", "in"), file_format="text")
    assert row_multiset(text_df) == row_multiset([("in", "line")])


def test_remount_replaces_source_and_unmount_preserves_files(
    spark, connection, odd_inputs
):
    lake = connection.lake()
    for name in ("a", "b"):
        make_df(spark, "no int", [(1,)]).write.parquet(
            lake.address("lakeuat", "raw", name)
        )
        assert (
            connection.mount("lakeuat", "raw", name, "/mnt/APP/in/") == "/mnt/APP/in/"
        )
    assert row_multiset(lake.read("/mnt/APP/in")) == row_multiset([("b", 1)])

    mtimes = get_parquet_mtimes(odd_inputs.folder)
    assert connection.unmount("/mnt/APP/in/") and not connection.unmount("/mnt/APP/in/")
    assert get_parquet_mtimes(odd_inputs.folder) == mtimes
    with pytest.raises(FileNotFoundError):
        lake.read("/mnt/APP/in")


def test_mount_prefix_is_enforced_only_in_test_environment(connection, odd_inputs):
    with pytest.raises(ValueError, match="/mnt/APP/"):
        connection.mount("lakeuat", "raw", "a", "/mnt/app/a")
    production = odd_inputs.connect(replace(TRUSTED, resource_group="rg-pro"))
    assert production.mount("lakepro", "raw", "a", "/data/a") == "/data/a"


def test_generated_mount_points_are_unique(connection):
    mount_points = {connection.mount("lakeuat", "raw", "a") for _ in range(3)}
    assert len(mount_points) == 3 and all(
        re.fullmatch(GENERATED_MOUNT_POINT, path) for path in mount_points
    )


def test_logged_mount_requests(spark, data_dir):
    requests = activity.mount_requests(spark, data_dir)
    deterministic_df = requests.drop("mount_point")
    assert_matches_sql(
        deterministic_df, activity_sql.MOUNT_SOURCES_AND_PREFIXES, data_dir
    )
    generated_mounts = [
        row for row in requests.collect() if row.mount_point != row.mount_prefix
    ]
    assert len({row.mount_point for row in generated_mounts}) == len(generated_mounts)
    for row in generated_mounts:
        assert re.fullmatch(GENERATED_MOUNT_POINT, row.mount_point)
        assert row.mount_point.startswith(row.mount_prefix)


def test_reads_json_object_or_array(spark, tmp_path):
    document = {
        "schema": "diseño",
        "objects": [{"name": 'a"\n', "type": "VIEW"}, {"name": "b"}],
    }
    documents = [
        {"schema": "bare", "objects": []},
        {"schema": "other", "objects": [], "extra": 1},
    ]
    for name, content in {"one": document, "many": documents}.items():
        text = json.dumps(content, indent=2, ensure_ascii=False)
        (tmp_path / f"{name}.json").write_text(
            text, "utf-8-sig" if name == "one" else "utf-8"
        )
    assert row_multiset(
        explode_schema_objects(read_documents(spark, str(tmp_path), SCHEMA_DOCUMENT))
    ) == row_multiset(
        [
            ("diseño", 'a"\n', "VIEW", 2),
            ("diseño", "b", None, 2),
            ("bare", None, None, 0),
            ("other", None, None, 0),
        ]
    )
    assert read_documents(spark, str(tmp_path), SCHEMA_DOCUMENT, "one").count() == 1


@pytest.mark.parametrize("name", ["missing", *MALFORMED_DOCUMENTS])
def test_unreadable_document_error_includes_file_name(spark, tmp_path, name):
    for file_stem, text in MALFORMED_DOCUMENTS.items():
        (tmp_path / f"{file_stem}.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match=f"{name}.json"):
        read_documents(spark, str(tmp_path), SCHEMA_DOCUMENT, name).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "large.csv").write_text("\r\n".join(lines) + "\r\n")
    os.utime(tmp_path / "large.csv", (86_400, 86_400))
    options = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.session.timeZone": "Asia/Tokyo",
        MIN_RANGE_ROWS_KEY: 10,
    }
    with configured(spark, options):
        actual = row_multiset(read_lines(spark, str(tmp_path)).drop("file_path"))
    assert actual == row_multiset(
        (line_no, datetime(1970, 1, 2), text) for line_no, text in enumerate(lines, 1)
    )


def test_loads_count_files_directly_from_lake(spark, empty_dir, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "site_no;sku\n7;A;2024-02-29;-3;\n7;A;2023-02-29;1;2\n"
        )
    loaded = loads.lake_text_load(spark, empty_dir, files=str(tmp_path))
    statuses = [(1, "header"), (2, "ok"), (3, "bad_date")]
    assert row_multiset(loaded.select("line_no", "status")) == row_multiset(
        statuses * 2
    )
    (duplicate,) = loads.resent_count_files(
        spark, empty_dir, files=str(tmp_path)
    ).collect()
    assert duplicate.file_path.endswith("b.csv") and duplicate.original_path.endswith(
        "a.csv"
    )
