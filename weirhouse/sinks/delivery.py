"""Deliver each export in a batch to its own Parquet directory in the target environment's lake."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, btrim, col, expr, lit, split
from pyspark.sql.types import StructType

from weirhouse.operators.frames import empty_df, union
from weirhouse.operators.joins import skew_join
from weirhouse.sinks import mounted_delivery
from weirhouse.sinks.export_batch import (
    get_latest_runnable_requests,
    select_export_rows,
)
from weirhouse.sinks.stored_table import Partitioning, StoredTable
from weirhouse.sources.lake import Lake
from weirhouse.workspace import Folder, literal_path, stage_to_parquet

_CALL_ID_PARTITIONING = Partitioning("delivery", "call_id")
_LOADED_DIR = "loaded"
_PARTS_DIR = "parts"
_SUPERSEDED_DIR = "superseded"
_MAX_PARALLEL_FS_CALLS = 16


def with_delivery_status(
    exports_df: DataFrame, environments: Sequence[str]
) -> DataFrame:
    """Add each export's ``location`` in the ``target_env`` lake and its delivery ``status``.

    ``bad_target``  the environment is unknown, or the path is null or has an invalid segment
    ``superseded``  a later export targets the same directory, an ancestor or a descendant
    ``delivered``   all other exports

    Each location is exploded into its path prefixes to avoid comparing exports pairwise.
    """
    location = btrim("target_path", lit("/"))
    is_valid_path = ~arrays_overlap(split(location, "/"), lit(["", ".", ".."]))
    is_valid_target = (
        col("target_env").isin(list(environments)) & is_valid_path
    ).eqNullSafe(True)
    exports_df = exports_df.withColumn("location", location)
    prefixes_df = exports_df.filter(is_valid_target).selectExpr(
        "call_id",
        "target_env",
        "location",
        "struct(called_at, call_id) AS turn",
        """explode(transform(
            split(location, '/'), (name, depth) -> substring_index(location, '/', depth + 1)
        )) AS folder""",
    )
    latest_df = prefixes_df.groupBy("target_env", "folder").agg(
        expr("max(turn) FILTER (WHERE folder = location) AS latest_at"),
        F.max("turn").alias("latest_within"),
    )
    status_df = (
        skew_join(prefixes_df, latest_df, ["target_env", "folder"])
        .groupBy("call_id")
        .agg(
            expr(
                "bool_or(turn < IF(folder = location, latest_within, latest_at)) AS overtaken"
            )
        )
        .selectExpr("call_id", "IF(overtaken, 'superseded', 'delivered') AS status")
    )
    return exports_df.join(status_df, "call_id", "left").fillna(
        {"status": "bad_target"}
    )


class ExportDelivery:
    """A run whose ``plan``, stored in ``folder``, lists each export's table and destination.

    A single job stages all exports for a lake in a hidden directory of that lake. They are then
    renamed into place, and any data they replace is archived in the hidden directory. A
    restarted run reuses the stored plan and resumes where it stopped.

    If the lake is mounted on all nodes, the executors also rename and list the directories. If
    it is only accessible through Hadoop, the driver does so using a thread pool.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.plan = StoredTable(spark, f"{folder}/plan")
        self._environments = sorted(set(lake.settings.environments.values()))

    def run(
        self, requests_df: DataFrame, source: DataFrame, date_columns: Sequence[str]
    ) -> None:
        """Deliver rows from ``source`` for the latest allowed, valid request per table."""
        if not self.plan.exists():
            plan_df = with_delivery_status(
                stage_to_parquet(get_latest_runnable_requests(requests_df)),
                self._environments,
            )
            self.plan.overwrite(
                plan_df, notes={"work_folder": f"_delivery-{uuid4().hex}"}
            )
        for account, deliveries in self._by_account():
            root_dir = Folder(self.spark, self.lake.address(account, account))
            work_dir = root_dir.child(self.plan.notes()["work_folder"])
            deliver = (
                _deliver_in_tasks
                if root_dir.mounted_path()
                else _deliver_through_hadoop
            )
            deliver(
                select_export_rows(deliveries, source, date_columns),
                source,
                deliveries,
                work_dir,
                root_dir,
            )

    def exports(self) -> DataFrame:
        """Deduplicate the plan to one row per call, as a table name can match several objects."""
        return self.plan.read().drop("object_id").distinct()

    def read(self, schema: StructType) -> DataFrame:
        """Read the current contents of the delivered locations, adding each row's ``call_id``."""
        dfs = [
            empty_df(self.spark, schema).withColumn("call_id", lit(0).cast("bigint"))
        ]
        for account, deliveries in self._by_account():
            if root_path := Folder(
                self.spark, self.lake.address(account, account)
            ).mounted_path():
                dfs.append(
                    mounted_delivery.read_delivered(deliveries, root_path, schema)
                )
                continue
            locations = [location for _, location in _iter_deliveries(deliveries)]
            df = self.lake.read_at(account, account, locations, schema)
            calls_df = deliveries.selectExpr("location AS folder", "call_id").distinct()
            dfs.append(skew_join(df, calls_df, "folder").drop("folder"))
        return union(dfs)

    def _by_account(self) -> Iterator[tuple[str, DataFrame]]:
        delivered_df = self.plan.read().filter("status = 'delivered'")
        for (environment,) in delivered_df.select("target_env").distinct().collect():
            account = self.lake.settings.storage_account(environment)
            yield account, delivered_df.filter(col("target_env") == environment)


def _deliver_in_tasks(
    rows: DataFrame, source: DataFrame, deliveries: DataFrame, work: Folder, top: Folder
) -> None:
    if not work.exists(_LOADED_DIR):
        with work.new_child("load", keep=True) as path:
            mounted_path = Folder(work.spark, path).mounted_path()
            parts_df = mounted_delivery.write_parts(
                rows, source.columns, deliveries, mounted_path
            )
            parts_df.write.parquet(f"{path}/{_PARTS_DIR}")
        work.publish_text(_LOADED_DIR, path.rpartition("/")[2])
    staging_dir = work.child(work.read_text(_LOADED_DIR))
    archive_dir = work.child(_SUPERSEDED_DIR)
    reader = work.spark.read.schema(mounted_delivery.PARTS_SCHEMA)
    parts_df = reader.parquet(literal_path(staging_dir.child(_PARTS_DIR).path))
    mounted_delivery.commit_deliveries(
        parts_df,
        deliveries,
        staging_dir.mounted_path(),
        top.mounted_path(),
        archive_dir.mounted_path(),
    )


def _deliver_through_hadoop(
    rows: DataFrame, source: DataFrame, deliveries: DataFrame, work: Folder, top: Folder
) -> None:
    if not work.exists(_LOADED_DIR):
        _stage_deliveries(rows, source, deliveries, work)
    _commit_deliveries(deliveries, work, top)


def _iter_deliveries(deliveries: DataFrame) -> Iterator[Row]:
    """Fetch only the ``(call_id, location)`` pairs to the driver, one partition at a time."""
    return (
        deliveries.selectExpr("string(call_id)", "location")
        .distinct()
        .toLocalIterator()
    )


def _for_each_delivery(
    deliveries: DataFrame, action: Callable[[str, str], None]
) -> None:
    """Run a file system action for each ``(call_id, location)`` in a thread pool."""
    with ThreadPoolExecutor(_MAX_PARALLEL_FS_CALLS) as pool:
        for future in [
            pool.submit(action, *delivery) for delivery in _iter_deliveries(deliveries)
        ]:
            future.result()


def _stage_deliveries(
    rows: DataFrame, source: DataFrame, deliveries: DataFrame, work: Folder
) -> None:
    """Stage one partition per delivery. Empty deliveries get a schema-only Parquet file."""
    with work.new_child("load", keep=True) as path:
        _CALL_ID_PARTITIONING.write(rows, path, source.columns)
        staging_dir = Folder(work.spark, path)
        template_dir = staging_dir.child("_blank")
        staged_partitions = _CALL_ID_PARTITIONING.subfolders(staging_dir)
        empty_df(work.spark, source.schema).write.parquet(template_dir.path)
        (file_name,) = (
            name for name in template_dir.names() if name.endswith(".parquet")
        )
        empty_parquet = template_dir.read_bytes(file_name)

        def write_empty_if_missing(call_id: str, _: str) -> None:
            if call_id not in staged_partitions:
                staging_dir.child(
                    f"{_CALL_ID_PARTITIONING.name}={call_id}"
                ).publish_bytes(file_name, empty_parquet)

        _for_each_delivery(deliveries, write_empty_if_missing)
    work.publish_text(_LOADED_DIR, path.rpartition("/")[2])


def _commit_deliveries(deliveries: DataFrame, work: Folder, top: Folder) -> None:
    """Move the partitions still in staging to their target locations under ``top``."""
    staging_dir = work.child(work.read_text(_LOADED_DIR))
    pending_partitions = _CALL_ID_PARTITIONING.subfolders(staging_dir)

    def commit_delivery(call_id: str, location: str) -> None:
        if call_id in pending_partitions:
            if top.exists(location):
                top.child(location).move_to(work.child(f"{_SUPERSEDED_DIR}/{call_id}"))
            staging_dir.child(pending_partitions[call_id]).move_to(top.child(location))

    _for_each_delivery(deliveries, commit_delivery)
