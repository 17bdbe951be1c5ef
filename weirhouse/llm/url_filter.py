"""URL filtering against large host and path allowlists and blocklists, without shuffling pages.

Spark sorts the rules into shards by their 64-bit xxhash. Each executor fetches the shards once and
memory-maps them, so its workers share one copy and only read the parts they probe. Each URL is
expanded into a few candidate rule strings whose digests are looked up by binary search. Every hit
is verified against the stored string, since digests can collide.
"""

from __future__ import annotations

import math
import os
import string
from collections.abc import Sequence
from functools import lru_cache, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import concat_ranges, run_offsets
from weirhouse.llm.columns import (
    content_key,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from weirhouse.llm.tasks import arrow_column, struct_array
from weirhouse.operators.frames import unique_column_name
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import new_run_folder, stage_to_parquet

VERDICTS = ("allow", "block")
_ENTRY_BYTES = 16


class UrlFilter:
    """A reusable index of ``(host, path, verdict)`` rules for allowing or blocking URLs.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, with ties broken by the longer host; a rule with conflicting verdicts
    blocks. A null path matches all paths, and rows with a null host or verdict are ignored. An
    empty host, an unknown verdict, or a path without a leading slash raises ``ValueError``.

    An index larger than ``max_index_bytes`` is not distributed to the executors. The filter then
    falls back to a join, which gives the same result.
    """

    def __init__(
        self,
        rules: DataFrame,
        max_index_bytes: int = 4 << 30,
        shard_bytes: int = 64 << 20,
    ):
        self._rules = stage_to_parquet(_deduplicate_rules(rules), "rules")
        index_bytes, invalid_rule, self._depths, self._path_lengths = self._rules.agg(
            coalesce(F.sum(octet_length("rule") + _ENTRY_BYTES), lit(1)),
            F.min(when(~col("valid"), col("rule"))),
            sort_array(collect_set("depth"), asc=False),
            collect_set("path_length"),
        ).first()
        if invalid_rule is not None:
            raise ValueError(
                f"Rule '{invalid_rule}' needs a host, a path from '/' and one of {VERDICTS}"
            )
        self._shards = None
        if index_bytes <= max_index_bytes:
            self._shards = _distribute_index_shards(
                self._rules, math.ceil(index_bytes / shard_bytes)
            )

    def judge(
        self, pages: DataFrame, url_column: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict`` as columns.

        If no rule matches the URL as written, ``rule`` is null and the verdict comes from the
        normalized URL (no user info, port or trailing dot, and ``/`` for an empty path), so these
        variants cannot bypass a rule. If that has no match either, the verdict is ``default``.
        A null URL, or one without ``://``, has an empty host and path. Duplicate rows get the same
        result, and the number of probes is bounded regardless of URL length.
        """
        url = sanitize_text(url_column)
        host, path = (
            regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
        )
        pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
        normalized_host = regexp_replace(
            substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""
        )
        normalized_path = when(col("path") == "", "/").otherwise(col("path"))
        raw_probes = self._probes(col("host"), col("path"), as_written=True)
        probes = when(
            (normalized_host == col("host")) & (col("path") != ""), raw_probes
        ).otherwise(
            concat(
                raw_probes,
                self._probes(normalized_host, normalized_path, as_written=False),
            )
        )
        match_rules = self._joined if self._shards is None else self._probed
        return match_rules(pages, probes).withColumn(
            "verdict", coalesce("verdict", lit(default))
        )

    def _probes(self, host: Column, path: Column, as_written: bool) -> Column:
        """Build candidate rules for each host depth and path length in use, longest host first."""
        lengths = lit(self._path_lengths).cast("array<int>")
        lengths = F.filter(lengths, lambda length: length <= F.length(path))
        candidates = transform(
            lit(self._depths).cast("array<int>"),
            lambda depth: transform(
                lengths,
                lambda length: concat(
                    call_function("substring_index", host, lit("."), -depth),
                    left(path, length),
                ),
            ),
        )
        return transform(
            flatten(candidates),
            lambda rule: struct(
                rule.alias("rule"),
                xxhash64(rule).alias("digest"),
                lit(as_written).alias("as_written"),
            ),
        )

    def _probed(self, pages: DataFrame, probes: Column) -> DataFrame:
        probes_column = unique_column_name("_probes", pages)
        select_best = partial(_select_best_rules, self._shards)
        best_match = arrow_column(
            select_best, "rule string, verdict string", col(probes_column)
        )
        return with_struct_fields(
            with_struct_fields(pages, struct(probes.alias(probes_column))), best_match
        ).drop(probes_column)

    def _joined(self, pages: DataFrame, probes: Column) -> DataFrame:
        join_key = content_key(concat("host", "path"))
        candidates = pages.select(join_key.alias("key"), inline(probes))
        best_matches = (
            skew_join(candidates, self._rules, "rule")
            .groupBy("key")
            .agg(
                expr(
                    "max(struct(as_written, length(rule), depth, rule, blocks)) AS best"
                )
            )
            .selectExpr(
                "key",
                "if(best.as_written, best.rule, NULL) AS rule",
                "if(best.blocks, 'block', 'allow') AS verdict",
            )
        )
        return with_lookup(
            pages, join_key, best_matches, lambda match: match.dropFields("key")
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = sanitize_text("verdict")
    is_valid = (
        host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(*VERDICTS)
    )
    non_null_rules = rules.dropna(subset=["host", "verdict"])
    return non_null_rules.groupBy(concat(host, path).alias("rule")).agg(
        bool_or(verdict == "block").alias("blocks"),
        bool_and(is_valid).alias("valid"),
        F.max(regexp_count(host, lit(r"\.")) + 1).alias("depth"),
        F.max(F.length(path)).alias("path_length"),
    )


def _distribute_index_shards(rules: DataFrame, shards: int) -> tuple[str, ...]:
    """Write and distribute the sorted index shards, and return their file names.

    Executors that join later also receive the shards.
    """
    spark = rules.sparkSession
    folder = new_run_folder(spark, "url-index")
    entries = rules.select(xxhash64("rule").alias("digest"), "rule", "blocks")
    sorted_entries = entries.repartitionByRange(shards, "digest").sortWithinPartitions(
        "digest"
    )
    sorted_entries.write.parquet(folder)
    files = list(
        map(unquote, spark.read.schema(entries.schema).parquet(folder).inputFiles())
    )
    for file in files:
        spark.sparkContext.addFile(file)
    return tuple(file.rpartition("/")[2] for file in files)


@lru_cache(maxsize=1024)
def _memory_map_shard(name: str) -> pa.Table:
    """Memory-map a fetched shard, converting it to Arrow IPC on first use on each executor."""
    parquet_path = SparkFiles.get(name)
    arrow_path = f"{parquet_path}.arrow"
    if not os.path.exists(arrow_path):
        entries = pq.ParquetFile(parquet_path).read().combine_chunks()
        temp_path = f"{arrow_path}.{os.getpid()}"
        with pa.ipc.new_file(temp_path, entries.schema) as writer:
            writer.write_table(entries)
        os.replace(temp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(arrow_path)).read_all()


def find_verified_matches(
    entries: pa.Table, digests: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(probe indices, entry indices)`` of exact matches in the digest-sorted entries."""
    entry_digests = entries["digest"].to_numpy()
    starts = np.searchsorted(entry_digests, digests)
    counts = np.searchsorted(entry_digests, digests, "right") - starts
    probe_indices = np.repeat(np.arange(len(digests)), counts)
    entry_indices = concat_ranges(starts, counts)
    verified = np.flatnonzero(
        pc.equal(entries["rule"].take(entry_indices), rules.take(probe_indices))
    )
    return probe_indices[verified], entry_indices[verified]


def _select_best_rules(shards: Sequence[str], probes: pa.Array) -> pa.Array:
    rules, digests, as_written = probes.flatten().flatten()
    verdicts = np.full(len(rules), -1)
    for entries in map(_memory_map_shard, shards):
        hits, entry_indices = find_verified_matches(entries, digests.to_numpy(), rules)
        verdicts[hits] = entries["blocks"].take(entry_indices)

    hits = np.flatnonzero(verdicts >= 0)
    row_indices = np.repeat(np.arange(len(probes)), pc.list_value_length(probes))[hits]
    lengths = np.asarray(pc.utf8_length(rules))[hits]
    is_raw = np.asarray(as_written)[hits]
    best_indices = np.full(len(probes), -1)
    row_starts = run_offsets(row_indices)[:-1]
    best_indices[row_indices[row_starts]] = hits[
        np.lexsort((-lengths, ~is_raw, row_indices))[row_starts]
    ]
    best_indices = pa.array(best_indices, mask=best_indices < 0)
    return struct_array(
        rule=pc.if_else(as_written.take(best_indices), rules.take(best_indices), None),
        verdict=pc.take(VERDICTS, pc.take(verdicts, best_indices)),
    )
