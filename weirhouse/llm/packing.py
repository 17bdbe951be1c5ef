"""Bin-pack document pieces into as few training sequences as possible, reporting lower bounds.

Packing shuffles only piece keys and lengths. These are hash-partitioned, and each partition is
packed with best-fit decreasing and checked against a lower bound. A partition that meets its bound
is optimal and left unchanged. The others are paired and exchange pieces, so that one gets the
fullest sequences of both and the other all their unused capacity, and are then repacked. This
repeats until the result stops improving.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from weirhouse.llm.arrays import lengths_to_offsets, run_offsets
from weirhouse.llm.bins import (
    best_fit_decreasing,
    bin_count_lower_bound,
    underfilled_bin_mask,
)
from weirhouse.llm.columns import with_lookup
from weirhouse.llm.tasks import Columns, map_groups, to_numpy_columns
from weirhouse.operators.frames import unique_column_name
from weirhouse.workspace import stage_to_parquet, stage_with_cleanup

_PLACEMENT_SCHEMA = "key bigint, length bigint, part bigint, bin bigint, offset bigint, lower_bound bigint"
# Partitions are paired within ranges of this size, so that no single task has to list them all.
_NEIGHBOURHOOD = 4096


class Packing(NamedTuple):
    """The packed ``pieces`` and optimality ``certificates`` of ``(part, sequences, lower_bound)``.

    No packing of a partition's pieces can use fewer sequences than its lower bound.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int,
    length_column: str = "length",
    partition_pieces: int = 16_384,
) -> Packing:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are placed contiguously and never split. Duplicate rows are separate pieces, and pieces
    of equal length are placed in their stored order. Rows with a null or zero length get null in
    both columns. A length that is negative or above ``capacity`` raises ``ValueError``.
    """
    key_column = unique_column_name("_piece", pieces)
    length = col(length_column).cast("bigint")
    staged = stage_to_parquet(
        pieces.withColumn(key_column, monotonically_increasing_id()), "pieces"
    )
    nonempty = staged.filter(length != 0)
    num_pieces, num_valid = nonempty.agg(
        F.count("*"), count_if(length.between(0, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 0 and {capacity}"
        )
    partition_id = pmod(
        xxhash64(key_column), lit(max(1, math.ceil(num_pieces / partition_pieces)))
    )
    items = nonempty.select(
        col(key_column).alias("key"), length.alias("length"), partition_id.alias("part")
    )
    placements = stage_with_cleanup(
        pieces.sparkSession, lambda: _pack_items(items, capacity), "places"
    )
    lookup = placements.selectExpr(
        "key", "shiftleft(part, 32) + bin AS sequence_id", "offset"
    )
    packed = with_lookup(
        staged, col(key_column), lookup, lambda match: match.dropFields("key")
    )
    return Packing(packed.drop(key_column), _build_certificates(placements))


def _build_certificates(placements: DataFrame) -> DataFrame:
    return placements.groupBy("part").agg(
        (F.max("bin") + 1).alias("sequences"), F.max("lower_bound").alias("lower_bound")
    )


def _pack_items(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each partition, then repack pairs of partitions that exceed their lower bounds.

    Stops once an iteration reduces neither the sequence count nor the number of such partitions,
    or when fewer than two of them remain.
    """

    def pack_groups(rows: DataFrame, group_key: str, pack_fn) -> DataFrame:
        return map_groups(
            rows,
            [group_key],
            partial(pack_fn, capacity),
            _PLACEMENT_SCHEMA,
            ["key"],
            slice_bytes=0,
        )

    placements = stage_to_parquet(
        pack_groups(items, "part", _build_initial_packing), "places"
    )
    previous_cost = (math.inf, math.inf)
    for iteration in count():
        certificates = _build_certificates(placements)
        above_bound = col("sequences") > col("lower_bound")
        num_sequences, num_above_bound = certificates.agg(
            F.sum("sequences"), count_if(above_bound)
        ).first()
        if num_above_bound < 2 or (num_sequences, num_above_bound) >= previous_cost:
            return placements
        previous_cost = num_sequences, num_above_bound
        range_start = expr(f"part - part % {_NEIGHBOURHOOD}")
        pairing_window = Window.partitionBy(range_start).orderBy(
            xxhash64("part", lit(iteration))
        )
        pair_id = range_start + shiftright(row_number().over(pairing_window) - 1, 1)
        pairs = certificates.filter(above_bound).select("part", pair_id.alias("pair"))
        repacked = pack_groups(
            placements.join(pairs, "part"), "pair", _repack_after_exchange
        )
        placements = stage_to_parquet(
            placements.join(pairs, "part", "left_anti").unionByName(repacked), "places"
        )


def _build_initial_packing(
    capacity: int, rows: pa.RecordBatch, _: np.ndarray
) -> Columns:
    keys, lengths, partition_ids = to_numpy_columns(rows, "key", "length", "part")
    return _build_placements(
        keys,
        lengths,
        partition_ids[0],
        best_fit_decreasing(lengths, capacity),
        capacity,
    )


def _repack_after_exchange(
    capacity: int, rows: pa.RecordBatch, _: np.ndarray
) -> Columns:
    """Exchange bins between two partitions and repack each one.

    Bins move intact, so a partition can fall back to its existing bins if repacking is worse.
    """
    keys, lengths, partition_ids, bins = to_numpy_columns(
        rows, "key", "length", "part", "bin"
    )
    bins = np.unique(partition_ids << 32 | bins, return_inverse=True)[1]
    partition_ids = np.where(
        underfilled_bin_mask(lengths, bins), partition_ids.min(), partition_ids.max()
    )
    results = []
    for partition_id in np.unique(partition_ids):
        mask = partition_ids == partition_id
        existing_bins = np.unique(bins[mask], return_inverse=True)[1]
        best_bins = min(
            best_fit_decreasing(lengths[mask], capacity), existing_bins, key=np.max
        )
        results.append(
            _build_placements(
                keys[mask], lengths[mask], partition_id, best_bins, capacity
            )
        )
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _build_placements(
    keys: np.ndarray,
    lengths: np.ndarray,
    partition_id: int,
    bins: np.ndarray,
    capacity: int,
) -> Columns:
    order = np.lexsort((-lengths, bins))
    starts = lengths_to_offsets(lengths[order])[:-1]
    bin_offsets = run_offsets(bins[order])
    return {
        "key": keys[order],
        "length": lengths[order],
        "part": np.full(len(keys), partition_id),
        "bin": bins[order],
        "offset": starts - np.repeat(starts[bin_offsets[:-1]], np.diff(bin_offsets)),
        "lower_bound": np.full(len(keys), bin_count_lower_bound(lengths, capacity)),
    }
