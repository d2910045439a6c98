"""Find the few duplicate keys in a very large set of mostly unique keys.

Each text produces tens or hundreds of keys. As Spark rows these would be larger than the corpus, so they are shuffled
as packed arrays and only the duplicates become rows. Each batch is split into at most about a thousand packets. When
there are more partitions than that, keys are routed through a multi-stage shuffle, which avoids tiny packets.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import Ragged, mix64, concat_ranges, find_runs
from tillhouse.llm.steps import ColumnBatch, map_groups, map_slices, settle
from tillhouse.settings import get_shuffle_partitions

KeyedRecords = tuple[np.ndarray, np.ndarray]

_KEYS_PER_PARTITION = 1 << 19
_FAN_OUT = 1024
_PACKED_COLUMNS = ("low", "high", "records")
_PACKET_SCHEMA = "part long, low binary, high binary, records binary"


class KeySpace:
    """Maps hashes to shorter keys made of a partition id and 32 bits within the partition.

    The partition count scales with the expected number of keys, so that one task can sort a partition. About one key
    in 8,000 collides with another, which can cause false positives but never false negatives.
    """

    def __init__(self, spark: SparkSession, expected_keys: int):
        self.parts = max(
            expected_keys // _KEYS_PER_PARTITION + 1, 2 * get_shuffle_partitions(spark)
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.parts << 32)).view(np.int64)


def find_duplicate_keys(
    texts: DataFrame,
    key_space: KeySpace,
    hash_batch: Callable[[pa.RecordBatch], KeyedRecords],
    record_dtype: np.dtype,
) -> DataFrame:
    """Return `key` and the integer fields of `record_dtype` for every occurrence of a duplicate key, materialized.

    `hash_batch` maps a batch of rows with a `text` column to 64-bit hashes and one record per hash.
    """

    def pack_batch(reach: int, batch: pa.RecordBatch) -> ColumnBatch:
        hashes, records = hash_batch(batch)
        return _pack(key_space.shorten(hashes), records, reach)

    def repack(reach: int, packets: pa.Table) -> ColumnBatch:
        if _are_known_duplicates(packets):
            return {name: packets[name] for name in ("part", *_PACKED_COLUMNS)}
        return _pack(*_unpack(packets, record_dtype), reach)

    def select_duplicates(packets: pa.Table) -> ColumnBatch:
        keys, records = _unpack(packets, record_dtype)
        indices = np.argsort(keys)
        if not _are_known_duplicates(packets):
            counts = find_runs(keys[indices])[1]
            indices = indices[np.repeat(counts > 1, counts)]
        return {
            "key": keys[indices],
            **{name: records[name][indices] for name in record_dtype.names},
        }

    reach = 1
    while reach * _FAN_OUT < key_space.parts:
        reach *= _FAN_OUT
    packets = map_slices(texts, "text", partial(pack_batch, reach), _PACKET_SCHEMA)
    while reach > 1:
        # Salt the packets covering `reach` partitions into as many buckets, so each is the size of one partition.
        salted = packets.withColumn(
            "lane", pmod(xxhash64("low", "records"), lit(reach))
        )
        reach //= _FAN_OUT
        packets = map_groups(
            salted, ["part", "lane"], partial(repack, reach), _PACKET_SCHEMA
        )
    return settle(
        map_groups(
            packets,
            ["part"],
            select_duplicates,
            ", ".join(f"{name} long" for name in ("key", *record_dtype.names)),
        )
    )


def _pack(keys: np.ndarray, records: np.ndarray, reach: int) -> ColumnBatch:
    """Pack keys and records into one packet per `reach` consecutive partitions.

    Two occurrences are enough to identify a duplicate. Any further occurrences go to a separate partition with a
    negative id, so hot keys do not cause skew.
    """
    partition_ids = (keys >> 32) // reach
    key_order = np.argsort(keys)
    extra_indices = key_order[concat_ranges(0, find_runs(keys[key_order])[1]) > 1]
    partition_ids[extra_indices] = -1 - int(
        mix64(records.take(extra_indices).view(np.uint64)).sum() >> 2
    )
    partition_order = np.argsort(partition_ids, kind="stable")
    starts, lengths = find_runs(partition_ids[partition_order])
    # Store the high and low 32 bits separately: the high halves are nearly constant and compress very well.
    key_halves = keys[partition_order].view("<u4")
    columns = zip(
        _PACKED_COLUMNS,
        (
            key_halves[::2].copy(),
            key_halves[1::2].copy(),
            records.take(partition_order),
        ),
    )
    packed = {
        name: Ragged.of_lengths(values, lengths).to_binary() for name, values in columns
    }
    return {"part": partition_ids[partition_order[starts]], **packed}


def _unpack(packets: pa.Table, record_dtype: np.dtype) -> KeyedRecords:
    low, high, records = (
        Ragged.of_bytes(packets[name].combine_chunks()).values
        for name in _PACKED_COLUMNS
    )
    return high.view("<u4").astype(np.int64) << 32 | low.view("<u4"), records.view(
        record_dtype
    )


def _are_known_duplicates(packets: pa.Table) -> bool:
    return packets["part"][0].as_py() < 0
