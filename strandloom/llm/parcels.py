"""Shuffle billions of small records by packing them into a few rows (*parcels*), with a compressed blob per field.

With one Spark row per word or suffix, the row overhead would exceed the payload. Spark still handles partitioning,
sorting and spilling, and recomputes data after an executor is lost.

Records are routed to *shards*, of which a large corpus has millions. A batch is never partitioned that finely in one
step: it is split into one parcel per *bundle* (a range of shards), and each subsequent level subdivides the bundles.
This keeps parcels large at any scale. Only the levels needed to reach every task require a shuffle; the remaining
levels sort within partitions.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from strandloom.functions.vectorized import find_run_starts
from strandloom.llm.ragged import Ragged
from strandloom.session import get_shuffle_partitions

# Maximum number of parcels that a batch is split into.
FAN_OUT = 256

# Number of records buffered from a bundle before they are repartitioned for the next level.
RELAY_RECORDS = 1 << 18


class Routes(NamedTuple):
    """Multi-level partitioning plan. `spans` holds the number of shards per bundle at each level, ending in 1."""

    n_shards: int
    spans: tuple[int, ...]
    n_tasks: int

    @classmethod
    def to(cls, min_shards: int, n_tasks: int) -> "Routes":
        """Plan at least `min_shards` shards, and at least one per task, using the fewest levels and shuffles."""
        min_shards = max(min_shards, n_tasks)
        n_levels = next(n for n in count(1) if FAN_OUT**n >= min_shards)
        n_bundles = [1]
        for levels_left in range(n_levels, 0, -1):
            min_fan_out = next(
                fan_out
                for fan_out in count(1)
                if n_bundles[-1] * fan_out**levels_left >= min_shards
            )
            n_bundles.append(
                n_bundles[-1]
                * max(min_fan_out, min(ceil(n_tasks / n_bundles[-1]), FAN_OUT))
            )
        return cls(
            n_bundles[-1], tuple(n_bundles[-1] // n for n in n_bundles[1:]), n_tasks
        )

    def n_shuffles(self) -> int:
        return 1 + sum(self.n_shards // span < self.n_tasks for span in self.spans)


def plan_routes(rows: DataFrame, total_size: int, max_shard_size: int) -> Routes:
    """Plan routes with enough shards to split `total_size` into at most `max_shard_size` per shard."""
    return Routes.to(
        ceil(total_size / max_shard_size), get_shuffle_partitions(rows.sparkSession)
    )


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def _group_by_bundle(
    batches: Iterator[pa.RecordBatch], max_records: float = np.inf
) -> Iterator[pa.Table]:
    """Yield one table per bundle, flushing early once it reaches `max_records`. Input must be sorted by bundle."""
    buffer, n_buffered, current_bundle = [], 0, None
    for batch in batches:
        for row, (bundle, n_records) in enumerate(
            zip(*batch.select(["bundle", "n_records"]).to_pydict().values())
        ):
            if buffer and (bundle != current_bundle or n_buffered >= max_records):
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(batch.slice(row, 1))
            n_buffered = n_buffered + n_records
            current_bundle = bundle
    if buffer:
        yield pa.Table.from_batches(buffer)


def _blobs_to_numpy(blobs: pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    buffer = bytearray()
    for blob in blobs:
        buffer += decompress(blob.as_buffer())
    return np.frombuffer(buffer, dtype)


class ParcelCodec:
    """Serialize and deserialize one record type. Fields are numeric, or `binary` for variable-length bytes."""

    def __init__(self, **fields: str):
        self.records = pa.schema(
            {name: pa.type_for_alias(alias) for name, alias in fields.items()}
        )
        self.blobs = [
            "in_bundle",
            *fields,
            *(f"{name}_lengths" for name, alias in fields.items() if alias == "binary"),
        ]
        self.schema = ", ".join(
            ["bundle int", "n_records long", *(f"{name} binary" for name in self.blobs)]
        )

    def batch(self, **fields: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Build a record batch from one array per field. Omitted fields default to 0 or empty bytes."""
        n_records = len(next(iter(fields.values())))
        for field in self.records:
            if field.name not in fields:
                fields[field.name] = pa.repeat(
                    b"" if field.type == pa.binary() else 0, n_records
                )
        return pa.record_batch(
            {name: fields[name] for name in self.records.names}
        ).cast(self.records)

    def pack(
        self, records: pa.RecordBatch, keys: np.ndarray, routes: Routes, level: int = 0
    ) -> pa.RecordBatch:
        """Pack records into rows of `schema`, routing each record to shard `key % routes.n_shards`."""
        # Otherwise Arrow's allocator retains the memory used to build the records, on top of what numpy allocates here.
        pa.default_memory_pool().release_unused()
        bundles, in_bundle = np.divmod(
            (keys % routes.n_shards).astype(np.uint32), routes.spans[level]
        )
        order = np.argsort(
            bundles.astype(np.min_scalar_type(bundles.max(initial=0))), kind="stable"
        )
        bundles = bundles[order]
        bounds = np.append(find_run_starts(bundles), len(bundles))
        compressor = zstandard.ZstdCompressor(level=2)

        def compress(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                map(compressor.compress, Ragged(values, offsets).rows()), pa.binary()
            )

        packed = {
            "bundle": bundles[bounds[:-1]].astype(np.int32),
            "n_records": np.diff(bounds),
        }
        packed["in_bundle"] = compress(
            in_bundle.astype(np.min_scalar_type(routes.spans[level] - 1))[order], bounds
        )
        for field in self.records:
            column = records[field.name].take(order)
            if field.type == pa.binary():
                byte_strings = Ragged.of(column)
                packed[field.name] = compress(
                    byte_strings.values, byte_strings.offsets[bounds]
                )
                packed[f"{field.name}_lengths"] = compress(
                    byte_strings.lengths.astype(np.int32), bounds
                )
            else:
                packed[field.name] = compress(column.to_numpy(), bounds)
        return pa.record_batch(packed).select(["bundle", "n_records", *self.blobs])

    def unpack(self, parcels: pa.Table) -> pa.RecordBatch:
        """Unpack rows of `schema` into a record batch."""
        columns = []
        for field in self.records:
            if field.type == pa.binary():
                offsets = np.append(
                    0,
                    np.cumsum(
                        _blobs_to_numpy(parcels[f"{field.name}_lengths"], np.int32)
                    ),
                )
                columns.append(
                    Ragged(
                        _blobs_to_numpy(parcels[field.name], np.uint8), offsets
                    ).binary()
                )
            else:
                columns.append(
                    _blobs_to_numpy(parcels[field.name], field.type.to_pandas_dtype())
                )
        return pa.record_batch(columns, self.records)

    def _relay(
        self, batches: Iterator[pa.RecordBatch], routes: Routes, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Repack the sorted parcels of `level` into parcels for the next level."""
        span = routes.spans[level]
        for parcels in _group_by_bundle(batches, RELAY_RECORDS):
            first_shard = np.int64(parcels["bundle"][0].as_py() * span)
            shards = first_shard + _blobs_to_numpy(
                parcels["in_bundle"], np.min_scalar_type(span - 1)
            )
            yield self.pack(self.unpack(parcels), shards, routes, level + 1)

    def per_shard(
        self,
        parcels: DataFrame,
        routes: Routes,
        action: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `action` to all records of each shard and return its rows. Bundles go to tasks round-robin."""

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(action(self.unpack(shard)))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for shard in _group_by_bundle(batches)
                for result in action(self.unpack(shard))
            )

        for level in range(len(routes.spans) - 1):
            if level < routes.n_shuffles():
                parcels = parcels.repartitionById(routes.n_tasks, "bundle")
            repack = partial(self._relay, routes=routes, level=level)
            parcels = parcels.sortWithinPartitions("bundle").mapInArrow(
                repack, self.schema
            )
        if routes.n_shuffles() < len(routes.spans):
            return parcels.sortWithinPartitions("bundle").mapInArrow(
                process_partition, schema
            )
        return (
            parcels.repartitionById(routes.n_tasks, "bundle")
            .groupBy("bundle")
            .applyInArrow(process_shard, schema)
        )
