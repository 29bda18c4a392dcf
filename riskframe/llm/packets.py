"""Shuffle large numbers of small rows as compressed Parquet packets.

A row of a few small numbers takes about four bytes in a packet, versus about twenty as a shuffle
row. That saving requires many rows per packet, so a task fills at most ``FAN_OUT`` at a time.
With more addresses than that, each packet covers an address range and is split after a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from riskframe.session import parallelism

PACKET_SCHEMA = "address long, packet binary"
FAN_OUT = 4_096

_ROWS_AT_ONCE = 250_000
_ROWS_PER_PACKET = 2_000
_MAX_BUFFERED_ROWS = 2_000_000


def serialize_packet(table: pa.Table) -> bytes:
    primitive_cols = [
        field.name for field in table.schema if pa.types.is_primitive(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        use_dictionary=[
            name for name in table.column_names if name not in primitive_cols
        ],
        use_byte_stream_split=primitive_cols,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(packet: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packet.as_buffer())).read(use_threads=False)


def deserialize_packets(packets: Iterable[pa.BinaryScalar]) -> Iterator[pa.Table]:
    """Yield the rows of all packets as tables of bounded size, regardless of packet size."""
    files = (pq.ParquetFile(pa.BufferReader(packet.as_buffer())) for packet in packets)
    batches = chain.from_iterable(
        f.iter_batches(_ROWS_AT_ONCE, use_threads=False) for f in files
    )
    for table in rebatch_tables(pa.Table.from_batches([batch]) for batch in batches):
        # Otherwise Arrow retains freed memory for the worker's lifetime and NumPy cannot use it.
        pa.default_memory_pool().release_unused()
        yield table


def rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into larger batches of bounded size."""
    buffered, num_rows = [], 0
    for table in tables:
        buffered.append(table)
        num_rows += len(table)
        if num_rows >= _ROWS_AT_ONCE:
            yield pa.concat_tables(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffered)


@dataclass(frozen=True)
class Route:
    """A routing plan that first groups rows into ``width`` packets of ``span`` addresses each."""

    span: int
    width: int

    @classmethod
    def among(cls, num_addresses: int) -> "Route":
        span = 1
        while span * FAN_OUT < num_addresses:
            span *= FAN_OUT
        return cls(span, math.ceil(num_addresses / span))

    def send(self, tables: Iterable[pa.Table]) -> pa.RecordBatch:
        """Serialize tables into a ``PACKET_SCHEMA`` batch, with one packet per address range.

        Runs inside a task. Each table must be sorted by ``address``.
        """
        slices = defaultdict(list)
        for table in tables:
            range_ids = table["address"].to_numpy() // self.span
            starts = np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist()
            table = table if self.span > 1 else table.drop_columns("address")
            for start, end in zip(starts, [*starts[1:], len(table)]):
                slices[int(range_ids[start])].append(table.slice(start, end - start))
        packets = [
            serialize_packet(pa.concat_tables(group)) for group in slices.values()
        ]
        return pa.record_batch({"address": list(slices), "packet": packets})


class PacketBuffer:
    """Buffers a task's rows until packets are large enough to amortize their Parquet footers."""

    def __init__(self, route: Route):
        self._route, self._tables = route, []
        self._capacity = min(route.width * _ROWS_PER_PACKET, _MAX_BUFFERED_ROWS)

    def add(self, table: pa.Table) -> list[pa.RecordBatch]:
        """Buffer a table sorted by ``address``; flush and return packets if the buffer is full."""
        self._tables.append(table)
        return self.flush() if sum(map(len, self._tables)) >= self._capacity else []

    def flush(self) -> list[pa.RecordBatch]:
        """Return all buffered rows as packets and clear the buffer."""
        tables, self._tables = self._tables, []
        return [self._route.send(tables)] if tables else []


def route_packets(packets: DataFrame, route: Route) -> DataFrame:
    """Recursively shuffle and split a route's packets until each has a single address."""
    if route.span == 1:
        return packets
    next_route = Route(route.span // FAN_OUT, FAN_OUT)

    def split_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = PacketBuffer(next_route)
        for table in deserialize_packets(
            packet for batch in batches for packet in batch["packet"]
        ):
            yield from buffer.add(table.sort_by("address"))
        yield from buffer.flush()

    # Salt by source partition id so that a retried task routes each row the same way.
    num_partitions = parallelism(packets.sparkSession)
    salted = packets.withColumn(
        "salt", spark_partition_id() % (num_partitions // 8 + 1)
    )
    shuffled = salted.repartition(
        num_partitions, "address", "salt"
    ).sortWithinPartitions("address")
    return route_packets(shuffled.mapInArrow(split_packets, PACKET_SCHEMA), next_route)
