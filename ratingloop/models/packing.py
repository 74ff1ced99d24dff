"""Serialize NumPy arrays and Arrow tables to binary values, which are far cheaper to shuffle than a row per number."""

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 8 << 20

# Header fields: dtype, row count and column count (-1 for a vector).
_HEADER_FORMAT = "<8sii"
_CODEC = "zstd"


def pack(array: np.ndarray) -> bytes:
    """Serialize a non-empty vector or matrix using byte stream splitting and lossless compression."""
    header = struct.pack(
        _HEADER_FORMAT, array.dtype.str.encode(), *[*array.shape, -1][:2]
    )
    byte_streams = array.T.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel()
    return header + pa.compress(byte_streams, _CODEC, asbytes=True)


def unpack(data: bytes | pa.Buffer) -> np.ndarray:
    dtype_name, n_rows, n_columns = struct.unpack_from(_HEADER_FORMAT, data)
    dtype = np.dtype(dtype_name.rstrip(b"\0").decode())
    shape = (n_rows,) if n_columns < 0 else (n_columns, n_rows)
    raw = np.empty((n_rows * abs(n_columns), dtype.itemsize), np.uint8)
    byte_streams = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :], raw.size, _CODEC
    )
    for i, stream in enumerate(
        np.frombuffer(byte_streams, np.uint8).reshape(dtype.itemsize, -1)
    ):
        raw[:, i] = stream
    return np.ascontiguousarray(raw.view(dtype).reshape(shape).T)


def unpack_vectors(chunks: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed (ids, matrix) chunks into sorted ids and their vectors. Empties ``chunks`` in place."""
    ids = np.sort(np.concatenate([unpack(packed_ids) for packed_ids, _ in chunks]))
    vectors = np.empty((len(ids), unpack(chunks[0][1]).shape[1]))
    while chunks:
        chunk_ids, chunk_vectors = map(unpack, chunks.pop())
        vectors[ids.searchsorted(chunk_ids)] = chunk_vectors
    return ids, vectors


def pack_table(table: pa.Table) -> bytes:
    """Serialize any table to Parquet. int64 and float64 columns are byte-stream split, the rest dictionary-encoded."""
    numeric_columns = [
        field.name for field in table.schema if field.type in (pa.int64(), pa.float64())
    ]
    other_columns = [name for name in table.column_names if name not in numeric_columns]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression=_CODEC,
        use_dictionary=other_columns,
        use_byte_stream_split=numeric_columns,
    )
    return sink.getvalue().to_pybytes()


def unpack_table(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of a few megabytes, large enough to split and pack efficiently."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. ``keys`` must be non-negative."""
    if len(keys):
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield int(keys[indices[0]]), indices
