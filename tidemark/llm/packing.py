"""Compressed texts for joins that have to move whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_ROWS = 256


def _replaced(df: DataFrame, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("text", kind) if f.name == "text" else f for f in df.schema.fields])


def _rewrite(change):
    """Replace ``text`` by what ``change`` makes of it, some rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                yield rows.set_column(place, "text", change(rows.column(place)))

    return run


def _pack(texts: pa.Array) -> pa.Array:
    """Each text as its length in 8 bytes and its compressed bytes."""
    plain = [None if t is None else t.encode() for t in texts.to_pylist()]
    return pa.array([None if t is None else len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in plain], pa.binary())


def _unpack(packed: pa.Array) -> pa.Array:
    found = [None if p is None else pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True).decode() for p in packed.to_pylist()]
    return pa.array(found, pa.string())


def pack_texts(df: DataFrame) -> DataFrame:
    """``df`` with its ``text`` column compressed; nulls stay null."""
    return df.mapInArrow(_rewrite(_pack), _replaced(df, T.BinaryType()))


unpacked = _rewrite(_unpack)


def unpack_texts(df: DataFrame) -> DataFrame:
    """Undo ``pack_texts``."""
    return df.mapInArrow(unpacked, _replaced(df, T.StringType()))
