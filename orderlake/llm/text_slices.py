"""Working through Arrow record batches in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield runs of rows with about ``max_bytes`` of text, and their texts as UTF-8.

    A text longer than that forms a run of its own and stays whole.  Null
    texts come back as empty ones.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        begin = held = 0
        for end, size in enumerate(sizes):
            if end > begin and held + size > max_bytes:
                yield _cut(batch, texts, begin, end)
                begin, held = end, 0
            held += size
        if begin < len(sizes):
            yield _cut(batch, texts, begin, len(sizes))


def _cut(batch: pa.RecordBatch, texts: pa.Array, begin: int, end: int) -> tuple[pa.RecordBatch, list[bytes]]:
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    raw = texts.slice(begin, end - begin).cast(kind).to_pylist()
    return batch.slice(begin, end - begin), [x or b"" for x in raw]


def add_from_text(
    df: DataFrame, text_col: str, out_col: str, out_type: str | DataType, make: Callable[[], Callable[[list[bytes]], pa.Array]]
) -> DataFrame:
    """Add ``out_col``, computed from the UTF-8 texts of ``text_col`` some at a time.

    ``make`` is called once in each task and returns the function of the texts.
    All rows and other columns are kept; a column already called ``out_col`` is
    replaced.
    """
    kept = [c for c in df.columns if c != out_col]
    rows = df.select(F.col(text_col).cast("string").alias("text"), F.struct(*kept).alias("row") if kept else F.lit(0).alias("row"))
    schema = StructType([rows.schema["row"], StructField("new", _parsed(out_type))])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("row"), compute(texts)], ["row", "new"])

    out = rows.mapInArrow(mapped, schema)
    return out.select(*([F.col("row").getField(c).alias(c) for c in kept]), F.col("new").alias(out_col))


def _parsed(kind: str | DataType) -> DataType:
    return kind if isinstance(kind, DataType) else StructType.fromDDL(f"x {kind}")["x"].dataType
