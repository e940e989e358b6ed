"""Sources and sinks: raw table reads, CSV ingest and the layer writers."""

from orderlake.sources.csv import read_csv, write_csv
from orderlake.sources.layers import (
    LayerWriteError,
    read_layer_table,
    read_partition,
    write_layer,
    write_partitioned,
)
from orderlake.sources.tables import TableLoadError, catalog_key, load_catalog, read_table

__all__ = [
    "LayerWriteError",
    "TableLoadError",
    "catalog_key",
    "load_catalog",
    "read_csv",
    "read_layer_table",
    "read_partition",
    "read_table",
    "write_csv",
    "write_layer",
    "write_partitioned",
]
