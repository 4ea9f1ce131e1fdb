"""Typed scans of the shop tables.

Each table is one Parquet file or folder named ``<base>/<name>.parquet``. A
scan reads with the declared schema and refuses a file whose physical type
for a requested column differs from it, instead of casting silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table file whose columns do not match the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        return (len(declared.fields) == len(found.fields) and all(
            d.name == f.name and _same_type(d.dataType, f.dataType)
            for d, f in zip(declared.fields, found.fields)))
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return (_same_type(declared.keyType, found.keyType)
                and _same_type(declared.valueType, found.valueType))
    return declared == found


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None,
               schema: T.StructType | None = None,
               with_position: bool = False) -> DataFrame:
    """Read ``columns`` of table ``name`` with their declared types.

    The file's own schema is compared with the declaration for every
    requested column; a missing column or a different type raises
    :class:`SchemaMismatch`. Only the requested columns are scanned, so
    Parquet column pruning applies. ``with_position`` adds ``file_pos``, a
    struct of file path and row index that sorts rows in file order.
    """
    declared = schema or TABLES[name]
    wanted = list(columns) if columns else declared.fieldNames()
    df = spark.read.parquet(table_path(base, name))
    found = {f.name: f.dataType for f in df.schema.fields}
    decl = {f.name: f.dataType for f in declared.fields}
    for c in wanted:
        if c not in decl:
            raise SchemaMismatch(f"{name}: column {c!r} is not declared")
        if c not in found:
            raise SchemaMismatch(f"{name}: file lacks column {c!r}")
        if not _same_type(decl[c], found[c]):
            raise SchemaMismatch(
                f"{name}.{c}: file type {found[c].simpleString()} differs from "
                f"declared {decl[c].simpleString()}")
    if with_position:
        pos = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
        return df.select(*wanted, pos.alias("file_pos"))
    return df.select(*wanted)


def table_scan(spark: SparkSession, base: str, table: str = "inventory",
               columns: Sequence[str] = ("inventory_id", "product_id", "warehouse_id")
               ) -> DataFrame:
    """Chosen columns of one shop table, all rows, values unchanged."""
    return read_table(spark, base, table, columns)


# Result SQL for the default scan (DuckDB over the tables as views).
TABLE_SCAN_SQL = "SELECT inventory_id, product_id, warehouse_id FROM inventory"
