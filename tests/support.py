"""Helpers for building small test inputs and reading published job outputs."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.layouts import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(19,2)": pa.decimal128(19, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Default row values, which tests can override: one sellable boot, in stock at the feed's source store.
BOOT = {
    "style": "A1",
    "description": "Work Boot",
    "price": Decimal(10),
    "of1": "FALL",
    "of2": "FOOT",
    "brand": "Acme",
}
DEFAULTS = {
    "styles": {**BOOT, "style_id": 1, "status_finish": "N"},
    "tickets": {**BOOT, "sku_id": 1, "store_id": 1, "style_id": 1, "lookup": "B1"},
    "sku_lookups": {"sku_id": 1, "typ": 1},
    "sku_report": {**BOOT, "sku_id": 1, "store_id": 1, "dept": "BOOTS", "qoh": 1},
    "staging_rows": {"source_file": "a.csv", "saved_at": datetime(2025, 1, 1)},
}
RUN_TIME = datetime(2025, 3, 4, 5, 6)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(", "))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def fill_row_defaults(table_name: str, rows: Iterable[Mapping | str | None]) -> list:
    """Build input rows from mappings that override the defaults, or from scalars for a single-column table."""
    return [
        {**DEFAULTS.get(table_name, {}), **row} if isinstance(row, Mapping) else [row]
        for row in rows
    ]


def table(
    spark: SparkSession, table_name: str, *rows: Mapping | str | None
) -> DataFrame:
    return make_df(
        spark, TABLE_SCHEMAS[table_name], fill_row_defaults(table_name, rows)
    )


def make_header_row(product: str, **overrides) -> dict:
    return {
        "product": product,
        "name": "Work Boot",
        "price": "10",
        "item_type": "1",
        **overrides,
    }


def make_variant_row(product: str | None, barcode: str | None, **overrides) -> dict:
    return {"product": product, "primary_barcode": barcode, "price": "10", **overrides}


def sheet(source_file: str, *records: Mapping, day: int = 1) -> list[dict]:
    """Build the staging rows for one source file, saved on the given day of January 2025."""
    file_metadata = {"source_file": source_file, "saved_at": datetime(2025, 1, day)}
    return [
        {**file_metadata, "row_num": row_num, **record}
        for row_num, record in enumerate(records, 2)
    ]


def make_staging_lines_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    return make_df(spark, TABLE_SCHEMAS["staging_lines"], rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""

    def normalize_value(value: object) -> object:
        if isinstance(value, float):
            return f"{value:.12g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_latest_version(output_dir: Path) -> Path:
    """Return the directory of the latest committed version of a published output."""
    return max(marker.parent for marker in output_dir.glob("v*/_SUCCESS"))


def read_output_text(directory: Path) -> str:
    """Concatenate a directory's part files in name order and decode them as UTF-8."""
    return b"".join(
        part.read_bytes() for part in sorted(directory.glob("part-*"))
    ).decode("utf-8")


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    return list(csv.DictReader(io.StringIO(read_output_text(directory), newline="")))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
