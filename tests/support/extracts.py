"""Helpers for building test rows and writing them as Parquet extracts."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources.systems import FILE_TABLES


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to Parquet with the table's declared schema. Missing columns are null."""
    schema = to_arrow_schema(FILE_TABLES[table].schema)
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"a row has a column that {table} lacks"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_extracts(output_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``output_dir``. Tables not provided are written empty."""
    assert tables.keys() <= FILE_TABLES.keys()
    for name in FILE_TABLES:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def parse_timestamp(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)


def parse_decimal(value: str | None) -> Decimal | None:
    return value and Decimal(value)


def member(collection: str, record_id: int, **columns) -> dict:
    return {"collection": collection, "id": record_id, **columns}


def header(
    doc_id: int,
    order_id: int,
    order_date: str | None,
    loaded_at: str = "2024-01-01",
    **columns,
) -> dict:
    return {
        "doc_id": doc_id,
        "order_id": order_id,
        "order_date": parse_timestamp(order_date),
        "loaded_at": parse_timestamp(loaded_at),
        **columns,
    }


def order_line(
    order_id: int | None,
    product_id: int | None,
    unit_price: str | None = "10.00",
    quantity: int | None = 1,
    discount: str | None = "0",
    loaded_at: str = "2024-01-01",
) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "unit_price": parse_decimal(unit_price),
        "quantity": quantity,
        "discount": parse_decimal(discount),
        "loaded_at": parse_timestamp(loaded_at),
    }


def payment(
    payment_id: int, amount: str | None, paid_at: str | None = "2024-01-01", **columns
) -> dict:
    timestamps = {
        "payment_date": parse_timestamp(paid_at),
        "loaded_at": parse_timestamp("2024-01-01"),
    }
    return {
        "payment_id": payment_id,
        "amount": parse_decimal(amount),
        **timestamps,
        **columns,
    }


def period(
    collection: str, emp_no: int, start: str | None, end: str | None, **columns
) -> dict:
    date_range = {
        "from_date": start and parse_timestamp(start).date(),
        "to_date": end and parse_timestamp(end).date(),
    }
    return {"collection": collection, "emp_no": emp_no, **date_range, **columns}
