"""Jobs that refresh a single conformed dimension from all of its sources, without reloading facts.

Surrogate keys are preserved, so existing facts remain valid. Each job returns the stored dimension, with
its foreign keys resolved to source ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.concurrency import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.table import Table
from starloom.warehouse import dimensions, tables
from starloom.warehouse.writer import Load, loading, with_attributes

_AUDIT_COLUMNS = ("load_no", "member_state")


def _denormalize_parent(
    df: DataFrame, snapshot: Snapshot, parent: Table, **attributes: str
) -> DataFrame:
    """Replace the foreign key to the parent dimension with the given parent attributes, at the same position."""
    key_index = df.columns.index(parent.key)
    columns = [*df.columns[:key_index], *attributes, *df.columns[key_index + 1 :]]
    return with_attributes(df, snapshot.read(parent), **attributes).select(*columns)


def dim_address(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the address dimension, which denormalizes address, city and country."""
    with loading(TableStore(spark, target)) as load:
        return dimensions.load_addresses(load, Extracts(spark, folder).rental).drop(
            "source_id", "phone", "load_no"
        )


def dim_store_dept(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the rental system's stores in the organisational unit dimension, along with their addresses."""
    rental_source = Extracts(spark, folder).rental
    with loading(TableStore(spark, target)) as load:
        stores = dimensions.load_stores(
            load, rental_source, dimensions.load_addresses(load, rental_source)
        )
    return _denormalize_parent(
        stores.drop("source_id", "load_no"),
        load.draft,
        tables.DIM_ADDRESS,
        address_id="source_id",
    )


def dim_supplier(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the supplier dimension, with each supplier's contact and address."""
    with loading(TableStore(spark, target)) as load:
        return dimensions.load_suppliers(load, Extracts(spark, folder).orders).drop(
            "load_no"
        )


def dim_customer_conformed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the customer dimension from the rental system's individual customers and the order system's companies.

    Records are not merged here; ``customer_identity_resolution`` identifies those that belong to the same customer.
    """
    extracts = Extracts(spark, folder)
    rental_source = extracts.rental
    with loading(TableStore(spark, target)) as load:
        run_concurrently(
            spark,
            lambda: dimensions.load_shop_customers(
                load, rental_source, dimensions.load_addresses(load, rental_source)
            ),
            lambda: dimensions.load_companies(load, extracts.orders),
        )
    customers = load.draft.read(tables.DIM_CUSTOMER).drop(*_AUDIT_COLUMNS)
    return _denormalize_parent(
        customers, load.draft, tables.DIM_ADDRESS, address_id="source_id"
    )


def load_all_employees(load: Load, extracts: Extracts) -> None:
    """Overwrite the employees of all three systems, and the addresses and stores referenced by rental staff."""
    rental_source = extracts.rental
    run_concurrently(
        load.spark,
        lambda: dimensions.load_staff(
            load, rental_source, dimensions.load_addresses(load, rental_source)
        ),
        lambda: dimensions.load_sales_employees(load, extracts.orders),
        lambda: dimensions.load_payroll_employees(load, extracts.payroll),
    )


def dim_employee_conformed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the employee dimension from rental staff and the employees of the order and payroll systems.

    An employee who appears in several systems gets one row per system. Unparseable dates become null.
    """
    with loading(TableStore(spark, target)) as load:
        load_all_employees(load, Extracts(spark, folder))
    employees = load.draft.read(tables.DIM_EMPLOYEE).drop(
        "source_id", "manager_key", "valid_to_key", *_AUDIT_COLUMNS
    )
    employees = _denormalize_parent(
        employees, load.draft, tables.DIM_ADDRESS, address_id="source_id"
    )
    return _denormalize_parent(
        employees, load.draft, tables.DIM_STORE_DEPT, store_id="source_id"
    )


def dim_product_conformed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the product dimension from films and catalogue products, along with their categories and suppliers."""
    extracts = Extracts(spark, folder)
    with loading(TableStore(spark, target)) as load:
        run_concurrently(
            spark,
            lambda: dimensions.load_films(load, extracts.rental),
            lambda: dimensions.load_catalogue(load, extracts.orders),
        )
    snapshot = load.draft
    products = snapshot.read(tables.DIM_PRODUCT).drop("source_id", *_AUDIT_COLUMNS)
    products = _denormalize_parent(
        products,
        snapshot,
        tables.DIM_CATEGORY,
        category_id="source_id",
        category_name="category_name",
    )
    return _denormalize_parent(
        products,
        snapshot,
        tables.DIM_SUPPLIER,
        supplier_id="source_id",
        supplier_name="company_name",
    )
