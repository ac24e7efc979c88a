"""Conform each source system's records to the shared dimensions.

Every ``load_`` function overwrites one system's rows in one dimension and returns the stored rows. Surrogate keys
are assigned before any lookup, so key generation only reads the source ids. Source columns whose names match a
dimension column pass through unchanged, and columns missing from the source are left null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, read_date_text
from starloom.functions.text import full_name, prefix_id, split_name
from starloom.operators.lookups import lookup
from starloom.runtime.concurrency import run_concurrently
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, Source
from starloom.sources.views import get_locations
from starloom.warehouse import tables
from starloom.warehouse.writer import Load, with_key


def _source_id_as_string() -> Column:
    return F.col("source_id").cast("string")


def _with_parsed_dates(employees: DataFrame) -> DataFrame:
    return employees.withColumns(
        {column: read_date_text(column) for column in ("birth_date", "hire_date")}
    )


def _with_address(df: DataFrame, addresses: DataFrame, *attributes: str) -> DataFrame:
    return with_key(df, "address_id", addresses, *attributes, few_per_member=True)


def load_addresses(load: Load, shop: Source) -> DataFrame:
    """Load the shop's addresses, enriched with city and country names."""
    addresses = lookup(
        load.keyed(tables.DIM_ADDRESS, RENTAL, shop["address"]),
        get_locations(shop),
        "city_id",
    )
    df = addresses.withColumn(
        "source_address_id", _source_id_as_string()
    ).withColumnsRenamed(
        {"address": "address_line1", "address2": "address_line2", "district": "region"}
    )
    return load.replace(tables.DIM_ADDRESS, RENTAL, df)


def load_stores(load: Load, shop: Source, addresses: DataFrame) -> DataFrame:
    """Load the shop's stores as organisational units."""
    stores = _with_address(
        load.keyed(tables.DIM_STORE_DEPT, RENTAL, shop["store"]), addresses
    )
    df = stores.withColumns(
        {
            "source_org_id": _source_id_as_string(),
            "org_type": F.lit("STORE"),
            "org_name": prefix_id("Store ", "source_id"),
        }
    )
    return load.replace(tables.DIM_STORE_DEPT, RENTAL, df)


def load_staff(load: Load, shop: Source, addresses: DataFrame) -> DataFrame:
    """Load the stores, then the staff records that reference them."""
    stores = load_stores(load, shop, addresses)
    staff = load.keyed(tables.DIM_EMPLOYEE, RENTAL, shop["staff"])
    df = with_key(_with_address(staff, addresses), "store_id", stores).withColumns(
        {"source_employee_id": prefix_id("STAFF:", "source_id"), "is_current": F.lit(1)}
    )
    return load.replace(tables.DIM_EMPLOYEE, RENTAL, df)


def load_films(load: Load, shop: Source) -> DataFrame:
    """Load films as products with no category or supplier."""
    df = (
        load.keyed(tables.DIM_PRODUCT, RENTAL, shop["film"], "film_id")
        .withColumns(
            {"source_product_id": _source_id_as_string(), "product_type": F.lit("FILM")}
        )
        .withColumnsRenamed({"title": "film_title", "description": "film_description"})
    )
    return load.replace(tables.DIM_PRODUCT, RENTAL, df)


def _build_b2c_customers(keyed_customers: DataFrame, addresses: DataFrame) -> DataFrame:
    return _with_address(keyed_customers, addresses, "phone").withColumns(
        {
            "source_customer_id": prefix_id("CUST:", "source_id"),
            "customer_type": F.lit("B2C"),
            "contact_name": full_name("first_name", "last_name"),
            "is_active": (F.col("active") == "1").cast("int"),
            "is_current": F.lit(1),
        }
    )


def load_shop_customers(load: Load, shop: Source, addresses: DataFrame) -> DataFrame:
    """Load the shop's B2C customers, taking each phone number from the customer's address."""
    keyed_customers = load.keyed(tables.DIM_CUSTOMER, RENTAL, shop["customer"])
    return load.replace(
        tables.DIM_CUSTOMER, RENTAL, _build_b2c_customers(keyed_customers, addresses)
    )


def add_shop_customers(load: Load, customers: DataFrame) -> DataFrame:
    """Append new shop customers with the next available surrogate keys. Existing rows are not rewritten."""
    new_customers = load.newcomers(tables.DIM_CUSTOMER, RENTAL, customers)
    df = _build_b2c_customers(new_customers, load.draft.read(tables.DIM_ADDRESS))
    return load.add(tables.DIM_CUSTOMER, RENTAL, df)


def load_categories(load: Load, orders: Source) -> DataFrame:
    """Load the product categories."""
    df = load.keyed(tables.DIM_CATEGORY, ORDERS, orders["product_category"])
    return load.replace(
        tables.DIM_CATEGORY, ORDERS, df.withColumnRenamed("name", "category_name")
    )


def load_suppliers(load: Load, orders: Source) -> DataFrame:
    """Load suppliers with their contact and address details."""
    suppliers = load.keyed(tables.DIM_SUPPLIER, ORDERS, orders["supplier"])
    df = suppliers.withColumnsRenamed(
        {"name": "company_name", "title": "contact_title"}
    )
    return load.replace(tables.DIM_SUPPLIER, ORDERS, df)


def load_catalogue(load: Load, orders: Source) -> DataFrame:
    """Load categories and suppliers, then the products that reference them."""
    categories, suppliers, products = run_concurrently(
        load.spark,
        lambda: load_categories(load, orders),
        lambda: load_suppliers(load, orders),
        lambda: load.keyed(tables.DIM_PRODUCT, ORDERS, orders["product"]),
    )
    df = with_key(
        with_key(products, "category_id", categories), "supplier_id", suppliers
    ).withColumns(
        {
            "source_product_id": _source_id_as_string(),
            "product_name": F.col("name"),
            "unit_price": F.col("unit_price").try_cast("decimal(18,4)"),
            "discontinued": F.col("discontinued").eqNullSafe(True).cast("int"),
        }
    )
    return load.replace(tables.DIM_PRODUCT, ORDERS, df)


def load_sales_employees(load: Load, orders: Source) -> DataFrame:
    """Load the order system's employees and resolve their manager keys.

    This system has no email addresses; downstream reports expect the photo path in ``email`` instead.
    """
    employees = load.keyed(tables.DIM_EMPLOYEE, ORDERS, orders["employee"])
    managers = employees.selectExpr(
        "source_id AS reports_to", "employee_key AS manager_key"
    )
    df = _with_parsed_dates(lookup(employees, managers, "reports_to")).withColumns(
        {
            "source_employee_id": _source_id_as_string(),
            "email": F.col("photo_path"),
            "is_current": F.lit(1),
        }
    )
    return load.replace(tables.DIM_EMPLOYEE, ORDERS, df)


def load_companies(load: Load, orders: Source) -> DataFrame:
    """Load the order system's B2B customers, splitting the contact name into first and last name."""
    first_name, last_name = split_name("contact_name")
    df = (
        load.keyed(tables.DIM_CUSTOMER, ORDERS, orders["customer"])
        .withColumns(
            {
                "customer_type": F.lit("B2B"),
                "first_name": first_name,
                "last_name": last_name,
            }
        )
        .withColumnsRenamed(
            {
                "code": "source_customer_id",
                "name": "company_name",
                "title": "contact_title",
            }
        )
        .drop("contact_name", "phone")
    )
    return load.replace(tables.DIM_CUSTOMER, ORDERS, df)


def load_departments(load: Load, payroll: Source) -> DataFrame:
    """Load the departments, which payroll periods reference by code."""
    departments = load.keyed(tables.DIM_DEPARTMENT, PAYROLL, payroll["department"])
    df = departments.withColumnsRenamed(
        {"code": "source_department_id", "name": "department_name"}
    )
    return load.replace(tables.DIM_DEPARTMENT, PAYROLL, df)


def load_payroll_employees(load: Load, payroll: Source) -> DataFrame:
    """Load payroll employees, valid from their hire date."""
    employees = _with_parsed_dates(
        load.keyed(tables.DIM_EMPLOYEE, PAYROLL, payroll["employee"], "emp_no")
    )
    df = employees.withColumns(
        {
            "source_employee_id": _source_id_as_string(),
            "valid_from_key": date_key("hire_date"),
            "is_current": F.lit(1),
        }
    )
    return load.replace(tables.DIM_EMPLOYEE, PAYROLL, df)
