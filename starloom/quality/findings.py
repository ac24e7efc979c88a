"""Reports of the source rows that fail validation rules, with the cause of each failure for remediation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import any_of
from starloom.functions.dates import date_key, year_and_month
from starloom.functions.text import EMAIL_PATTERN, folded
from starloom.operators.frames import union_labelled
from starloom.operators.intervals import with_covered_until
from starloom.operators.lookups import flag_unknown, filter_unmatched, lookup
from starloom.operators.skew import HotKeyProfile
from starloom.quality.standard import SALES_MEMBERS_EXIST, SALES_NOT_NEGATIVE
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, Source
from starloom.sources.views import (
    LINE_MEASURES,
    get_min_id_by_code,
    get_current_orders,
    lookup_code,
    get_known_employee_periods,
)

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "rating": ("G", "PG", "PG-13", "R", "NC-17"),
    "gender": ("F", "M"),
    "active": ("0", "1"),
}

_MISSING_MEMBER_FLAGS = ("no_product", "no_employee", "no_customer", "no_date")


def _find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    cause = F.when(F.isnull(foreign_key), "null_reference").otherwise(
        "unknown_reference"
    )
    return (
        filter_unmatched(child_df, foreign_key, parent_df)
        .select("id", cause, foreign_key)
        .toDF("source_id", "cause", "missing_id")
    )


def _report_unlinked_members(members: DataFrame, id_column: str = "id") -> DataFrame:
    return members.select(id_column, F.lit("not_in_source")).toDF("source_id", "cause")


def _union_findings(findings: dict[str, dict[str, DataFrame]]) -> DataFrame:
    by_rule = {
        rule: union_labelled("source_system", by_system)
        for rule, by_system in findings.items()
    }
    return union_labelled("rule_name", by_rule)


def missing_address_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and employees without a known address. Only the rental source provides addresses."""
    extracts = Extracts(spark, folder)
    rental_source = extracts.rental
    orders = extracts.orders
    findings = {
        "Customer_Address_Exists": {
            RENTAL.label: _find_orphans(
                rental_source["customer"], "address_id", rental_source["address"]
            ),
            ORDERS.label: _report_unlinked_members(orders["customer"]),
        },
        "Employee_Address_Exists": {
            RENTAL.label: _find_orphans(
                rental_source["staff"], "address_id", rental_source["address"]
            ),
            ORDERS.label: _report_unlinked_members(orders["employee"]),
            PAYROLL.label: _report_unlinked_members(
                extracts.payroll["employee"], "emp_no"
            ),
        },
    }
    return _union_findings(findings).withColumnRenamed("missing_id", "address_id")


def product_reference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return products without a known supplier or category. Films have neither in the warehouse."""
    extracts = Extracts(spark, folder)
    orders = extracts.orders
    films = _report_unlinked_members(extracts.rental["film"], "film_id")
    findings = {
        "Product_Supplier_Exists": {
            ORDERS.label: _find_orphans(
                orders["product"], "supplier_id", orders["supplier"]
            ),
            RENTAL.label: films,
        },
        "Product_Category_Exists": {
            ORDERS.label: _find_orphans(
                orders["product"], "category_id", orders["product_category"]
            ),
            RENTAL.label: films,
        },
    }
    return _union_findings(findings)


def has_negative_value() -> Column:
    """Return a non-null flag for whether an order line has a negative quantity, price or discount."""
    return any_of([F.expr(SALES_NOT_NEGATIVE.fails_when)])


def flag_sales_lines(orders: Source) -> DataFrame:
    """Return order lines that have a header, with ``year``, ``month`` and one flag per failure cause."""
    headers = (
        get_current_orders(orders["order_header"])
        .transform(flag_unknown, "no_employee", "employee_id", orders["employee"])
        .transform(
            lookup_code,
            "customer_code",
            get_min_id_by_code(orders["customer"], "customer_id"),
        )
        .select(
            "order_id",
            *year_and_month("order_date"),
            "no_employee",
            F.isnull("customer_id").alias("no_customer"),
        )
    )
    key_profile = HotKeyProfile(orders["order_detail"], "order_id", "product_id")
    return (
        lookup(key_profile.rows, headers, "order_id", "inner", origin=key_profile)
        .transform(
            flag_unknown,
            "no_product",
            "product_id",
            orders["product"],
            origin=key_profile,
        )
        .withColumns(
            {"no_date": F.isnull("year"), "negative_value": has_negative_value()}
        )
        .select(
            "order_id",
            "product_id",
            *LINE_MEASURES,
            *_MISSING_MEMBER_FLAGS,
            "negative_value",
            "year",
            "month",
        )
    )


def sales_rule_violations() -> dict[str, Column]:
    """Map each critical sales rule to its failure condition on the output of :func:`flag_sales_lines`."""
    return {
        SALES_MEMBERS_EXIST.name: any_of(_MISSING_MEMBER_FLAGS),
        SALES_NOT_NEGATIVE.name: F.col("negative_value"),
    }


def failing_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines with a missing dimension member or a negative measure, flagged by cause.

    Lines without a header are excluded because they are never loaded as sales.
    """
    flagged_lines = flag_sales_lines(Extracts(spark, folder).orders)
    return flagged_lines.where(any_of(sales_rule_violations().values())).drop(
        "year", "month"
    )


def date_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return salary periods that end before they start and rentals returned before their rental date.

    Comparisons use dates only, as the warehouse does not store times. Rows with a null date pass.
    """
    extracts = Extracts(spark, folder)
    date_ranges = {
        "FactSalary_Valid_DateRange": get_known_employee_periods(
            extracts.payroll, "salary"
        ).selectExpr("emp_no AS source_id", "from_date", "to_date"),
        "FactRental_Valid_Dates": extracts.rental["rental"].selectExpr(
            "rental_id AS source_id",
            "date(rental_date) AS from_date",
            "date(return_date) AS to_date",
        ),
    }
    reversed_ranges = union_labelled("rule_name", date_ranges).where(
        "from_date > to_date"
    )
    return reversed_ranges.select(
        "rule_name",
        "source_id",
        date_key("from_date").alias("start_key"),
        date_key("to_date").alias("end_key"),
        F.datediff("from_date", "to_date").alias("days_reversed"),
    )


def email_format_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rental customers whose email address lacks an '@' with a '.' after it. Null addresses pass."""
    email = F.col("email")
    cause = F.when(email.contains("@"), "no_dot_after_at").otherwise("no_at_sign")
    malformed = (
        Extracts(spark, folder).rental["customer"].where(~email.rlike(EMAIL_PATTERN))
    )
    return malformed.select(
        F.col("id").alias("customer_id"), email, cause.alias("cause")
    )


def disallowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each disallowed categorical value with its row count and lowest id, ignoring case and trailing spaces."""
    extracts = Extracts(spark, folder)
    tables_by_column = {
        "rating": extracts.rental["film"].withColumnRenamed("film_id", "id"),
        "gender": extracts.payroll["employee"].withColumnRenamed("emp_no", "id"),
        "active": extracts.rental["customer"],
    }
    invalid_by_column = {}
    for column, df in tables_by_column.items():
        allowed = [value.lower() for value in ALLOWED_VALUES[column]]
        invalid_by_column[column] = df.select(
            folded(column).alias("value"), "id"
        ).where(~F.col("value").isin(allowed))
    return (
        union_labelled("check_name", invalid_by_column)
        .groupBy("check_name", "value")
        .agg(F.count("*").alias("records_failed"), F.min("id").alias("first_id"))
    )


def _filter_mismatches(df: DataFrame) -> DataFrame:
    return df.where("own_value <> parent_value").select(
        "source_id", "own_value", "parent_value"
    )


def parent_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments made by someone other than the renter and rentals handled by another store's staff.

    Payments are deduplicated after filtering, so that step only shuffles the few mismatched rows.
    """
    rental_source = Extracts(spark, folder).rental
    payments = rental_source["payment"].selectExpr(
        "payment_id AS source_id", "rental_id", "customer_id AS own_value"
    )
    renters = rental_source["rental"].selectExpr(
        "rental_id", "customer_id AS parent_value"
    )

    staff_stores = rental_source["staff"].selectExpr(
        "id AS staff_id", "store_id AS own_value"
    )
    rentals = lookup(
        rental_source["rental"].withColumnRenamed("rental_id", "source_id"),
        staff_stores,
        "staff_id",
        "inner",
    )
    inventory_stores = rental_source["inventory"].selectExpr(
        "inventory_id", "store_id AS parent_value"
    )

    checks = {
        "payer_is_renter": _filter_mismatches(
            lookup(payments, renters, "rental_id", "inner", origin=payments)
        ).distinct(),
        "staff_at_copy_store": _filter_mismatches(
            lookup(rentals, inventory_stores, "inventory_id", "inner")
        ),
    }
    return union_labelled("check_name", checks)


def period_gaps_and_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps in each employee's salary, title and department periods.

    ``days`` is the length of the gap or overlap. Duplicate periods count once. Periods that are empty, reversed
    or missing a date are ignored.
    """
    periods = Extracts(spark, folder).file("employee_period")
    issue = F.when(F.col("from_date") > F.col("covered_until"), "gap").otherwise(
        "overlap"
    )
    days = F.abs(F.datediff(F.least("to_date", "covered_until"), "from_date"))
    return (
        periods.where(F.col("collection").isin("salary", "title", "dept_emp"))
        .where("emp_no IS NOT NULL AND from_date < to_date")
        .transform(with_covered_until, ["collection", "emp_no"])
        .where("from_date <> covered_until")
        .withColumns({"issue": issue, "days": days})
    )
