"""Registry of jobs that run directly on a folder of extracts, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.governance import gate, metrics, validation
from starloom.incremental.lateness import delivery_lateness
from starloom.incremental.orders import update_current_orders
from starloom.incremental.rentals import update_rental_fact
from starloom.incremental.sales import update_sales_mart
from starloom.landing import copy, fields, verification
from starloom.marts import audits, finance, refresh, stock
from starloom.marts.sales import (
    sales_mart_amount_discount,
    sales_mart_fraction_discount,
)
from starloom.models import forecast, rental_length, segments
from starloom.plans.end_to_end import warehouse_end_to_end_run
from starloom.quality import findings, profiles
from starloom.reports import customers, dashboards, rental, sales, workforce
from starloom.stars import checks, load
from starloom.warehouse import (
    calendar,
    conformed,
    history,
    identity,
    integrity,
    loads,
    trial,
)

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


def describe_job(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


# Read-only jobs: these take (spark, folder) and write no tables.
REPORTS = _index_by_name(
    rental.business_scale_counts,
    rental.actor_film_counts,
    rental.customers_per_country,
    rental.store_addresses,
    rental.sales_per_store,
    rental.rental_date_range,
    rental.rentals_per_month,
    rental.total_rental_revenue,
    rental.revenue_per_film_category,
    rental.actor_category_film_counts,
    rental.store_attribution_gap,
    rental.rental_duration_by_category,
    sales.executive_kpis_monthly,
    sales.sales_drilldown_totals,
    sales.top_products_per_category,
    sales.approx_order_value_percentiles,
    customers.customer_revenue_all_sources,
    customers.customer_cohort_retention,
    customers.approx_active_customers,
    workforce.payroll_by_department,
    workforce.department_headcount_monthly,
    workforce.employee_reporting_hierarchy,
    workforce.sales_by_management_tree,
    forecast.category_revenue_forecast,
    rental_length.rental_length_model,
    segments.customer_segments,
    fields.normalize_dates,
    fields.decode_binary_fields,
    checks.star_column_length_check,
    profiles.duplicate_keys,
    profiles.approx_key_profile,
    delivery_lateness,
    findings.missing_address_rows,
    findings.product_reference_rows,
    findings.failing_sales_rows,
    findings.date_order_rows,
    findings.email_format_rows,
    findings.disallowed_values,
    findings.parent_mismatches,
    findings.period_gaps_and_overlaps,
    audits.source_to_mart_reconciliation,
    audits.revenue_formula_comparison,
    audits.finance_mart_fanout_audit,
    metrics.etl_job_health,
    metrics.metrics_by_rule,
    metrics.metrics_trend,
)

# Build jobs: these take (spark, folder, target) and publish tables under the target path.
BUILDS = _index_by_name(
    copy.rental_source_copy,
    copy.order_source_copy,
    copy.payroll_source_copy,
    verification.source_copy_verification,
    load.star_schema_load,
    load.star_store_revenue,
    load.star_film_rentals,
    load.star_actor_category,
    load.star_dim_store,
    checks.star_strict_lookup_check,
    loads.rental_warehouse_load,
    loads.order_warehouse_load,
    loads.payroll_warehouse_load,
    trial.payroll_trial_load,
    integrity.warehouse_key_integrity,
    calendar.dim_date_calendar,
    calendar.dim_date_insert_absent,
    conformed.dim_address,
    conformed.dim_store_dept,
    conformed.dim_supplier,
    conformed.dim_customer_conformed,
    conformed.dim_employee_conformed,
    conformed.dim_product_conformed,
    history.employee_history_versions,
    identity.customer_identity_resolution,
    sales_mart_fraction_discount,
    sales_mart_amount_discount,
    finance.finance_mart_fraction_discount,
    finance.finance_mart_amount_discount,
    finance.finance_mart_calendar,
    refresh.mart_refresh_with_preview,
    refresh.gross_mart_refresh,
    stock.store_stock_daily_snapshot,
    update_current_orders,
    update_sales_mart,
    update_rental_fact,
    validation.stored_rule_runner,
    validation.warehouse_rule_suite,
    validation.governed_mart_run,
    gate.gated_mart_publish,
    metrics.etl_run_summary,
    dashboards.dashboard_measures,
    warehouse_end_to_end_run,
)
