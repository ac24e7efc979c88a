"""Mart table definitions. Gross marts (discounts ignored) use separate tables so gross is never mistaken for net."""

from starloom.functions.money import Discount
from starloom.sources.table import Table


def _define_sales_table(name: str, required: str) -> Table:
    return Table(
        name,
        f"""sales_monthly_key decimal(25,0) NOT NULL, product_key bigint NOT NULL, category_key bigint,
        product_id bigint NOT NULL, category_id bigint, year int NOT NULL, month int NOT NULL,
        month_name string NOT NULL, total_revenue decimal(18,2){required}, total_units_sold bigint{required},
        avg_price decimal(18,2){required}, total_discount_amount decimal(18,2){required}""",
    )


def _define_finance_table(name: str) -> Table:
    return Table(
        name,
        """finance_monthly_key int NOT NULL, year int NOT NULL, month int NOT NULL, month_name string NOT NULL,
        total_revenue decimal(18,2) NOT NULL, total_payroll decimal(18,2) NOT NULL, profit decimal(18,2) NOT NULL""",
    )


SALES_MONTHLY = _define_sales_table("sales_monthly", required=" NOT NULL")
FINANCE_MONTHLY = _define_finance_table("finance_monthly")
GROSS_SALES_MONTHLY = _define_sales_table("gross_sales_monthly", required="")
GROSS_FINANCE_MONTHLY = _define_finance_table("gross_finance_monthly")

# Purpose tag for stores whose marts are built directly from extracts, to prevent overwriting a warehouse's marts.
STANDALONE_MARTS = "standalone marts"

# Surrogate key columns in the marts. Reports drop them and show source ids instead.
SURROGATE_KEYS = (
    "sales_monthly_key",
    "finance_monthly_key",
    "product_key",
    "category_key",
)


def get_sales_table(discount: Discount) -> Table:
    return GROSS_SALES_MONTHLY if discount is Discount.IGNORED else SALES_MONTHLY


def get_finance_table(discount: Discount) -> Table:
    return GROSS_FINANCE_MONTHLY if discount is Discount.IGNORED else FINANCE_MONTHLY
