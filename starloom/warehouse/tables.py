"""Table definitions for the conformed warehouse."""

from starloom.sources.systems import ORDERS, PAYROLL, RENTAL
from starloom.sources.table import Table


def _dimension(
    entity: str, attributes: str, source_id: str = "bigint NOT NULL"
) -> Table:
    """Define a conformed dimension, with source system and source id as its natural key.

    ``load_no`` records which load wrote the row. Dimensions referenced by sales have a ``member_state``, which is set
    for late-arriving members. A customer inferred only from the code on an order has no source id yet.
    """
    key_columns = f"{entity}_key bigint NOT NULL, source_system string NOT NULL, source_id {source_id}"
    return Table(f"dim_{entity}", f"{key_columns}, {attributes}, load_no int NOT NULL")


def _fact(name: str, columns: str) -> Table:
    return Table(f"fact_{name}", f"{columns}, source_system string NOT NULL")


def _period_fact(name: str, value_column: str) -> Table:
    """Define a payroll fact. It keeps the source employee number so the surrogate key can always be re-resolved."""
    employee_columns = "employee_key bigint NOT NULL, source_emp_no bigint NOT NULL"
    return _fact(
        name,
        f"{employee_columns}, {value_column}, valid_from_key int, valid_to_key int",
    )


DIM_DATE = Table(
    "dim_date",
    """date_key int NOT NULL, full_date date NOT NULL, year int, quarter int, month int, day int, day_name string,
    month_name string, week_of_year int, is_weekend int, added_by string""",
)
DIM_ADDRESS = _dimension(
    "address",
    """source_address_id string, address_line1 string, address_line2 string, city string, region string,
    postal_code string, country string, phone string""",
)
DIM_STORE_DEPT = _dimension(
    "store_dept",
    "source_org_id string, org_type string, org_name string, address_key bigint",
)
DIM_EMPLOYEE = _dimension(
    "employee",
    """source_employee_id string, first_name string, last_name string, title string, gender string, birth_date date,
    hire_date date, email string, phone string, address_key bigint, store_dept_key bigint, manager_key bigint,
    valid_from_key int, valid_to_key int, is_current int, member_state string""",
)
DIM_CUSTOMER = _dimension(
    "customer",
    """source_customer_id string, customer_type string, company_name string, first_name string, last_name string,
    contact_name string, contact_title string, address_key bigint, email string, phone string, is_active int,
    is_current int, member_state string""",
    source_id="bigint",
)
DIM_PRODUCT = _dimension(
    "product",
    """source_product_id string, product_type string, film_title string, film_description string, release_year int,
    rating string, product_name string, category_key bigint, supplier_key bigint, unit_price decimal(18,4),
    discontinued int, member_state string""",
)
DIM_CATEGORY = _dimension("category", "category_name string, description string")
DIM_SUPPLIER = _dimension(
    "supplier",
    """company_name string, contact_name string, contact_title string, address string, city string, region string,
    postal_code string, country string, phone string""",
)
DIM_DEPARTMENT = _dimension(
    "department", "source_department_id string, department_name string"
)

FACT_RENTAL = _fact(
    "rental",
    """rental_id bigint NOT NULL, rental_date_key int, return_date_key int, customer_key bigint, employee_key bigint,
    store_dept_key bigint, product_key bigint, inventory_id bigint, amount decimal(18,2) NOT NULL""",
)
FACT_SALES = _fact(
    "sales",
    """order_id bigint NOT NULL, order_date_key int, customer_key bigint, employee_key bigint, product_key bigint,
    unit_price decimal(10,2), quantity int, discount decimal(6,4)""",
)
FACT_SALARY = _period_fact("salary", "amount decimal(12,2)")
FACT_EMPLOYEE_TITLES = _period_fact("employee_titles", "title string")
FACT_DEPT_ASSIGNMENT = _period_fact("dept_assignment", "department_key bigint NOT NULL")
FACT_DEPT_MANAGER = _period_fact("dept_manager", "department_key bigint NOT NULL")

# Target fact table for each payroll source collection.
PERIOD_FACTS = {
    "salary": FACT_SALARY,
    "title": FACT_EMPLOYEE_TITLES,
    "dept_emp": FACT_DEPT_ASSIGNMENT,
    "dept_manager": FACT_DEPT_MANAGER,
}

# Tables populated by each source system.
TABLES_BY_SYSTEM = {
    RENTAL: (
        DIM_ADDRESS,
        DIM_STORE_DEPT,
        DIM_EMPLOYEE,
        DIM_PRODUCT,
        DIM_CUSTOMER,
        FACT_RENTAL,
    ),
    ORDERS: (
        DIM_CATEGORY,
        DIM_SUPPLIER,
        DIM_PRODUCT,
        DIM_EMPLOYEE,
        DIM_CUSTOMER,
        FACT_SALES,
    ),
    PAYROLL: (DIM_DEPARTMENT, DIM_EMPLOYEE, *PERIOD_FACTS.values()),
}
ALL_TABLES = tuple(
    dict.fromkeys(
        [DIM_DATE, *(table for tables in TABLES_BY_SYSTEM.values() for table in tables)]
    )
)
DIMENSIONS = tuple(table for table in ALL_TABLES if table.name.startswith("dim_"))
