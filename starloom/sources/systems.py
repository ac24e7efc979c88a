"""The three source systems: their tables, and the files in which their extracts are delivered.

Large tables have a file of their own. Smaller ones share a file, in which the column ``collection`` names the
table that a row belongs to.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.sources.table import Table

# The tables of one system by their bare names, wherever they are read from.
Source = Mapping[str, DataFrame]

_FILE_TABLES = [
    Table(
        "rental",
        """rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        return_date timestamp_ntz, staff_id bigint""",
    ),
    Table(
        "payment",
        """payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(10,2),
        payment_date timestamp_ntz, loaded_at timestamp_ntz""",
    ),
    Table("inventory", "inventory_id bigint, film_id bigint, store_id bigint"),
    Table(
        "film",
        "film_id bigint, title string, description string, release_year int, rating string, rental_duration int",
    ),
    Table(
        "shop_master",
        """collection string, id bigint, first_name string, last_name string, email string, active string,
        picture binary, address_id bigint, store_id bigint, address string, address2 string, district string,
        city_id bigint, postal_code string, phone string, film_id bigint, actor_id bigint, category_id bigint""",
    ),
    Table(
        "order_header",
        """doc_id bigint, order_id bigint, customer_code string, employee_id bigint, order_date timestamp_ntz,
        loaded_at timestamp_ntz""",
    ),
    Table(
        "order_detail",
        """order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount decimal(6,4),
        loaded_at timestamp_ntz""",
    ),
    Table(
        "order_master",
        """collection string, id bigint, code string, name string, contact_name string, title string,
        phone string, address string, city string, region string, postal_code string, country string,
        category_id bigint, supplier_id bigint, unit_price double, discontinued boolean, first_name string,
        last_name string, birth_date string, hire_date string, reports_to bigint, photo binary,
        photo_path string""",
    ),
    Table(
        "employee",
        "emp_no bigint, first_name string, last_name string, gender string, birth_date string, hire_date string",
    ),
    Table(
        "employee_period",
        """collection string, emp_no bigint, from_date date, to_date date, amount decimal(12,2), title string,
        dept_no string""",
    ),
    Table(
        "reference_list",
        """collection string, id bigint, name string, code string, country_id bigint, description string,
        rule_category string, severity string, rule_logic string, is_active boolean""",
    ),
    Table(
        "run_log",
        """event_id bigint, run_id bigint, job_name string, event_type string, event_time timestamp_ntz,
        rule_id bigint, records_checked bigint, records_failed bigint, records_processed bigint,
        error_text string""",
    ),
]
FILE_TABLES = {table.name: table for table in _FILE_TABLES}


@dataclass(frozen=True)
class Collection:
    """A table that shares its file with others, and the columns of that file that it uses."""

    file: str
    column_list: str

    @property
    def columns(self) -> list[str]:
        return self.column_list.split()


@dataclass(frozen=True, eq=False)
class SourceSystem:
    """A source system.

    ``open_file`` is a shared file in which further, undeclared collections may turn up. ``first_key`` opens
    the block of surrogate keys that the system owns in the shared dimensions, so that loading one system
    never has to look at the keys of another.
    """

    label: str
    own_files: tuple[str, ...]
    collections: Mapping[str, Collection]
    first_key: int
    keeps_time_of_day: bool
    open_file: str | None = None

    @property
    def table_names(self) -> list[str]:
        return [*self.own_files, *self.collections]

    def may_lack(self, name: str) -> bool:
        """Whether a declared table exists only as long as it has rows, as those in the open file do."""
        return (
            name in self.collections and self.collections[name].file == self.open_file
        )

    def column_types(self, name: str) -> dict[str, str]:
        """The declared columns of one of the system's tables."""
        collection = self.collections.get(name)
        schema = FILE_TABLES[collection.file if collection else name].schema
        columns = collection.columns if collection else schema.fieldNames()
        return {column: schema[column].dataType.simpleString() for column in columns}


KEYS_PER_SYSTEM = 10**15

RENTAL = SourceSystem(
    label="RENTAL",
    own_files=("rental", "payment", "inventory", "film"),
    collections={
        "customer": Collection(
            "shop_master", "id first_name last_name email active address_id"
        ),
        "staff": Collection(
            "shop_master", "id first_name last_name email address_id store_id picture"
        ),
        "store": Collection("shop_master", "id address_id"),
        "address": Collection(
            "shop_master", "id address address2 district postal_code phone city_id"
        ),
        "actor": Collection("shop_master", "id first_name last_name"),
        "film_actor": Collection("shop_master", "id film_id actor_id"),
        "film_category": Collection("shop_master", "id film_id category_id"),
        "country": Collection("reference_list", "id name"),
        "city": Collection("reference_list", "id name country_id"),
        "category": Collection("reference_list", "id name"),
    },
    first_key=1,
    keeps_time_of_day=True,
)

ORDERS = SourceSystem(
    label="ORDERS",
    own_files=("order_header", "order_detail"),
    collections={
        "product": Collection(
            "order_master", "id name category_id supplier_id unit_price discontinued"
        ),
        "supplier": Collection(
            "order_master",
            "id name contact_name title phone address city region postal_code country",
        ),
        "employee": Collection(
            "order_master",
            "id first_name last_name title phone photo_path birth_date hire_date reports_to photo",
        ),
        "customer": Collection("order_master", "id code name contact_name title phone"),
        "product_category": Collection("reference_list", "id name description"),
    },
    first_key=KEYS_PER_SYSTEM + 1,
    keeps_time_of_day=False,
    open_file="order_master",
)

PAYROLL = SourceSystem(
    label="PAYROLL",
    own_files=("employee",),
    collections={
        "salary": Collection("employee_period", "emp_no from_date to_date amount"),
        "title": Collection("employee_period", "emp_no from_date to_date title"),
        "dept_emp": Collection("employee_period", "emp_no from_date to_date dept_no"),
        "dept_manager": Collection(
            "employee_period", "emp_no from_date to_date dept_no"
        ),
        "department": Collection("reference_list", "id name code"),
    },
    first_key=2 * KEYS_PER_SYSTEM + 1,
    keeps_time_of_day=False,
    open_file="employee_period",
)

SYSTEMS = {system.label: system for system in (RENTAL, ORDERS, PAYROLL)}

RULE_REGISTRY = Collection(
    "reference_list", "id name description rule_category severity rule_logic is_active"
)
