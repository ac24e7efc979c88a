import pytest

from starloom.quality.registry import (
    VALIDATION_RULES,
    StoredRule,
    register_rules,
    register_standard_rules,
    set_rule_active,
)
from starloom.quality.rules import count_failures
from starloom.quality.runner import NOT_EXECUTED, run_rules
from starloom.quality.standard import (
    SALES_MEMBERS_EXIST,
    SALES_NOT_NEGATIVE,
    STANDARD_RULES,
)
from starloom.runtime.errors import NotFound
from starloom.runtime.scratch import materialize
from starloom.warehouse import tables
from tests.support.work import rows_handled

# Warehouse data that violates every standard rule, followed by the expected failure count per rule.
BROKEN_WAREHOUSE = {
    tables.DIM_DATE: [{"date_key": 20240101}],
    tables.DIM_ADDRESS: [{"address_key": 1}, {"address_key": 1}],
    tables.DIM_CATEGORY: [{"category_key": 1}],
    tables.DIM_SUPPLIER: [{"supplier_key": 1, "source_system": "orders "}],
    tables.DIM_CUSTOMER: [
        {
            "customer_key": 1,
            "source_system": "Rental",
            "address_key": 1,
            "email": "no.dot@after",
        },
        {
            "customer_key": 2,
            "source_system": "LEGACY",
            "address_key": 404,
            "email": "@.",
        },
        {"customer_key": 3},
    ],
    tables.DIM_EMPLOYEE: [{"employee_key": 1, "address_key": 1}] * 3
    + [{"employee_key": 2}],
    tables.DIM_PRODUCT: [
        {
            "product_key": 1,
            "source_system": "ORDERS",
            "supplier_key": 1,
            "category_key": 1,
        },
        {"product_key": 2, "source_system": "RENTAL", "supplier_key": 1},
        {"product_key": 3, "source_system": "RENTAL"},
    ],
    tables.FACT_SALES: [
        {
            "product_key": 1,
            "customer_key": 1,
            "employee_key": 1,
            "order_date_key": 20240101,
            "quantity": -1,
        },
        {
            "product_key": 1,
            "customer_key": 1,
            "employee_key": 1,
            "order_date_key": 20240102,
        },
        {
            "product_key": 404,
            "customer_key": 404,
            "employee_key": 1,
            "order_date_key": 20240101,
            "quantity": 0,
        },
    ],
    tables.FACT_SALARY: [
        {"valid_from_key": 2, "valid_to_key": 1},
        {"valid_from_key": 2},
    ],
    tables.FACT_RENTAL: [
        {"rental_date_key": 2, "return_date_key": day} for day in (1, 2, None)
    ],
}
EXPECTED_FAILURES = {rule.name: 1 for rule in STANDARD_RULES} | {
    "Customer_Address_Exists": 2,
    "Product_Category_Exists": 2,
    "FactSales_Dimension_Integrity": 2,
}


@pytest.fixture(scope="module")
def broken_warehouse(spark):
    return {
        table.name: spark.createDataFrame(rows, table.schema.toNullable())
        for table, rows in BROKEN_WAREHOUSE.items()
    }


def _registry(spark, logic_by_name: dict, is_active: bool | None = None):
    rules = [
        {"id": rule_id, "name": name, "rule_logic": logic, "is_active": is_active}
        for rule_id, (name, logic) in enumerate(logic_by_name.items())
    ]
    return spark.createDataFrame(rules, VALIDATION_RULES.schema)


def test_standard_rule_counts_match_between_shared_scans_and_stored_queries(
    spark, broken_warehouse
):
    shared = run_rules(
        _registry(spark, {rule.name: rule.logic for rule in STANDARD_RULES}),
        broken_warehouse,
    )
    standalone = run_rules(
        _registry(spark, {rule.name: f"{rule.logic};" for rule in STANDARD_RULES}),
        broken_warehouse,
    )

    assert {
        result.rule_name: result.records_failed for result in shared
    } == EXPECTED_FAILURES
    assert {
        result.rule_name: result.records_failed for result in standalone
    } == EXPECTED_FAILURES
    assert all(result.records_checked for result in shared) and not any(
        result.records_checked for result in standalone
    )


@pytest.mark.parametrize(
    ("products", "retired", "lacking", "passes"),
    [
        ([1, 1, 2], 0, 0, 1),
        ([1, None, None], 0, 2, 1),
        ([1, None, -1], 0, 2, 2),
        ([1, 7, 8], 7, 1, 2),
        ([], 0, 0, 0),
    ],
    ids=["repeated", "null", "dangling", "retired", "empty"],
)
def test_sales_are_rescanned_only_when_keys_may_be_orphaned(
    spark, products, retired, lacking, passes
):
    session = spark.newSession()
    num_members = 5000
    num_copies = 10_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    keys = session.range(num_members).where(f"id <> {retired}")
    warehouse = {
        **{
            table.name: materialize(keys.toDF(table.key), "keys")
            for table in (tables.DIM_PRODUCT, tables.DIM_DATE)
        },
        **{
            table.name: session.range(2).toDF(table.key)
            for table in (tables.DIM_EMPLOYEE, tables.DIM_CUSTOMER)
        },
    }
    valid_keys = {"customer_key": 1, "employee_key": 1, "order_date_key": 1}
    sales = [
        {**valid_keys, "product_key": key, "quantity": i - 1}
        for i, key in enumerate(products)
    ] * num_copies
    fact_df = session.createDataFrame(sales, tables.FACT_SALES.schema.toNullable())
    warehouse[tables.FACT_SALES.name] = materialize(fact_df, "sales")

    with rows_handled(spark) as metrics:
        counts = count_failures([SALES_MEMBERS_EXIST, SALES_NOT_NEGATIVE], warehouse)
    assert counts == (len(sales), [lacking * num_copies, num_copies if sales else 0])
    assert metrics["read"] < passes * len(sales) + 5 * num_members


def test_standard_rules_pass_on_empty_warehouse(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = {table.name: table.empty(session) for table in tables.ALL_TABLES}
    results = run_rules(
        _registry(session, {rule.name: rule.logic for rule in STANDARD_RULES}),
        warehouse,
    )
    assert [(result.records_checked, result.records_failed) for result in results] == [
        (0, 0)
    ] * len(STANDARD_RULES)


def test_missing_table_affects_only_dependent_rules(spark, broken_warehouse):
    without_addresses = {
        name: df
        for name, df in broken_warehouse.items()
        if name != tables.DIM_ADDRESS.name
    }
    results = run_rules(
        _registry(spark, {rule.name: rule.logic for rule in STANDARD_RULES}),
        without_addresses,
    )
    not_executed = {
        "Customer_Address_Exists": NOT_EXECUTED,
        "Employee_Address_Exists": NOT_EXECUTED,
    }
    assert {
        result.rule_name: result.records_failed for result in results
    } == EXPECTED_FAILURES | not_executed


def test_rule_queries_return_failure_count_or_not_executed(spark):
    expected = {
        "SELECT count(*) FROM numbers ;\n": 3,
        "SELECT id, 'more' FROM numbers ORDER BY id DESC": 2,
        "SELECT count(*) FROM numbers; -- don't allow": 3,
        "SELECT count(*) FROM numbers; /* it's; /* nested */ ; */;": 3,
        r"SELECT length('\'; --') + length(r'\') AS `;` /* ; */;": 6,
        "SELECT 1; SELECT 2": NOT_EXECUTED,
        "SELECT 1; /* open": NOT_EXECUTED,
        "SELECT 4.00": 4,
        "SELECT 5D -- a double": 5,
        "SELECT sum(id) FROM numbers WHERE false": 0,
        "SELECT id FROM numbers WHERE false": 0,
        "SELECT 0.5": NOT_EXECUTED,
        "SELECT double('NaN')": NOT_EXECUTED,
        "SELECT true": NOT_EXECUTED,
        "SELECT 'many'": NOT_EXECUTED,
        "SELECT count(*) FROM nowhere": NOT_EXECUTED,
        "SELECT int(raise_error('at run time')) FROM numbers": NOT_EXECUTED,
        "DROP VIEW numbers": NOT_EXECUTED,
        "numbers": NOT_EXECUTED,
        "SELECT 1) UNION (SELECT 1": NOT_EXECUTED,
        None: NOT_EXECUTED,
    }
    results = run_rules(
        _registry(spark, {logic: logic for logic in expected}),
        {"numbers": spark.range(3)},
    )
    assert {result.rule_name: result.records_failed for result in results} == expected
    assert all(
        bool(result.error_note) == (result.records_failed < 0) for result in results
    )


def test_inactive_rules_are_skipped(spark):
    assert run_rules(_registry(spark, {"off": "SELECT 1"}, is_active=False), {}) == []


def test_reregistering_rules_preserves_ids_and_active_flags(store):
    with store.draft() as draft:
        assert len(register_standard_rules(draft)) == 12
        set_rule_active(draft, "Customer_Email_Format", is_active=False)
        assert register_rules(draft, [StoredRule("Own_Rule", "SELECT 0")]) == [
            "Own_Rule"
        ]
        assert register_standard_rules(draft) == []
        with pytest.raises(NotFound):
            set_rule_active(draft, "No_Such_Rule", is_active=True)

    rules = {rule.name: rule for rule in store.read(VALIDATION_RULES).collect()}
    assert (
        sorted(rule.id for rule in rules.values()) == list(range(1, 14))
        and rules["Own_Rule"].id == 13
    )
    assert [name for name, rule in rules.items() if not rule.is_active] == [
        "Customer_Email_Format"
    ]
