"""The twelve standard validation rules for the conformed warehouse."""

from starloom.functions.text import EMAIL_PATTERN
from starloom.quality.rules import ParentDimension, RuleScope, Rule
from starloom.sources.systems import SYSTEMS
from starloom.warehouse import tables

CRITICAL, WARNING = "Critical", "Warning"
INTEGRITY = "Referential Integrity"
BUSINESS = "Business Logic"
FORMAT = "Format Validation"
UNIQUENESS = "Uniqueness"
MERGER = "Merger Logic"

_CUSTOMERS = RuleScope(tables.DIM_CUSTOMER)
_PRODUCTS = RuleScope(tables.DIM_PRODUCT)
_SALES = RuleScope(tables.FACT_SALES)
_ADDRESS_PARENT = ParentDimension(tables.DIM_ADDRESS)
_SUPPLIER_PARENT = ParentDimension(tables.DIM_SUPPLIER, ("source_system",))
_SYSTEM_LABELS = ", ".join(f"'{label.lower()}'" for label in SYSTEMS)

SALES_MEMBERS_EXIST = Rule(
    "FactSales_Dimension_Integrity",
    "Every sale has its product, customer, employee and day in the dimensions.",
    INTEGRITY,
    CRITICAL,
    _SALES,
    "product_found IS NULL OR customer_found IS NULL OR employee_found IS NULL OR date_found IS NULL",
    (
        ParentDimension(tables.DIM_PRODUCT),
        ParentDimension(tables.DIM_CUSTOMER),
        ParentDimension(tables.DIM_EMPLOYEE),
        ParentDimension(tables.DIM_DATE, held_as="order_date_key"),
    ),
)
SALES_NOT_NEGATIVE = Rule(
    "FactSales_Positive_Values",
    "No sale has a negative quantity, price or discount.",
    BUSINESS,
    CRITICAL,
    _SALES,
    "quantity < 0 OR unit_price < 0 OR discount < 0",
)

STANDARD_RULES = (
    Rule(
        "Customer_Address_Exists",
        "Every customer has a known address.",
        INTEGRITY,
        CRITICAL,
        _CUSTOMERS,
        "address_found IS NULL",
        (_ADDRESS_PARENT,),
    ),
    Rule(
        "Product_Supplier_Exists",
        "Every product has a known supplier.",
        INTEGRITY,
        CRITICAL,
        _PRODUCTS,
        "supplier_found IS NULL",
        (_SUPPLIER_PARENT,),
    ),
    Rule(
        "Product_Category_Exists",
        "Every product has a known category.",
        INTEGRITY,
        CRITICAL,
        _PRODUCTS,
        "category_found IS NULL",
        (ParentDimension(tables.DIM_CATEGORY),),
    ),
    SALES_MEMBERS_EXIST,
    SALES_NOT_NEGATIVE,
    Rule(
        "FactSalary_Valid_DateRange",
        "No salary period ends before it starts.",
        BUSINESS,
        CRITICAL,
        RuleScope(tables.FACT_SALARY),
        "valid_from_key > valid_to_key",
    ),
    Rule(
        "Employee_Address_Exists",
        "Every employee has a known address.",
        INTEGRITY,
        CRITICAL,
        RuleScope(tables.DIM_EMPLOYEE),
        "address_found IS NULL",
        (_ADDRESS_PARENT,),
    ),
    Rule(
        "Customer_Email_Format",
        "A customer's e-mail address has an '@' with a '.' after it.",
        FORMAT,
        WARNING,
        _CUSTOMERS,
        f"email NOT RLIKE '{EMAIL_PATTERN}'",
    ),
    Rule(
        "EmployeeKey_No_Duplicates",
        "No two employees share a key.",
        UNIQUENESS,
        CRITICAL,
        RuleScope(tables.DIM_EMPLOYEE, by_key=True),
        "copies > 1",
    ),
    Rule(
        "Customer_SourceSystem_Valid",
        "Every customer comes from one of the known systems.",
        MERGER,
        CRITICAL,
        _CUSTOMERS,
        f"lower(rtrim(source_system)) NOT IN ({_SYSTEM_LABELS})",
    ),
    Rule(
        "Product_Supplier_Source_Match",
        "A product and its supplier come from the same system.",
        MERGER,
        WARNING,
        _PRODUCTS,
        "lower(rtrim(source_system)) <> lower(rtrim(supplier_source_system))",
        (_SUPPLIER_PARENT,),
    ),
    Rule(
        "FactRental_Valid_Dates",
        "No copy comes back on a day before it was rented.",
        BUSINESS,
        WARNING,
        RuleScope(tables.FACT_RENTAL),
        "rental_date_key > return_date_key",
    ),
)
