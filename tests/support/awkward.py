"""Generate small random extracts that satisfy only the few constraints the source systems guarantee.

Values are sampled from short lists, so ties, duplicates, nulls and orphaned foreign keys are common. All names,
addresses, phone numbers and corrupted bytes are synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

IDS = [-(2**63), -3, 0, 1, 2, 3, 7, 8, 2**53 + 1, 2**63 - 1]
UNKNOWN_ID = 404

TEXTS = [
    "",
    " ",
    "Ana",
    "ANA ",
    " ana",
    "Émile",
    "émile",
    "de la Cruz",
    "a\tb\n'c'\"",
    "😀",
    "x" * 50 + "  ",
    "é" * 101,
]
CODES = ["", "ab", "AB  ", " ab", "cd", "Cd", "ÉF", "éf", "gh"]
EMAILS = [
    "",
    "a@b.example",
    "A@B.example ",
    "c@d.example",
    "@.",
    "@x.example",
    "e.f@example",
    "nobody",
    "g@\n.example",
]
PHONES = [
    "",
    "n/a",
    "555-0100",
    "(555) 0100",
    "5550101",
    "555 0102",
    "123456",
    "٥٥٥٠١٠٠",
]
DATE_TEXTS = [
    "",
    "2023-02-28",
    "20240229",
    "2023-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31T23:59:59.999Z",
    "2023-12-31 23:30-08:00",
    '{"$date": "2024-03-10T02:30:00Z"}',
    "2024-1-5",
    "2024-01-05T24:00",
]
BYTES = [
    b"",
    b"plain",
    "é�😀".encode(),
    b"\xff\xd8ok\x00",
    b"\xe2\x82",
    b"\xed\xa0\x80a\xc0\xaf",
]
TIMES = [
    datetime(1, 1, 1),
    datetime(2022, 3, 15, 8),
    datetime(2023, 3, 15, 23, 59, 59, 999999),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 500000),
    datetime(2024, 3, 11, 1),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59),
]
LOAD_TIMES = [
    datetime(2023, 5, 1),
    datetime(2024, 6, 30, 23, 59),
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 12),
]
DAYS = [
    date(1, 1, 1),
    date(2012, 6, 1),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2020, 2, 1),
    date(2023, 3, 15),
    date(2024, 2, 29),
    date(2024, 12, 1),
    date(9999, 1, 1),
    date(9999, 12, 31),
]
AMOUNTS = [
    Decimal(text)
    for text in ("-4.99", "-0.01", "0", "0.01", "0.05", "2.50", "99999.99")
]
LIST_PRICES = [0.00005, -1.00005, 19.99, 1e14, float("nan"), float("inf")]
DISCOUNTS = [
    Decimal(text) for text in ("-0.1", "0", "0", "0.0001", "0.1", "0.5", "1", "2.5")
]
RULES = [
    "SELECT count(*) FROM payment WHERE amount < 0;",
    "SELECT count(*) FROM order_detail WHERE order_id IS NULL",
    "SELECT sum(1) FROM film WHERE false",
    "SELECT count(*) FROM no_such_table",
]


class _RandomDataGenerator(random.Random):
    def value(self, choices: list):
        return None if self.random() < 0.1 else self.choice(choices)

    def row(self, **choices: list) -> dict:
        return {column: self.value(values) for column, values in choices.items()}

    def members(
        self, collection: str, ids: list[int] | range = IDS, **choices: list
    ) -> list[dict]:
        return [
            {"collection": collection, "id": record_id, **self.row(**choices)}
            for record_id in ids
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows


def _rental_source(
    rng: _RandomDataGenerator, foreign_keys: list[int]
) -> dict[str, list[dict]]:
    person_fields = {"first_name": TEXTS, "last_name": TEXTS}
    contact_fields = {**person_fields, "email": EMAILS, "address_id": foreign_keys}
    party_fields = {"customer_id": foreign_keys, "staff_id": foreign_keys}
    address_fields = {
        "address": TEXTS,
        "address2": TEXTS,
        "district": TEXTS,
        "postal_code": ["007", ""],
        "city_id": foreign_keys,
    }
    payment_fields = {
        "rental_id": [*range(70), UNKNOWN_ID],
        "amount": AMOUNTS,
        "payment_date": TIMES,
        **party_fields,
    }
    film_fields = {
        "title": TEXTS,
        "description": TEXTS,
        "release_year": [1999],
        "rental_duration": [0, 1, 7, 2**31 - 1],
    }
    return {
        "rental": [
            {
                "rental_id": rental_id,
                **rng.row(
                    rental_date=TIMES,
                    return_date=TIMES,
                    inventory_id=foreign_keys,
                    **party_fields
                ),
            }
            for rental_id in range(80)
        ],
        "payment": rng.with_copies(
            [
                {
                    "payment_id": payment_id,
                    "loaded_at": rng.choice(LOAD_TIMES),
                    **rng.row(**payment_fields),
                }
                for payment_id in range(120)
            ]
        ),
        "inventory": [
            {
                "inventory_id": inventory_id,
                **rng.row(film_id=foreign_keys, store_id=foreign_keys),
            }
            for inventory_id in IDS
        ],
        "film": [
            {
                "film_id": film_id,
                **rng.row(rating=["PG", "pg ", " R", "", "X" * 11], **film_fields),
            }
            for film_id in IDS
        ],
        "shop_master": [
            *rng.members(
                "customer",
                [*IDS, 11, 12, 13],
                active=["1", "0", "1 ", "true", ""],
                **contact_fields
            ),
            *rng.members(
                "staff", store_id=foreign_keys, picture=BYTES, **contact_fields
            ),
            *rng.members("store", address_id=foreign_keys),
            *rng.members("address", phone=PHONES, **address_fields),
            *rng.members("actor", **person_fields),
            *rng.members(
                "film_actor", range(50), film_id=foreign_keys, actor_id=foreign_keys
            ),
            *rng.members(
                "film_category",
                range(30),
                film_id=foreign_keys,
                category_id=foreign_keys,
            ),
        ],
    }


def _order_source(
    rng: _RandomDataGenerator, foreign_keys: list[int]
) -> dict[str, list[dict]]:
    company_fields = {
        "name": TEXTS,
        "contact_name": TEXTS,
        "title": TEXTS,
        "phone": PHONES,
    }
    person_fields = {
        "first_name": TEXTS,
        "last_name": TEXTS,
        "birth_date": DATE_TEXTS,
        "hire_date": DATE_TEXTS,
    }
    product_fields = {
        "name": TEXTS,
        "category_id": foreign_keys,
        "supplier_id": foreign_keys,
        "discontinued": [True, False],
    }
    header_fields = {
        "customer_code": CODES,
        "employee_id": foreign_keys,
        "order_date": TIMES,
    }
    line_fields = {
        "product_id": foreign_keys,
        "unit_price": AMOUNTS,
        "quantity": [-1, 0, 1, 1, 3, 100000],
        "discount": DISCOUNTS,
    }
    return {
        "order_header": [
            {
                "doc_id": doc_id,
                "order_id": rng.randrange(40),
                "loaded_at": rng.choice(LOAD_TIMES),
                **rng.row(**header_fields),
            }
            for doc_id in range(80)
        ],
        "order_detail": rng.with_copies(
            [
                {
                    "loaded_at": rng.choice(LOAD_TIMES),
                    **rng.row(order_id=range(4, 44), **line_fields),
                }
                for _ in range(200)
            ]
        ),
        "order_master": [
            *rng.members("product", unit_price=LIST_PRICES, **product_fields),
            *rng.members("supplier", country=CODES, **company_fields),
            *rng.members(
                "employee",
                reports_to=foreign_keys,
                title=TEXTS,
                photo=BYTES,
                photo_path=TEXTS,
                **person_fields
            ),
            *rng.members("customer", code=CODES, **company_fields),
            *rng.members("SysDiagrams", [1], photo=BYTES),
            *rng.members("Order Notes/2", [1, 2], name=TEXTS),
        ],
    }


def _payroll_source(
    rng: _RandomDataGenerator, foreign_keys: list[int]
) -> dict[str, list[dict]]:
    person_fields = {
        "first_name": TEXTS,
        "last_name": TEXTS,
        "birth_date": DATE_TEXTS,
        "hire_date": DATE_TEXTS,
    }
    fields_by_collection = {
        "salary": {"amount": AMOUNTS},
        "title": {"title": TEXTS},
        "dept_emp": {"dept_no": CODES},
        "dept_manager": {"dept_no": CODES},
        "leave": {},
    }
    periods = [
        {
            "collection": collection,
            **rng.row(emp_no=foreign_keys, from_date=DAYS, to_date=DAYS, **fields),
        }
        for collection, fields in fields_by_collection.items()
        for _ in range(60)
    ]
    return {
        "employee": [
            {"emp_no": emp_no, **rng.row(gender=["F", "m ", "X", ""], **person_fields)}
            for emp_no in IDS
        ],
        "employee_period": rng.with_copies(periods),
    }


def _governance(
    rng: _RandomDataGenerator, foreign_keys: list[int]
) -> dict[str, list[dict]]:
    fields_by_event_type = {
        "start": {"job_name": ["nightly", "Nightly"]},
        "result": {
            "rule_id": foreign_keys,
            "records_checked": [0, 10, 40],
            "records_failed": [-1, 0, 0, 5],
        },
        "finish": {
            "records_processed": [0, 9],
            "error_text": [None, None, None, "", "out of memory"],
        },
    }
    events = [
        {
            "event_id": event_id,
            "run_id": rng.randrange(40),
            "event_type": event_type,
            "event_time": rng.choice(TIMES[2:-1]),
        }
        | rng.row(**fields_by_event_type[event_type])
        for event_id, event_type in enumerate(
            rng.choices(list(fields_by_event_type), k=200)
        )
    ]
    rule_fields = {
        "name": TEXTS,
        "rule_category": CODES,
        "severity": ["Critical", "CRITICAL", "Warning"],
        "rule_logic": RULES,
    }
    return {
        "run_log": rng.with_copies(events),
        "reference_list": [
            *rng.members("country", name=TEXTS),
            *rng.members("city", name=TEXTS, country_id=foreign_keys),
            *rng.members("category", name=TEXTS),
            *rng.members("product_category", IDS[:6], name=TEXTS, description=TEXTS),
            *rng.members("department", IDS[:7], name=TEXTS, code=CODES),
            *rng.members("rule", is_active=[True, True, False], **rule_fields),
        ],
    }


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every extract, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    foreign_keys = [*IDS, UNKNOWN_ID]
    builders = (_rental_source, _order_source, _payroll_source, _governance)
    return {
        table: rows
        for builder in builders
        for table, rows in builder(rng, foreign_keys).items()
    }
