"""Tables of the three star schemas. The date dimension is shared; store and film dimensions are per schema."""

from starloom.sources.table import Table

DIM_DATE = Table(
    "dim_date",
    "date_key int NOT NULL, year int, quarter int, month int, month_name string, day int",
)

DIM_STORE = Table(
    "dim_store",
    "store_key bigint NOT NULL, store_id bigint NOT NULL, address string, city string, country string",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    "customer_key bigint NOT NULL, customer_id bigint NOT NULL, first_name string, last_name string, email string",
)
FACT_STORE_REVENUE = Table(
    "fact_store_revenue",
    """store_revenue_key bigint NOT NULL, payment_id bigint NOT NULL, date_key int NOT NULL,
    store_key bigint NOT NULL, customer_key bigint NOT NULL, amount decimal(10,2)""",
)

DIM_FILM = Table(
    "dim_film",
    "film_key bigint NOT NULL, film_id bigint NOT NULL, title string, release_year int, rating string",
)
DIM_STORE_RENTALS = Table(
    "dim_store_rentals",
    "store_key bigint NOT NULL, store_id bigint NOT NULL, city string, country string",
)
DIM_INVENTORY = Table(
    "dim_inventory",
    "inventory_key bigint NOT NULL, inventory_id bigint NOT NULL, film_id bigint, store_id bigint",
)
FACT_FILM_RENTALS = Table(
    "fact_film_rentals",
    """film_rental_key bigint NOT NULL, payment_id bigint NOT NULL, date_key int NOT NULL, film_key bigint NOT NULL,
    store_key bigint NOT NULL, inventory_key bigint NOT NULL, rental_duration_minutes int""",
)

DIM_ACTOR = Table(
    "dim_actor",
    "actor_key bigint NOT NULL, actor_id bigint NOT NULL, first_name string, last_name string",
)
DIM_CATEGORY = Table(
    "dim_category",
    "category_key bigint NOT NULL, category_id bigint NOT NULL, name string",
)
DIM_FILM_ACTOR = Table(
    "dim_film_actor",
    "film_key bigint NOT NULL, film_id bigint NOT NULL, title string, release_year int",
)
FACT_ACTOR_CATEGORY = Table(
    "fact_actor_category",
    """actor_category_key bigint NOT NULL, actor_key bigint NOT NULL, category_key bigint NOT NULL,
    film_key bigint NOT NULL, date_key int NOT NULL""",
)

_VIOLATION_DDL = "collection string NOT NULL, source_id bigint NOT NULL, reason string NOT NULL, missing_id bigint"
QUARANTINE = Table("quarantine", f"fact string NOT NULL, {_VIOLATION_DDL}")
LOOKUP_VIOLATIONS = Table("lookup_violations", _VIOLATION_DDL)

# Maximum string column lengths, in characters, when the star schemas are served from a relational database.
TEXT_LIMITS = {
    DIM_STORE: {"address": 100, "city": 50, "country": 50},
    DIM_CUSTOMER: {"first_name": 50, "last_name": 50, "email": 100},
    DIM_FILM: {"title": 100, "rating": 10},
    DIM_ACTOR: {"first_name": 50, "last_name": 50},
    DIM_CATEGORY: {"name": 50},
}

# Placeholders expected by downstream reports: a fixed rental duration and a fixed date key for actor-category rows.
RENTAL_MINUTES = 120
CASTING_DATE_KEY = 20050101
