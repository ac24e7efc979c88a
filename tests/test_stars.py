from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starloom.governance.runs import FAILED, SUCCESS
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.stars import tables
from starloom.stars.checks import load_stars_strictly
from starloom.stars.facts import ACTOR_CATEGORY, REPEATS_PER_ROW, STORE_REVENUE
from starloom.stars.load import load_stars, star_dim_store
from tests.support.compare import assert_rows, row_multiset, collect_rows
from tests.support.extracts import member, parse_decimal, payment

SHOP = [
    member("store", 30),
    member("store", 20),
    member("customer", 5),
    member("staff", 1, store_id=30),
]
VALID_PAYMENT = payment(1, "2.50", "2024-05-06 23:59", customer_id=5, staff_id=1)


def test_date_dimension_excludes_rejected_payment_dates(spark, extracts, store):
    payments = [
        VALID_PAYMENT,
        payment(2, "1.00", "2024-05-07 10:00", customer_id=6, staff_id=1),
    ]
    snapshot = load_stars(
        Extracts(spark, extracts(shop_master=SHOP, payment=payments)).rental,
        store,
        [STORE_REVENUE],
    )
    assert_rows(snapshot.read(tables.DIM_DATE).select("date_key"), [(20240506,)])


def test_payments_are_deduplicated_or_quarantined_with_all_reasons(
    spark, extracts, store
):
    payments = [
        VALID_PAYMENT,
        VALID_PAYMENT,
        payment(2, "1.00", None, customer_id=404),
        payment(3, "1.00", customer_id=5, staff_id=2),
    ]
    shop = Extracts(
        spark,
        extracts(
            shop_master=[*SHOP, member("staff", 2, store_id=99)], payment=payments
        ),
    ).rental
    snapshot = load_stars(shop, store, [STORE_REVENUE])

    assert_rows(
        snapshot.read(tables.FACT_STORE_REVENUE),
        [(1, 1, 20240506, 2, 1, parse_decimal("2.50"))],
    )
    assert_rows(snapshot.read(tables.DIM_DATE), [(20240506, 2024, 2, 5, "May", 6)])
    quarantined = snapshot.read(tables.QUARANTINE).select(
        "source_id", "reason", "missing_id"
    )
    payment_2_violations = [
        (2, "no_date", None),
        (2, "unknown_customer", 404),
        (2, "unknown_staff", None),
    ]
    assert_rows(quarantined, [*payment_2_violations, (3, "unknown_staff_store", 99)])


def test_reload_is_deterministic_after_repartitioning(spark, awkward, store):
    shop = Extracts(spark, awkward).rental
    expected = {
        name: row_multiset(df)
        for name, df in load_stars(shop, store).read_all().items()
    }
    shuffled = {
        name: df.repartition(3, F.xxhash64(*df.columns)) for name, df in shop.items()
    }
    assert {
        name: row_multiset(df)
        for name, df in load_stars(shuffled, store).read_all().items()
    } == expected


def test_duplicate_links_fan_out_to_rows_with_contiguous_keys(spark, extracts, store):
    num_actor_links = REPEATS_PER_ROW // 50 + 1
    num_category_links = 101
    links = [
        member("film_actor", link_id, film_id=7, actor_id=3)
        for link_id in range(num_actor_links)
    ]
    links += [
        member("film_category", link_id, film_id=7, category_id=4)
        for link_id in range(num_category_links)
    ]
    folder = extracts(
        film=[{"film_id": 7}],
        shop_master=[member("actor", 3), *links],
        reference_list=[member("category", 4)],
    )

    fact = collect_rows(
        load_stars(Extracts(spark, folder).rental, store, [ACTOR_CATEGORY]).read(
            ACTOR_CATEGORY.fact
        )
    )
    assert sorted(row[0] for row in fact) == list(
        range(1, num_actor_links * num_category_links + 1)
    )
    assert Counter(row[1:] for row in fact) == {
        (1, 1, 1, 20050101): num_actor_links * num_category_links
    }


def test_loading_one_star_preserves_dates_used_by_other_stars(spark, extracts, store):
    folder = extracts(shop_master=SHOP, payment=[VALID_PAYMENT])
    load_stars(Extracts(spark, folder).rental, store, [STORE_REVENUE])
    load_stars(Extracts(spark, folder).rental, store, [ACTOR_CATEGORY])
    assert_rows(
        store.read(tables.DIM_DATE).select("date_key"), [(20050101,), (20240506,)]
    )
    with pytest.raises(LoadRefused, match="stored facts"):
        star_dim_store(spark, folder, store.root)


def test_fact_with_orphaned_foreign_key_is_not_published(spark, extracts, store):
    def resolve_with_orphaned_key(shop, dimensions):
        resolved = STORE_REVENUE.resolve(shop, dimensions)
        return replace(resolved, rows=resolved.rows.withColumn("store_key", F.lit(77)))

    shop = Extracts(spark, extracts(shop_master=SHOP, payment=[VALID_PAYMENT])).rental
    with pytest.raises(LoadRefused, match="store_key 77"):
        load_stars(
            shop, store, [replace(STORE_REVENUE, resolve=resolve_with_orphaned_key)]
        )
    assert store.snapshot().table_names() == []


def test_strict_load_publishes_only_when_all_rows_are_valid(spark, extracts, store):
    valid_shop = Extracts(
        spark, extracts(shop_master=SHOP, payment=[VALID_PAYMENT])
    ).rental
    assert load_stars_strictly(valid_shop, store).status == SUCCESS

    invalid_shop = Extracts(
        spark,
        extracts(
            shop_master=SHOP, payment=[payment(2, "9.00", customer_id=6, staff_id=1)]
        ),
    ).rental
    run = load_stars_strictly(invalid_shop, store)
    assert (run.status, run.records_rejected) == (FAILED, 1)
    assert_rows(
        store.read(tables.LOOKUP_VIOLATIONS), [("payment", 2, "unknown_customer", 6)]
    )
    assert_rows(store.read(tables.FACT_STORE_REVENUE).select("payment_id"), [(1,)])
