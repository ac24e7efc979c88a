"""Jobs with conflicting output table names cannot share a target, regardless of which runs first."""

import pytest

from starloom.cli.commands import STREAMS
from starloom.plans.catalogue import BUILDS
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.sources.systems import FILE_TABLES
from starloom.streaming.feeds import Inbox

CONFLICTS = [
    ("update_rental_fact", "rental-fact"),
    ("update_current_orders", "order-counts"),
    ("update_current_orders", "update_sales_mart"),
    ("update_sales_mart", "order-counts"),
    ("update_sales_mart", "sales-mart"),
    ("star_dim_store", "store-revenue"),
    ("dim_supplier", "finance_mart_fraction_discount"),
    ("dim_supplier", "sales_mart_fraction_discount"),
]


@pytest.mark.parametrize(
    ("first", "second"), CONFLICTS + [pair[::-1] for pair in CONFLICTS]
)
def test_conflicting_job_is_rejected_without_modifying_target(
    spark, empty, store, tmp_path, first, second
):
    for table in FILE_TABLES:
        (tmp_path / "inbox" / table).mkdir(parents=True)

    def run_job(name: str) -> None:
        if name in STREAMS:
            STREAMS[name](
                Inbox(spark, str(tmp_path / "inbox")), store, Extracts(spark, empty)
            ).awaitTermination()
        else:
            BUILDS[name](spark, empty, store.root)

    run_job(first)
    version = store.snapshot().version
    with pytest.raises(LoadRefused, match="another folder"):
        run_job(second)
    assert store.snapshot().version == version
