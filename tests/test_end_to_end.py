from pathlib import Path

import pytest

from starloom.governance.runs import FAILED, SUCCESS, RunLog
from starloom.marts.sales import sales_mart_fraction_discount
from starloom.marts.tables import SALES_MONTHLY, SURROGATE_KEYS
from starloom.plans.end_to_end import STAGES, EndToEndRun
from starloom.quality.runner import VALIDATION_RESULTS
from starloom.runtime.errors import LoadRefused
from starloom.sources.documents import CopiedSystem
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS, RENTAL
from starloom.warehouse.loads import LOAD_REPORT, warehouse_row_counts
from tests.support.compare import row_multiset, collect_rows
from tests.support.extracts import order_line
from tests.support.work import rows_handled


def _stages(runs) -> list[str]:
    return [run.job_name.partition(":")[2] for run in runs]


def test_crashed_run_resumes_from_failed_stage(spark, awkward, tmp_path, monkeypatch):
    def create_run() -> EndToEndRun:
        return EndToEndRun(Extracts(spark, awkward), str(tmp_path))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("starloom.plans.end_to_end.refresh_marts", lambda *args: 1 / 0)
        create_run().proceed()
    assert _stages(create_run().proceed()) == ["marts", "rules"]

    store = create_run().store
    statuses = [
        status
        for _, status in sorted(collect_rows(RunLog(store).runs(), "run_id", "status"))
    ]
    assert statuses == [SUCCESS] * 4 + [FAILED, SUCCESS, FAILED]
    assert row_multiset(
        store.read(SALES_MONTHLY).drop(*SURROGATE_KEYS)
    ) == row_multiset(sales_mart_fraction_discount(spark, awkward))
    assert store.read(VALIDATION_RESULTS).count() == 12

    assert _stages(create_run().proceed(stop_after=STAGES[0])) == [STAGES[0]]


def test_load_stage_logs_row_counts_without_rescanning_output(
    spark, extracts, tmp_path
):
    rentals = [{"rental_id": i // 2} for i in range(5000)]
    run = EndToEndRun(
        Extracts(spark, extracts(rental=rentals, film=[{"film_id": 1}])),
        str(tmp_path / "target"),
    )
    run.proceed(stop_after="copy")
    with rows_handled(spark) as row_counts:
        (stage,) = run.proceed(stop_after="load_rental")
    assert stage.records_processed == len(rentals) + 1
    assert row_counts["read"] < 1.5 * len(rentals)

    warehouse = run.store.snapshot()
    systems = [RENTAL, ORDERS]
    report = warehouse.read(LOAD_REPORT).collect()
    assert row_multiset(
        warehouse_row_counts(warehouse, systems, report)
    ) == row_multiset(warehouse_row_counts(warehouse, systems))


def test_incomplete_copy_blocks_warehouse_load(spark, extracts, tmp_path):
    data_dir = extracts()
    # Deliberately corrupt this file.
    Path(data_dir, "film.parquet").write_text("not a Parquet file")
    run = EndToEndRun(Extracts(spark, data_dir), str(tmp_path / "target"))
    with pytest.raises(LoadRefused, match="film"):
        run.proceed()
    assert run.store.snapshot().table_names() == []


def test_landing_zone_is_less_than_twice_the_extract_size(spark, extracts, tmp_path):
    data_dir = extracts(order_detail=[order_line(i, i) for i in range(40_000)])
    run = EndToEndRun(Extracts(spark, data_dir), str(tmp_path / "target"))
    run.proceed(stop_after="copy")

    copied_orders = CopiedSystem.in_landing_zone(spark, run.landing_zone, ORDERS)
    assert row_multiset(copied_orders["order_detail"]) == row_multiset(
        run.extracts.orders["order_detail"]
    )
    landing_bytes = sum(
        file.stat().st_size for file in Path(run.landing_zone).rglob("part-*")
    )
    assert landing_bytes < 2 * Path(data_dir, "order_detail.parquet").stat().st_size
