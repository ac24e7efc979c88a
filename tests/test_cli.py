import shlex
from pathlib import Path

import pytest

from starloom.cli.commands import STREAMS
from starloom.cli.main import main
from starloom.plans.catalogue import BUILDS, REPORTS
from starloom.sources.documents import open_document_store
from tests.support.extracts import header, order_line, member, payment, write_file


@pytest.fixture
def source(extracts) -> str:
    return extracts(
        shop_master=[member("customer", 1, address_id=1), member("address", 1)],
        payment=[payment(1, "2.50", customer_id=1)],
        order_master=[member("product", 1)],
        order_header=[header(1, 1, "2024-01-05")],
        order_detail=[order_line(1, 1, "10.00", 3, "0.5")],
    )


@pytest.fixture
def starloom(spark, source, tmp_path, capsys):
    """Provide a CLI runner that expands the SOURCE and TMP path placeholders and returns output with spaces removed."""

    def run(command_line: str, status: int = 0) -> str:
        argv = [
            arg.replace("SOURCE", source).replace("TMP", str(tmp_path))
            for arg in shlex.split(command_line)
        ]
        assert main(argv) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run


def test_pipeline_from_extracts_through_landing_zone_to_exported_mart(spark, starloom):
    assert "|order_detail|copied|1|" in starloom(
        "copy orders --source SOURCE --target TMP/zone"
    )
    assert "|fact_sales|ORDERS|1|" in starloom(
        "load-warehouse orders --documents TMP/zone --target TMP/dw"
    )
    assert "sales_monthly:0rowsremoved,1loaded" in starloom(
        "refresh-marts --target TMP/dw --discount amount"
    )
    assert "|29.50|" in starloom(
        "query --target TMP/dw 'SELECT total_revenue FROM sales_monthly'"
    )

    spark.sql("CREATE DATABASE serving")
    starloom("export --target TMP/dw --database serving finance_monthly")
    assert [table.name for table in spark.catalog.listTables("serving")] == [
        "finance_monthly"
    ]
    assert spark.table("serving.finance_monthly").first().profit == 29.5

    assert "named.fact_sales" in starloom("publish --target TMP/dw --database named")
    assert spark.table("named.finance_monthly").first().profit == 29.5


def test_validation_rules_set_exit_status_and_appear_in_dashboards(starloom):
    starloom("refresh-marts --source SOURCE --target TMP/dw")
    assert "3criticalvalidationfailures" in starloom(
        "validate --target TMP/dw", status=1
    )

    for rule in (
        "Product_Supplier_Exists",
        "Product_Category_Exists",
        "FactSales_Dimension_Integrity",
    ):
        starloom(f"switch-rule --target TMP/dw {rule} off")
    add_rule_command = "add-rule --target TMP/dw Small_Sales 'SELECT count(*) FROM sales_monthly WHERE total_revenue < 99'"
    starloom(add_rule_command)
    assert "alreadyhasarule" in starloom(add_rule_command, status=1)
    assert "2recordsprocessed,1rejected" in starloom("governed-run --target TMP/dw")

    assert "|2|DataMart_ETL_With_Governance|" in starloom("runs --target TMP/dw")
    assert "|governance|job|24|" in starloom("dashboards --target TMP/dw")
    assert "/sales_monthly/" in starloom("unlisted --target TMP/dw")


def test_star_schema_load_aborts_in_strict_mode_and_succeeds_in_lenient_mode(starloom):
    assert "Nothingwaspublished" in starloom(
        "load-stars --source SOURCE --target TMP/stars --strict", status=1
    )
    assert "|dim_customer|1|1|" in starloom(
        "load-stars --source SOURCE --target TMP/stars"
    )


def test_run_all_can_stop_and_resume(starloom):
    assert "End_To_End:copy:Success" in starloom(
        "run-all --source SOURCE --target TMP/all --stop-after copy"
    )
    resumed_output = starloom(
        "run-all --source SOURCE --target TMP/all --stop-after load_rental"
    )
    assert "load_rental:Success" in resumed_output and "copy" not in resumed_output


def test_reports_and_builds_run_by_name(spark, starloom, tmp_path):
    assert "|2.50|" in starloom("report total_rental_revenue --source SOURCE")
    starloom("build dim_address --source SOURCE --target TMP/dw --output TMP/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_stream_processes_available_files(starloom, tmp_path):
    write_file(
        tmp_path / "inbox/order_detail/first.parquet",
        "order_detail",
        [order_line(1, 1, "7.00")],
    )
    starloom("stream sales-mart --inbox TMP/inbox --source SOURCE --target TMP/live")
    assert "|7.00|" in starloom(
        "query --target TMP/live 'SELECT total_revenue FROM running_sales_monthly'"
    )


def test_apply_delivery_is_idempotent(starloom):
    command = "apply-delivery 7 --delivery SOURCE --source SOURCE --target TMP/mart"
    assert "|inserted|1|" in starloom(command)
    assert "appliedbefore" in starloom(command)


def test_full_and_incremental_database_extraction(spark, starloom, tmp_path):
    spark.sql("CREATE DATABASE tills")
    spark.range(2).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-05 09:30:00' AS opened"
    ).write.saveAsTable("tills.drawer")
    assert "|drawer|copied|2|" in starloom(
        "extract --database tills --target TMP/zone --cut-to-day"
    )
    assert (
        open_document_store(spark, f"{tmp_path}/zone", "tills")
        .snapshot()
        .read_all()["drawer"]
        .first()
        .opened.hour
        == 0
    )

    incremental_command = "extract --database tills --target TMP/zone --new-by opened"
    assert "|drawer|2|2024-01-0509:30:00|" in starloom(incremental_command)
    assert "|drawer|0|2024-01-0509:30:00|" in starloom(incremental_command)


@pytest.mark.parametrize("command", ["export", "extract"])
def test_jdbc_options_are_passed_to_spark(starloom, tmp_path, command):
    # The dummy URL uses a subprotocol that no JDBC driver supports.
    (tmp_path / "jdbc.json").write_text('{"url": "jdbc:nothing:at-all"}')
    starloom("build dim_address --source SOURCE --target TMP/dw")
    with pytest.raises(Exception, match="No suitable"):
        starloom(
            f"{command} --target TMP/dw --database marts --jdbc-options TMP/jdbc.json"
        )


def test_user_errors_are_reported_without_stack_trace(starloom):
    assert "holdsnotablefact_sales" in starloom(
        "refresh-marts --target TMP/nowhere", status=1
    )
    assert "hasnotable'bonus'" in starloom(
        "copy payroll --source SOURCE --target TMP/zone --expect bonus", status=1
    )


def test_every_job_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in (*REPORTS, *BUILDS, *STREAMS) if f"`{name}`" not in page
    ] == []
