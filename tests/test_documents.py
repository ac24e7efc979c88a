"""Test file splitting and compression when a large database table is extracted as JSON documents."""

import gzip
import json

from starloom.landing.copy import extract_databases
from starloom.sources.documents import DOCUMENTS_PER_FILE
from tests.support.compare import assert_rows


def test_single_partition_table_is_split_into_multiple_gzip_files(spark, tmp_path):
    row_count = DOCUMENTS_PER_FILE + 1
    report_df = extract_databases(
        spark,
        {"shop": {"tills": spark.range(row_count, numPartitions=1)}},
        str(tmp_path),
    )
    assert_rows(report_df, [("shop", "tills", "copied", row_count)])

    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in tmp_path.rglob("part-*")
    ]
    assert sorted(map(len, lines_per_file)) == [1, DOCUMENTS_PER_FILE]
    assert sorted(
        json.loads(line)["id"] for lines in lines_per_file for line in lines
    ) == list(range(row_count))


def test_session_config_can_disable_compression(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.output.fileoutputformat.compress", "false")
    extract_databases(
        session, {"shop": {"tills": session.range(100_000)}}, str(tmp_path)
    )
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".json"}
