from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starloom.runtime.concurrency import map_concurrently, run_concurrently
from starloom.runtime.files import FileStore
from starloom.runtime.scratch import materialize, new_scratch_path, spooled
from starloom.runtime.session import apply_defaults


def _folder_of(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert _folder_of(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


def test_spooled_cleans_up_only_its_own_directory(spark):
    source_df = materialize(spark.range(3), "numbers")
    with spooled(spark, source_df, "numbers") as spooled_df:
        folder = _folder_of(spooled_df)
        assert spooled_df.count() == 3
    assert not folder.exists() and source_df.count() == 3


def test_last_number_returns_highest_file_number(spark, tmp_path):
    files = FileStore(spark, str(tmp_path))
    for count in range(10):
        assert files.last_number("{}.txt") == count
        files.create_text(f"{count + 1}.txt", "")


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_map_concurrently_preserves_input_order(spark):
    assert map_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
