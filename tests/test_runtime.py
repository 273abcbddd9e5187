from pathlib import Path
from types import SimpleNamespace

import pytest

from cartilha import runtime


def get_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = runtime.stage(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(spark, runtime.stage, [spark.range(5)])
        assert scoped_df.count() == 5

    shared_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        file.is_relative_to(shared_dir)
        for file in get_input_files(unscoped_df) + get_input_files(scoped_df)
    )
    assert not any(file.exists() for file in get_input_files(scoped_df))
    assert unscoped_df.count() == 3


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(runtime.stage(spark.range(5)))
        return intermediate_dfs[0].filter("id > 1")

    assert runtime.stage_result(spark, compute).count() == 3
    assert not any(file.exists() for file in get_input_files(intermediate_dfs[0]))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_tuned_respects_explicit_settings_and_restores_config(spark):
    explicit_key = runtime.SHUFFLE_SETTING
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.tuned(spark, {explicit_key: "3", unset_key: "3"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
