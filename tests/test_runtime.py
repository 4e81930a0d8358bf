import os
from types import SimpleNamespace

import pytest

from tamiz import runtime
from tamiz.session import configure_wide_table_codegen
from tamiz.sources.paths import exists, compute_fingerprint


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_folders_are_unique_and_under_shared_folder(spark):
    folders = {runtime.new_run_folder(spark, "job") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(runtime.ensure_shared_folder(spark)) for folder in folders
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, parallelism)
    assert runtime.repartition_small_scan(df) is df


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert runtime.run_concurrently(
        spark, {"a": lambda: sc.getLocalProperty("owner")}
    ) == {"a": "test"}
    sc.setLocalProperty("owner", None)


def test_huge_method_limit_is_set_only_when_unconfigured(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "65535")
    for session in (default_session, custom_session):
        configure_wide_table_codegen(session)
    assert (default_session.conf.get(conf_key), custom_session.conf.get(conf_key)) == (
        "8000",
        "65535",
    )


def test_scratch_tables_cleans_up_only_its_own_tables_on_exit(spark):
    with runtime.scratch_tables(spark) as materialize_outer:
        outer_df = materialize_outer(spark.range(3))
        with pytest.raises(InterruptedError), runtime.scratch_tables(
            spark
        ) as materialize_inner:
            inner_path = materialize_inner(spark.range(3)).inputFiles()[0]
            raise InterruptedError
        assert not exists(spark, inner_path) and outer_df.count() == 3


def test_fingerprint_depends_only_on_data_files(spark, tmp_path):
    (tmp_path / "part-0").write_text("rows")
    initial_fingerprint = compute_fingerprint(spark, [str(tmp_path)])
    (tmp_path / "_SUCCESS").touch()
    os.utime(tmp_path, (1, 1))
    assert compute_fingerprint(spark, [str(tmp_path)]) == initial_fingerprint
    os.utime(tmp_path / "part-0", (1, 1))
    assert compute_fingerprint(spark, [str(tmp_path)]) != initial_fingerprint
