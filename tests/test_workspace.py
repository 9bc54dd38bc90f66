"""Workspace helpers, with and without a JVM behind the session."""

from __future__ import annotations

import os

import pytest

from loglake import workspace


@pytest.mark.parametrize("jvm", [True, False])
def test_path_exists_and_run_dirs(spark, scratch, monkeypatch, jvm):
    monkeypatch.setattr(workspace, "_has_jvm", lambda s: jvm)
    spark.range(3).write.parquet(f"{scratch}/t")
    assert workspace.path_exists(spark, f"{scratch}/t")
    assert not workspace.path_exists(spark, f"{scratch}/missing")
    a, b = workspace.new_run_dir(spark, "x"), workspace.new_run_dir(spark, "x")
    assert a != b and a.startswith(workspace.shared_root(spark))


def test_remove_own_dir_deletes_only_with_file_system_access(spark, scratch, monkeypatch):
    spark.range(3).write.parquet(f"{scratch}/staged")
    monkeypatch.setattr(workspace, "_has_jvm", lambda s: False)
    workspace.remove_own_dir(spark, f"{scratch}/staged")
    assert os.path.exists(f"{scratch}/staged")
    monkeypatch.setattr(workspace, "_has_jvm", lambda s: True)
    workspace.remove_own_dir(spark, f"{scratch}/staged")
    assert not os.path.exists(f"{scratch}/staged")
