"""Tests for the storage location and cleanup of intermediate tables."""

from __future__ import annotations

from functools import partial

import pytest

from panelsmith import storage
from panelsmith.session import run_concurrently, get_setting_bytes
from tests.support import settings


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        run_concurrently(spark, partial(storage.materialize, spark.range(2)))
        assert len(list(tmp_path.glob("*/scratch-*"))) == 2
    assert len(list(tmp_path.glob("*/scratch-*"))) == 1
    assert unscoped_df.count() == 3


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.panelsmith.neverSet")
    monkeypatch.setattr(storage, "runs_locally", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        storage.shared_folder(spark)


def test_json_file_can_be_edited_manually_and_overwritten(spark, tmp_path):
    json_path = tmp_path / "notes.json"
    storage.write_json(spark, str(json_path), {"name": "Ørn"})
    json_path.write_text(json_path.read_text().replace("name", "place"))
    assert storage.read_json(spark, str(json_path)) == {"place": "Ørn"}
    storage.write_json(spark, str(json_path), {})
    assert [path.name for path in tmp_path.iterdir()] == ["notes.json"]


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("10MB", 10 * 2**20), ("2g", 2**31)],
)
def test_size_settings_are_parsed_as_bytes(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
