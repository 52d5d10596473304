"""Tests for the storage location and cleanup of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from daybook.scratch import materialize, create_scratch_folder, scratch_scope


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert inner_path.exists()
        raise ZeroDivisionError
    assert not inner_path.parent.exists()
    assert outer_df.count() == 3


def test_scratch_folder_does_not_fall_back_to_local_disk_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
