"""Test loading daily partitions into the warehouse table and into a database."""

from __future__ import annotations

import json

import pytest

from daybook.plans.feeds import ISSUES, Layers
from tests.support.frames import make_timestamp
from tests.support.records import sample


def test_publish_rejects_conflicting_table_location(spark, layers, tmp_path):
    layers.warehouse.create()
    database = layers.warehouse.table.partition(".")[0]
    conflicting_layers = Layers.under(spark, ISSUES, str(tmp_path / "other"), database)
    with pytest.raises(ValueError, match="is stored at"):
        conflicting_layers.publish()
