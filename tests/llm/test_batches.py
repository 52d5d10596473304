"""Tests for memory release in reused Python workers."""

from __future__ import annotations

import pyarrow as pa

from daybook.llm import batches


def test_chunked_udf_releases_memory_after_last_chunk(spark, monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    udf_func = batches.chunked_udf(lambda texts: texts, "string", limit=2).func
    for chunk in udf_func(iter([pa.array(["ab", "cd"])])):
        events += chunk.to_pylist()
    assert events == ["ab", "cd", "released"]
