from types import SimpleNamespace

import pyarrow as pa
import pytest

from platbook.llm.batches import expand_rows, map_batches


@pytest.mark.parametrize(
    ("apply", "function"),
    [(map_batches, lambda batch: batch.columns), (expand_rows, lambda n: [(n,)])],
)
def test_task_releases_arrow_memory_on_completion(spark, monkeypatch, apply, function):
    events, batch = [], pa.record_batch({"n": [1, 2]})
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    stub_df = SimpleNamespace(mapInArrow=lambda task, schema: task(iter([batch])))
    for result in apply(stub_df, function, "n long"):
        events.append(result["n"].to_pylist())
    assert events == [[1, 2], "released"]
