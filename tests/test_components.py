"""Connected components: what is finished is not written again in later rounds."""

from __future__ import annotations

from orbitguard.operators import components


def test_finished_components_are_set_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "new_run_dir", lambda *_: str(tmp_path / "rounds"))
    edges = [(k, k + 1) for k in range(60)] + [(k, k + 1) for k in range(1000, 5000, 2)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{k: k - k % 2 for k in range(1000, 5000)}}
    written = spark.read.schema("u long").option("recursiveFileLookup", True).parquet(str(tmp_path / "rounds")).count()
    assert written < 5 * len(edges)
