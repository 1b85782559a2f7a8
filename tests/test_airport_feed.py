"""Airport feed parsing, validation and the current-airport merge."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from airspace.operators import ingest as I
from tests import feed_reference as ref
from tests.compare import norm


def _pages(root):
    return pq.read_table(f"{root}/airport_messages.parquet").to_pylist()


def _counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _docs(root):
    for p in _pages(root):
        items, ok = ref.page_items(p["json_value"])
        for idx, it in enumerate(items or []):
            yield p["record_id"], idx, it


# Invented airport pages covering dirty documents.
EDGE_PAGES = [
    (1, '{"items": [{"_id": "a"}, 5, {"_id": "b"}]}'),
    (2, '{"items": [{"_id": "c", "type": "x", "createdAt": "nope", "geometry": {"type": "Point", "coordinates": [3.5]}}]}'),
    (3, '{"items": [{"_id": "d", "createdAt": "2024-03-01T10:20:30+02:00", "trafficType": [0, 1]}, {"_id": "e", "trafficType": []}]}'),
    (4, '{"items": [{"_id": "f", "runways": null}, {"_id": "g", "runways": []}, {"_id": "h", "runways": [null, {"_id": "r1", "designator": "09 "}]}]}'),
    (5, '{"items": [{"_id": 7}, {"name": "x"}, {"_id": null}]} '),
    (6, '{"items": 3}'),
    (7, '{"items": [{"_id": "z"}'),
    (8, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_PAGES, "record_id bigint, json_value string")


def test_edge_airports(edge):
    rows = I.flatten_airports(I.parse_airport_feed(edge, keep=("record_id",)), keep=("record_id",)).collect()
    by_id = {r["api_id"]: r for r in rows if r["api_id"] is not None}
    assert sum(1 for r in rows if r["record_id"] == 1) == 3
    assert [r for r in rows if r["record_id"] == 1 and r["api_id"] is None][0]["name"] is None
    c = by_id["c"]
    assert c["type"] is None and c["created_at"] is None and c["longitude"] == 3.5 and c["latitude"] is None
    assert c["geometry_type"] == "Point"
    assert str(by_id["d"]["created_at"]) == "2024-03-01 08:20:30"
    assert by_id["d"]["traffic_type"] == "[0,1]" and by_id["e"]["traffic_type"] == "[]"
    assert by_id["a"]["traffic_type"] is None


def test_edge_runways(edge):
    rows = I.flatten_runways(I.parse_airport_feed(edge)).collect()
    assert sorted(((r["airport_api_id"], r["runway_api_id"]) for r in rows), key=repr) == [("h", "r1"), ("h", None)]
    assert [r["designator"] for r in rows if r["runway_api_id"] == "r1"] == ["09 "]
