"""Feed parsing and validation against brute-force readings and edge cases."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airspace.functions.json import is_valid_json
from airspace.operators import ingest as I
from tests.compare import norm


def _messages(root):
    return pq.read_table(f"{root}/flight_messages.parquet").to_pylist()


def _counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


# Invented feed records covering the dirty shapes the flight feed can send.
EDGE_MESSAGES = [
    (1, '{"states": [["00a1b2", "FL12    ", "France", 0, 0, 2.5, 48.75, 9000.5, false, 230.25, 90, -1.5, null, 9100, "0421", false, 0]]}'),
    (2, '{"states": []}'),
    (3, '{"states": null}'),
    (4, "{}"),
    (5, "{bad"),
    (6, None),
    (7, '{"states": [["a", "X"]]}'),
    (8, '{"states": [null]}'),
    (9, '{"states": [["a"], 5, ["b"]]}'),
    (10, '{"states": "[[\\"a\\"]]"}'),
    (11, '{"states": [["a","X","C",0,0,"n/a",1,2,true,3,4,5,null,6,"7",false,1.0,9,10]]}'),
    (12, '[1, 2]'),
    (13, '{"states": [["a"]]} trailing'),
    (14, '{"states": 5}'),
    (15, '{"time": 1.5, "states": [["a"]]}'),
    (16, '{"states": "[]"}'),
    (17, '\n\t{"states": [["w"]]}\r\n'),
    (18, '{"states": [["a"]]}\n{"states": [["b"]]}'),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_MESSAGES, "record_id bigint, json_value string")


def test_edge_records_parse_as_specified(edge):
    rows = {}
    for r in I.parse_positions(edge, keep=("record_id",)).collect():
        rows.setdefault(r["record_id"], []).append(r)
    assert set(rows) == {1, 7, 8, 10, 11, 15, 17}
    first = rows[1][0]
    assert first["callsign"] == "FL12    " and first["squawk"] == "0421"
    assert first["latitude"] == 48.75 and first["on_ground"] is False and first["position_source"] == 0
    assert rows[7][0]["callsign"] == "X" and rows[7][0]["longitude"] is None
    assert all(v is None for k, v in rows[8][0].asDict().items() if k != "record_id")
    assert rows[10][0]["icao24"] == "a"
    assert rows[11][0]["longitude"] is None and rows[11][0]["position_source"] == 1


def test_edge_records_explode(edge):
    got = {r["record_id"]: r["state"] for r in I.explode_states(edge).collect()}
    assert got[1][3] == "0" and got[1][8] == "false" and got[1][12] is None and got[1][5] == "2.5"
    assert got[8] is None
    assert len(got[11]) == 19


def test_explode_keeps_numbers_as_written(spark):
    """Also in nested lists, in a list sent as a string, and beside texts that look like numbers or JSON."""
    vector = r'["a,1.50]", 2.50, 1e3, -0.0, 12345678901234567890, [1.0, "2.0"], "3.10", "\"4.0", true, null, -7]'
    want = ["a,1.50]", "2.50", "1e3", "-0.0", "12345678901234567890", '[1.0,"2.0"]', "3.10", '"4.0', "true", None, "-7"]
    quoted = json.dumps(f"[{vector}]")
    texts = [f'{{"time": 1.0, "states": [{vector}], "x": "9"}}', f'{{"states": {quoted}, "note": "5, 6"}}']
    rows = I.explode_states(spark.createDataFrame(list(enumerate(texts)), "record_id bigint, json_value string")).collect()
    assert [r["state"] for r in sorted(rows)] == [want, want]


@pytest.mark.parametrize(("text", "valid"), [
    ("{}", True), (" [1, 2] ", True), ("1", True), ('"a"', True), ("null", True), ("", False), (" ", False), ("{", False),
    ("{}{}", False), ("{},{}", False), ("1],[2", False), ("]", False), ("{}]", False), ('{"a": 1,}', False), ('{"a": [1}', False), (None, False),
])
def test_documents_are_checked_whole(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_valid_json("t")).first()[0] is valid
