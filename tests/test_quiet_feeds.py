"""Jobs over feeds with nothing to write, and feed records at the edge of what is valid."""

from __future__ import annotations

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airspace.functions.json import is_valid_json
from airspace.operators import approx, ingest
from airspace.plans.workspace import workspace_root
from airspace.schemas import AIRPORT_MESSAGE_SCHEMA
from airspace.sources.tables import read_table

TABLES = ["flight_messages", "flight_positions", "airport_messages", "airports", "aircraft_registry", "position_writes"]


@pytest.fixture(scope="module")
def empty(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf001, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def quiet(spark, sf001, tmp_path_factory):
    """Feeds whose records hold no aircraft and no airport."""
    root = str(tmp_path_factory.mktemp("quiet"))
    at = F.lit("2026-03-02 00:00:00").cast("timestamp")
    spark.range(2).select(
        F.col("id").alias("record_id"), F.lit("p").alias("msg_key"), F.lit('{"time":1,"states":[]}').alias("json_value"), at.alias("broker_time")
    ).write.parquet(f"{root}/flight_messages.parquet")
    spark.range(2).select(F.col("id").alias("record_id"), F.lit('{"items":[]}').alias("json_value"), at.alias("broker_time")).write.parquet(
        f"{root}/airport_messages.parquet"
    )
    positions = read_table(spark, sf001, "flight_positions").where("on_ground and baro_altitude = geo_altitude and baro_altitude < 100")
    positions.limit(5).write.parquet(f"{root}/flight_positions.parquet")
    read_table(spark, sf001, "airports").limit(0).write.parquet(f"{root}/airports.parquet")
    return root


def test_only_one_whole_document_is_valid(spark):
    # Deliberately corrupted texts, made up for the test.
    texts = {
        '{"a":1}': True, ' {"a":[1]}\n': True, "[1,2]": True, "[]": True, "3": True, "": False, "{": False,
        '{"states":[["b"]]}]': False, '{"states":[["b"]]}] junk {': False, '{"a":1},{"a":2}': False, '{"a":1} x': False, "]": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("ok", is_valid_json("t"))
    assert {r["t"]: r["ok"] for r in df.collect()} == texts


def test_reshape_keeps_very_long_records(spark):
    """A record of 140 MB keeps all its states."""
    state = '["4b1815","SWR1    "],'
    body = F.concat(F.lit('{"time":7,"states":['), F.repeat(F.lit(state), 140_000_000 // len(state)), F.lit('["last"]]}'))
    record = spark.range(1).select(F.col("id").alias("record_id"), body.alias("json_value"))
    row = ingest.reshape_flight_messages(record).select("poll_time", "state_count", F.length("payload"), F.right("payload", F.lit(11))).first()
    assert row[0] == 7 and row[1] == 140_000_000 // len(state) + 1
    assert row[2] > 139_000_000 and row[3] == ',["last"]]}'


def test_reshape_keeps_the_type_of_each_member(spark):
    texts = ['{"time":"5","states":"[]"}', '{"time":5.0,"states":[["a",null,1.5]]}', '{"states":null}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "record_id long, json_value string")
    rows = [(json.loads(r["payload"]), r["poll_time"], r["state_count"]) for r in ingest.reshape_flight_messages(df).orderBy("record_id").collect()]
    assert rows == [
        ({"time": "5", "states": "[]"}, None, None),
        ({"time": 5.0, "states": [["a", None, 1.5]]}, 5, 1),
        ({"time": None, "states": None}, None, None),
    ]


def test_items_sent_as_text_are_no_airports(spark):
    df = spark.createDataFrame([(json.dumps({"items": json.dumps([{"_id": "a"}])}),), ('{"items":[{"_id":"b"}]}',)], "json_value string")
    assert [r["api_id"] for r in ingest.airports_from_feed(df).collect()] == ["b"]


def test_small_groups_are_counted_exactly(spark):
    """Twenty thousand minutes of twelve aircraft each, and one with unknown aircraft only."""
    minute = (F.expr("timestamp_seconds(60 * (id div 12))")).alias("ingestion_time")
    reports = spark.range(240_000).select(minute, F.sha1(F.col("id").cast("string")).alias("icao24"))
    unknown = spark.sql("SELECT timestamp_seconds(-60) AS ingestion_time, CAST(NULL AS string) AS icao24")
    counts = approx.approx_aircraft_per_minute(reports.union(unknown)).groupBy("nb_avions").count().collect()
    assert {(r[0], r[1]) for r in counts} == {(12, 20_000), (0, 1)}


def test_airport_times_need_a_date_and_default_to_utc(spark):
    texts = ["12:30", "2026-03-02T01:00:00", "2026-03-02T01:00:00Z", "2026-03-02T02:00:00.000+01:00", "soon"]
    page = json.dumps({"items": [{"_id": str(i), "createdAt": t} for i, t in enumerate(texts)]})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1, page, None)], AIRPORT_MESSAGE_SCHEMA)
        got = [r[0] for r in ingest.airports_from_feed(df).select(F.unix_seconds("created_at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [None, 1772413200, 1772413200, 1772413200, None]


def test_a_local_session_gets_a_checkpoint_folder_and_a_cluster_must_name_one(monkeypatch):
    folders = []
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: folders[-1] if folders else None, setCheckpointDir=folders.append)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    assert os.path.isdir(workspace_root(session))
    folders.clear()
    context.master = "spark://master:7077"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace_root(session)
