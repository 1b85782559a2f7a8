"""Feed parsing: raw JSON records to position, airport and runway rows.

Every function here is narrow (no shuffle): each input record is parsed on
its own, so ingest scales with the number of source partitions.  Parsing is
lenient in the way the feeds need: a value that does not cast, or a missing
slot, becomes NULL under ANSI mode too (``get`` and ``try_cast``), and a bad
record or item disappears instead of failing the job.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.functions import json as J
from airspace.schemas import (
    AIRPORT_COLUMNS,
    AIRPORT_DOCUMENT_SCHEMA,
    RUNWAY_COLUMNS,
    STATE_SLOTS,
)


def decode_payload(records: DataFrame, value: str = "value") -> DataFrame:
    """Broker records (binary ``value``) to the single text column ``json_value``."""
    return records.select(F.col(value).cast("string").alias("json_value"))


def extract_envelope(df: DataFrame, path: str, c: str = "json_value", alias: str | None = None) -> DataFrame:
    """Add the JSON text found at top-level member ``path`` (NULL if missing or malformed)."""
    return df.withColumn(alias or f"{path}_json", J.member_text(c, path))


def explode_states(messages: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One row per state vector of each record, the vector as a list of text.

    Records whose ``states`` is missing, null, empty, malformed or holds a
    scalar element yield nothing; a null vector yields a NULL ``state``.
    Numbers are kept exactly as written.
    """
    return messages.select(*keep, F.explode(J.parse_states_as_written("json_value")).alias("state"))


def _slot(state: Column, slot: int, kind: str) -> Column:
    raw = F.get(state, slot)
    if kind == "string":
        return raw
    if kind == "bigint":
        # '1.0' must give 1: read through double, keep only whole values.
        as_double = raw.try_cast("double")
        return F.coalesce(
            raw.try_cast("bigint"),
            F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")),
        )
    return raw.try_cast(kind)


def state_columns(state: str | Column = "state") -> list[Column]:
    """The fourteen typed position columns read from a state vector."""
    s = F.col(state) if isinstance(state, str) else state
    return [_slot(s, slot, kind).alias(name) for name, slot, kind in STATE_SLOTS]


def parse_positions(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flight-feed records to the fourteen parsed position columns, one row per vector."""
    states = messages.select(*keep, F.explode(J.parse_states("json_value")).alias("state"))
    return states.select(*keep, *state_columns("state"))


def numbered_positions(messages: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """``parse_positions`` with ``vector_no``, each vector's place in its record's ``states`` from 0."""
    states = messages.select(*keep, F.posexplode(J.parse_states("json_value")).alias("vector_no", "state"))
    return states.select(*keep, F.col("vector_no").cast("long").alias("vector_no"), *state_columns("state"))


def stamp_ingestion(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``ingestion_time``: the batch's processing time, or a supplied instant for replays."""
    return df.withColumn("ingestion_time", at if at is not None else F.current_timestamp())


def explode_items(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw JSON text per element of each page's ``items`` list, with its 0-based position."""
    return messages.select(
        *keep, F.posexplode(J.parse_items("json_value")).alias("item_index", "airport_json")
    )


def parse_airport_documents(items: DataFrame, c: str = "airport_json") -> DataFrame:
    """Parse each airport text against the document schema (permissive).

    Unknown fields are ignored, a wrongly typed field becomes NULL while its
    siblings survive, and a text that is not an object becomes an all-NULL
    document.
    """
    doc = F.from_json(F.col(c), AIRPORT_DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    return items.withColumn("doc", doc)


_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"


def _instant(text: Column) -> Column:
    """ISO-8601 text with date and time as an instant; without an offset it is UTC."""
    zoned = F.when(text.rlike(_DATE_TIME + "$"), F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(_DATE_TIME), F.try_to_timestamp(zoned))


def airport_columns(doc: str = "doc") -> list[Column]:
    """The 23 flat airport columns read from a parsed document."""
    def d(field: str) -> Column:
        return F.col(f"{doc}.{field}")

    return [
        d("_id").alias("api_id"),
        d("name").alias("name"),
        d("type").alias("type"),
        F.to_json(d("trafficType")).alias("traffic_type"),
        d("magneticDeclination").alias("magnetic_declination"),
        d("country").alias("country"),
        F.get(d("geometry.coordinates"), 0).alias("longitude"),
        F.get(d("geometry.coordinates"), 1).alias("latitude"),
        d("elevation.value").alias("elevation_value"),
        d("elevation.unit").alias("elevation_unit"),
        d("elevation.referenceDatum").alias("elevation_reference_datum"),
        d("elevationGeoid.geoidHeight").alias("elevation_geoid_height"),
        d("elevationGeoid.hae").alias("elevation_hae"),
        d("ppr").alias("ppr"),
        d("private").alias("private"),
        d("skydiveActivity").alias("skydive_activity"),
        d("winchOnly").alias("winch_only"),
        _instant(d("createdAt")).alias("created_at"),
        _instant(d("updatedAt")).alias("updated_at"),
        d("createdBy").alias("created_by"),
        d("updatedBy").alias("updated_by"),
        d("__v").alias("version"),
        d("geometry.type").alias("geometry_type"),
    ]


def runway_columns(rw: str = "rw", parent: str = "airport_api_id") -> list[Column]:
    """The 22 flat runway columns read from one runway element."""
    def r(field: str) -> Column:
        return F.col(f"{rw}.{field}")

    return [
        F.col(parent).alias("airport_api_id"),
        r("_id").alias("runway_api_id"),
        r("designator").alias("designator"),
        r("trueHeading").alias("true_heading"),
        r("alignedTrueNorth").alias("aligned_true_north"),
        r("operations").alias("operations"),
        r("mainRunway").alias("main_runway"),
        r("turnDirection").alias("turn_direction"),
        r("takeOffOnly").alias("take_off_only"),
        r("landingOnly").alias("landing_only"),
        F.to_json(r("surface.composition")).alias("surface_composition"),
        r("surface.mainComposite").alias("surface_main_composite"),
        r("surface.condition").alias("surface_condition"),
        r("dimension.length.value").alias("length_value"),
        r("dimension.length.unit").alias("length_unit"),
        r("dimension.width.value").alias("width_value"),
        r("dimension.width.unit").alias("width_unit"),
        r("declaredDistance.tora.value").alias("tora_value"),
        r("declaredDistance.tora.unit").alias("tora_unit"),
        r("declaredDistance.lda.value").alias("lda_value"),
        r("declaredDistance.lda.unit").alias("lda_unit"),
        r("pilotCtrlLighting").alias("pilot_ctrl_lighting"),
    ]


def parse_airport_feed(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pages to parsed documents: ``keep`` columns, ``item_index`` and ``doc``."""
    return parse_airport_documents(explode_items(messages, keep=keep))


def flatten_airports(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents to the flat 23-column airport rows, one per document."""
    return documents.select(*keep, *airport_columns("doc"))


def flatten_runways(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents to one 22-column row per runway, linked by the parent's ``_id``.

    An airport whose runway list is missing, null or empty yields no row.
    """
    runways = documents.select(
        *keep, F.col("doc._id").alias("airport_api_id"), F.explode("doc.runways").alias("rw")
    )
    return runways.select(*keep, *runway_columns("rw"))


def airports_from_feed(messages: DataFrame) -> DataFrame:
    """Airport-feed pages straight to airport rows (``flatten_airports`` of the parse)."""
    return flatten_airports(parse_airport_feed(messages)).select(*AIRPORT_COLUMNS)


def runways_from_feed(messages: DataFrame) -> DataFrame:
    """Airport-feed pages straight to runway rows (``flatten_runways`` of the parse)."""
    return flatten_runways(parse_airport_feed(messages)).select(*RUNWAY_COLUMNS)


def reshape_json(df: DataFrame, paths: dict[str, str], c: str = "json_value", alias: str = "payload") -> DataFrame:
    """Extract named JSON paths and re-emit them together as one compact JSON object.

    ``paths`` maps each output key to a JSONPath such as ``$.time``; values
    keep their JSON type, and a missing path is written as ``null``.
    """
    parts = []
    for i, (key, path) in enumerate(paths.items()):
        parts.append(F.lit(("{" if i == 0 else ",") + json.dumps(key) + ":"))
        parts.append(F.coalesce(J.member_json(c, path), F.lit("null")))
    parts.append(F.lit("}"))
    return df.withColumn(alias, F.concat(*parts))


def reshape_flight_messages(messages: DataFrame) -> DataFrame:
    """Each record that is one valid JSON object, re-emitted as ``{"time", "states"}``.

    ``poll_time`` is the whole-number ``time``; ``state_count`` the length of
    ``states`` when it is a JSON list.
    """
    parsed = messages.where(J.is_json_object("json_value")).select(
        "record_id",
        J.member_json("json_value", "$.time").alias("time"),
        J.member_json("json_value", "$.states").alias("states"),
    )
    return parsed.select(
        "record_id",
        J.whole_number("time").alias("poll_time"),
        F.json_array_length("states").alias("state_count"),
        F.format_string(
            '{"time":%s,"states":%s}',
            F.coalesce("time", F.lit("null")),
            F.coalesce("states", F.lit("null")),
        ).alias("payload"),
    )
