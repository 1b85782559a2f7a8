"""Current-state tables kept up to date by streaming queries.

Each micro-batch is reduced to the best row per aircraft or airport and appended
to a change table.  The current table is the best change per key, resolved by an
aggregate when it is read; snapshots keep that read short (see ``compaction``).
De-duplication keeps the keys it has seen in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions.ordering import sort_key
from airspace.operators.airports import airport_candidates, current_airports
from airspace.operators.ingest import flatten_airports, parse_airport_feed
from airspace.operators.quality import altitude_anomalies
from airspace.schemas import (
    AIRPORT_COLUMNS,
    AIRPORT_MESSAGE_SCHEMA,
    FLIGHT_MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from airspace.streaming.compaction import merging_writer, read_merged
from airspace.streaming.sinks import write_batch

# Among an aircraft's rows at its latest time, the smallest by these wins.
LATEST_TIEBREAK = ["callsign", "origin_country", "longitude", "latitude", "baro_altitude", "velocity"]


def _start(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool, trigger: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or "10 seconds")
    return writer.start()


def _append(path: str):
    def run(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, path, batch_id)

    return run


def _latest_order():
    return [("_k_t", "desc")] + [(c, "asc") for c in LATEST_TIEBREAK]


def latest_position_state(positions: DataFrame) -> DataFrame:
    """Per aircraft, its row with the largest ingestion time (ties: smallest by the tiebreak).

    The ranking and the row are packed into one struct whose minimum is taken,
    so a row older than a stored one never replaces it, in whatever order they meet.
    """
    keyed = positions.where(F.col("icao24").isNotNull()).withColumn("_k_t", F.unix_micros("ingestion_time"))
    payload = [c for c in POSITION_COLUMNS if c != "icao24"]
    packed = F.struct(*sort_key(_latest_order()), *[F.col(c).alias(c) for c in payload])
    best = keyed.groupBy("icao24").agg(F.min(packed).alias("_best"))
    return best.select("icao24", *[F.col(f"_best.{c}").alias(c) for c in payload])


def start_latest_positions(
    positions: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Maintain each aircraft's most recent position as positions stream in."""
    writer = merging_writer(changes_path, latest_position_state, latest_position_state)
    return _start(positions, writer, checkpoint, "append", available_now, trigger)


def read_latest_positions(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current-position table: each aircraft's most recent row."""
    return read_merged(spark, changes_path, POSITION_SCHEMA, latest_position_state).select(*POSITION_COLUMNS)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, so it need not fit in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def dedupe_records(messages: DataFrame) -> DataFrame:
    """Each flight-feed record once by ``record_id``.

    There is no watermark: it would drop the only copy of a record that
    arrives late.  The state therefore holds every record id seen.
    """
    return messages.dropDuplicates(["record_id"])


def start_dedupe_flight_messages(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Pass each flight-feed record on once, appending it to a de-duplicated table."""
    rows = dedupe_records(messages).select(*FLIGHT_MESSAGE_SCHEMA.fieldNames())
    with state_on_disk(messages.sparkSession):
        return _start(rows, _append(path), checkpoint, "append", available_now, trigger)


def start_altitude_alerts(
    positions: DataFrame, path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Append an alert for every streamed position row that breaks an altitude rule."""
    return _start(altitude_anomalies(positions), _append(path), checkpoint, "append", available_now, trigger)


def feed_airport_state(pages: DataFrame) -> DataFrame:
    """Per airport id, its best version among the feed rows seen so far.

    The winner has the highest version, then the latest update time (NULL
    lowest in both), then the latest record and position in the page.
    """
    rows = flatten_airports(parse_airport_feed(pages, keep=("record_id",)), keep=("record_id", "item_index"))
    return best_airport_versions(rows)


def best_airport_versions(rows: DataFrame) -> DataFrame:
    """Of flat airport rows with their ``record_id`` and ``item_index``, the best version per airport id."""
    keyed = rows.where(F.col("api_id").isNotNull()).select(
        *AIRPORT_COLUMNS, "record_id", F.col("item_index").cast("int").alias("item_index"),
        F.col("version").alias("_k_version"),
        F.unix_micros("updated_at").alias("_k_updated"),
        F.col("record_id").alias("_k_record"),
        F.col("item_index").alias("_k_item"),
    )
    order = [(c, "desc") for c in ["_k_version", "_k_updated", "_k_record", "_k_item"]]
    payload = [c for c in AIRPORT_COLUMNS if c != "api_id"] + ["record_id", "item_index"]
    packed = F.struct(*sort_key(order), *[F.col(c).alias(c) for c in payload])
    best = keyed.groupBy("api_id").agg(F.min(packed).alias("_best"))
    return best.select("api_id", *[F.col(f"_best.{c}").alias(c) for c in payload])


def start_airport_upsert(
    pages: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Merge streamed airport pages into the current-airport table by ``api_id``.

    The best version of each airport in a batch is appended to the change
    table.  A restart resumes after the last page that was merged.
    """
    writer = merging_writer(changes_path, feed_airport_state, best_airport_versions)
    return _start(pages, writer, checkpoint, "append", available_now, trigger)


def read_current_airports(spark: SparkSession, stored: DataFrame, changes_path: str | None) -> DataFrame:
    """Stored airport rows merged with the latest streamed version of each airport."""
    feed = None
    if changes_path is not None:
        # Only the column types come from this empty feed.
        state = feed_airport_state(spark.createDataFrame([], AIRPORT_MESSAGE_SCHEMA))
        feed = read_merged(spark, changes_path, state.schema, best_airport_versions)
    return current_airports(airport_candidates(stored, feed))

