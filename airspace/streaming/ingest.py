"""Feed ingest as streaming queries: flight positions, and airports with runways.

Both jobs reuse the batch parsers of ``airspace.operators.ingest``; the
source only decides whether they run once over landed records or
continuously.  Every micro-batch is stamped with the query's batch time,
which Spark records in the offset log, so a retried batch gets the same
``ingestion_time``.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions.timeparts import utc_day
from airspace.operators.ingest import (
    flatten_airports,
    flatten_runways,
    numbered_positions,
    parse_airport_feed,
    parse_positions,
    stamp_ingestion,
)
from airspace.operators.quality import clean_positions
from airspace.operators.reference import enrich_positions
from airspace.schemas import (
    AIRPORT_COLUMNS,
    FLIGHT_MESSAGE_SCHEMA,
    PARSED_POSITION_COLUMNS,
    POSITION_COLUMNS,
    RUNWAY_COLUMNS,
)
from airspace.sources.jdbc import create_batch_table, replace_batch
from airspace.sources.topics import FolderTopic, KafkaTopic, publish, to_records
from airspace.streaming.sinks import BATCH, counted_writer, write_tables
from airspace.streaming.state import dedupe_records, state_on_disk

DEFAULT_TRIGGER = "10 seconds"


class IngestError(RuntimeError):
    """A streaming query stopped with an error."""


def spread(batch: DataFrame) -> DataFrame:
    """Repartition a micro-batch that arrived in fewer splits than the cluster has cores."""
    target = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < target:
        return batch.repartition(target)
    return batch


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def start_flight_ingest(
    messages: DataFrame,
    positions_path: str,
    log_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Parse a stream of flight-feed records into the positions table.

    Rows are appended per micro-batch; each batch's row count, or its write
    error, goes to the log at ``log_path``.  A failed write stops the query.
    """
    # The batch time is stamped in the streaming plan, where Spark fixes it
    # per batch in the offset log; parsing runs inside the batch so that a
    # narrow source can be spread over the cluster first.
    stamped = stamp_ingestion(messages.select("json_value"))

    def prepare(batch: DataFrame) -> DataFrame:
        rows = parse_positions(spread(batch), keep=("ingestion_time",)).select(*POSITION_COLUMNS)
        # Partitioned by UTC day, then batch: readers of a day range prune
        # the rest, and a retried batch replaces only its own folder.
        return rows.withColumn("day", F.date_format(utc_day("ingestion_time"), "yyyy-MM-dd"))

    sink = counted_writer(positions_path, log_path, prepare=prepare, partition_by=("day",))
    writer = stamped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger, available_now).start()


def _airport_batch_writer(airports_path: str, runways_path: str, log_path: str):
    def run(pages: DataFrame, batch_id: int) -> None:
        # The parsed documents feed two tables; keep them for the second write.
        docs = parse_airport_feed(spread(pages)).persist()
        try:
            tables = {
                "airports": (airports_path, flatten_airports(docs).select(*AIRPORT_COLUMNS)),
                "runways": (runways_path, flatten_runways(docs).select(*RUNWAY_COLUMNS)),
            }
            write_tables(tables, log_path, batch_id)
        finally:
            docs.unpersist()

    return run


def start_airport_ingest(
    pages: DataFrame,
    airports_path: str,
    runways_path: str,
    log_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse a stream of airport-feed pages into the airport and runway tables.

    One query writes both tables, so they advance together; if either write
    fails the batch fails and the query stops.  A rerun of the batch
    replaces its rows in both tables.  The rows written per batch and table,
    or the error, go to the log at ``log_path``.
    """
    writer = pages.writeStream.foreachBatch(_airport_batch_writer(airports_path, runways_path, log_path)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger, available_now).start()


def start_database_ingest(
    messages: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict[str, str] | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the feed's positions to a database table, those of each record id once.

    The rows carry their micro-batch's number, so a batch that failed half-way
    and runs again first removes what it left.  A failed write stops the query.
    """
    columns = ["record_id", "vector_no", *POSITION_COLUMNS]
    stamped = stamp_ingestion(dedupe_records(messages).select("record_id", "json_value"))

    def rows(batch: DataFrame) -> DataFrame:
        return numbered_positions(batch, keep=("record_id", "ingestion_time")).select(*columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(rows(batch), url, table, BATCH, batch_id, properties)

    spark = messages.sparkSession
    nothing = rows(stamp_ingestion(spark.createDataFrame([], FLIGHT_MESSAGE_SCHEMA)))
    create_batch_table(
        nothing.withColumn(BATCH, F.lit(0).cast("long")), url, table, ["record_id", "vector_no"], BATCH, properties
    )
    with state_on_disk(spark):
        writer = stamped.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return _trigger(writer, trigger, available_now).start()


def start_enriched_publish(
    messages: DataFrame,
    registry: DataFrame,
    target: KafkaTopic | FolderTopic,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish the feed's clean positions with their registry details, keyed by aircraft.

    Each value also names the feed's ``record_id``.  The registry is read anew
    for every micro-batch.
    """
    columns = ["record_id", *PARSED_POSITION_COLUMNS]

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = clean_positions(parse_positions(spread(batch), keep=("record_id",)), columns)
        publish(to_records(enrich_positions(clean, registry, columns=columns), key="icao24"), target, batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def run_to_end(query: StreamingQuery, expected_rows: int | None = None, poll_seconds: float = 0.1) -> None:
    """Process everything the source holds now, then stop the query.

    With ``expected_rows`` (the rows a fresh replay must read) the query stops
    as soon as its committed batches have read that many; otherwise
    ``processAllAvailable`` waits for a trigger that finds nothing new.
    """
    try:
        if expected_rows is not None:
            read: dict[int, int] = {}
            while query.isActive:
                for p in query.recentProgress:
                    read[p["batchId"]] = p["numInputRows"]
                if sum(read.values()) >= expected_rows and not query.status["isTriggerActive"]:
                    break
                time.sleep(poll_seconds)
        elif query.isActive:
            query.processAllAvailable()
    except StreamingQueryException as exc:
        raise IngestError(f"streaming query failed: {exc}") from exc
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise IngestError(f"streaming query failed: {err}")
