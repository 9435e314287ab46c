"""Streaming jobs over the arriving respondent messages.

Every job reads the arrivals table as a file stream, keeps its progress in a
checkpoint folder and writes its sinks so that a replayed micro-batch rewrites
exactly what it wrote before; a restart after a stop therefore neither loses
nor repeats messages. However late a message is, it counts. Redelivered copies
are identical rows and so share their arrival day: each micro-batch drops the
ids that earlier ones stored under the days that it holds, and the stream keeps
no state. Jobs return a batch DataFrame over their sinks once the stream has
processed everything available (``trigger(availableNow=True)``); pass
``trigger`` to run continuously instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions import utc_day
from incomelens.operators import cleaning, dedup, models
from incomelens.operators.models import TrainParams
from incomelens.plans import census_model
from incomelens.session import scratch_path
from incomelens.sources import snapshots
from incomelens.sources.tables import CENSUS_ARRIVALS, read_table


@dataclass(frozen=True)
class StreamOptions:
    """Where a streaming job keeps its sinks and progress, and how it triggers."""

    out_dir: str
    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoints"


def _options(spark: SparkSession, opts: StreamOptions | None, purpose: str) -> StreamOptions:
    return opts or StreamOptions(out_dir=scratch_path(spark, purpose))


def arrival_stream(spark: SparkSession, tables_dir: str, opts: StreamOptions,
                   source_dir: str | None = None) -> DataFrame:
    """The arrivals table read as a file stream.

    ``source_dir`` may name a folder that receives arrival files over time;
    by default the stream reads the table file itself.
    """
    schema = read_table(spark, tables_dir, CENSUS_ARRIVALS).schema
    reader = spark.readStream.schema(schema)
    if opts.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", opts.max_files_per_trigger)
    path = source_dir or f"{tables_dir.rstrip('/')}/{CENSUS_ARRIVALS}[.]parquet"
    return reader.parquet(path)


def _each_message_once(spark: SparkSession, opts: StreamOptions, handle: Callable[[DataFrame, int], None]):
    """A micro-batch function that gives ``handle`` the messages no earlier batch had.

    Their ids are stored in order of arrival day, so that reading back the days of
    a batch skips most files and a batch writes few. A replayed batch leaves its own ids out of the comparison and hence
    gets the same messages again.
    """
    seen_dir = f"{opts.out_dir}/_message_ids"

    def run(batch: DataFrame, batch_id: int) -> None:
        messages = batch.dropDuplicates(["arrival_id"]).withColumn("_day", utc_day("arrived_at")).persist()
        days = [r["_day"] for r in messages.select("_day").distinct().collect()]
        seen = snapshots.read_all_batches(spark, seen_dir, "arrival_id bigint, _day date", before=batch_id)
        fresh = messages.join(seen.where(F.col("_day").isin(days)), ["arrival_id", "_day"], "left_anti").persist()
        try:
            handle(fresh.select(*batch.columns), batch_id)
            snapshots.write_snapshot(fresh.select("arrival_id", "_day").repartitionByRange("_day", "arrival_id").sortWithinPartitions("_day"), seen_dir, batch_id)
        finally:
            fresh.unpersist()
            messages.unpersist()

    return run


def _run(writer, opts: StreamOptions, name: str) -> None:
    writer = writer.option("checkpointLocation", f"{opts.checkpoint}/{name}")
    if opts.available_now:
        writer = writer.trigger(availableNow=True)
    elif opts.processing_time:
        writer = writer.trigger(processingTime=opts.processing_time)
    query = writer.start()
    if opts.available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- current versions

def streaming_current_arrivals(spark: SparkSession, tables_dir: str, opts: StreamOptions | None = None,
                               source_dir: str | None = None) -> DataFrame:
    """The table of current record versions, kept up to date by every micro-batch.

    A batch merges the latest version of each of its records into a
    ``snapshots.MergedRuns`` table, which is right after every batch. Latest means
    by arrived_at, then arrival_id, so neither batching nor order matter, and a
    replayed batch rewrites its own rows.
    """
    opts = _options(spark, opts, "current-arrivals-stream")
    stream = arrival_stream(spark, tables_dir, opts, source_dir)
    table = snapshots.MergedRuns(f"{opts.out_dir}/versions", stream.schema, lambda rows: dedup.latest_per_key(rows, ["record_id"], ["arrived_at", "arrival_id"]))
    _run(stream.writeStream.foreachBatch(table.add), opts, "current")
    return table.read(spark)


# ---------------------------------------------------------------- validation and scoring

def streaming_validate_arrivals(spark: SparkSession, tables_dir: str, opts: StreamOptions | None = None,
                                source_dir: str | None = None) -> DataFrame:
    """Route each distinct message to the clean or the quarantine sink.

    Returns both sinks together: arrival_id, record_id, status, bad_columns.
    """
    opts = _options(spark, opts, "validate-arrivals")

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.with_status(batch).persist()
        try:
            for status, sink in (("clean", "clean"), ("quarantined", "quarantine")):
                snapshots.write_snapshot(tagged.where(F.col("status") == status), f"{opts.out_dir}/{sink}", batch_id)
        finally:
            tagged.unpersist()

    stream = arrival_stream(spark, tables_dir, opts, source_dir)
    _run(stream.writeStream.foreachBatch(_each_message_once(spark, opts, route)), opts, "validate")
    cols = ["arrival_id", "record_id", "status", "bad_columns"]
    schema = cleaning.with_status(stream).select(*cols).schema
    parts = [snapshots.read_all_batches(spark, f"{opts.out_dir}/{s}", schema) for s in
             ("clean", "quarantine")]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def _model(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    if model_path:
        return models.load_model(model_path)
    path = scratch_path(spark, "salary-model")
    models.save_model(census_model.train_model(spark, tables_dir, TrainParams(census_model.REG_PARAM)), path)
    return models.load_model(path)


def streaming_score_arrivals(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                             opts: StreamOptions | None = None, source_dir: str | None = None) -> DataFrame:
    """Score every distinct clean message once with the saved classifier.

    The model is loaded once, before the stream starts; each micro-batch
    appends its scores to the scores sink and its unclean messages to the
    quarantine sink. Returns arrival_id, record_id, probability.
    """
    opts = _options(spark, opts, "score-arrivals")
    model = _model(spark, tables_dir, model_path)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.with_status(batch).persist()
        try:
            clean = tagged.where(F.col("status") == "clean").drop("status", "bad_columns")
            scored = models.score(model, clean, keep=("arrival_id", "record_id", "area_code"))
            snapshots.write_snapshot(scored, f"{opts.out_dir}/scores", batch_id)
            snapshots.write_snapshot(tagged.where(F.col("status") == "quarantined"),
                                     f"{opts.out_dir}/quarantine", batch_id)
        finally:
            tagged.unpersist()

    stream = arrival_stream(spark, tables_dir, opts, source_dir)
    _run(stream.writeStream.foreachBatch(_each_message_once(spark, opts, score_batch)), opts, "score")
    schema = "arrival_id bigint, record_id bigint, area_code string, margin double, probability double, " \
             "prediction double"
    return snapshots.read_all_batches(spark, f"{opts.out_dir}/scores", schema).select(
        "arrival_id", "record_id", "probability")


def streaming_scored_counts_by_area(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                    opts: StreamOptions | None = None,
                                    source_dir: str | None = None) -> DataFrame:
    """Running totals per survey area of scored messages: n_scored,
    mean_probability, n_predicted_positive.

    Each micro-batch appends its own totals, one row per area, and reading adds
    them up.
    """
    opts = _options(spark, opts, "scored-counts")
    model = _model(spark, tables_dir, model_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        scored = models.score(model, cleaning.clean_rows(batch), keep=("area_code",))
        totals = scored.groupBy("area_code").agg(
            F.count(F.lit(1)).alias("n"), F.sum("probability").alias("total"),
            F.count(F.when(F.col("probability") > 0.5, F.lit(1))).alias("n_positive"))
        snapshots.write_snapshot(totals, f"{opts.out_dir}/counts", batch_id)

    stream = arrival_stream(spark, tables_dir, opts, source_dir)
    _run(stream.writeStream.foreachBatch(_each_message_once(spark, opts, count)), opts, "counts")
    totals = snapshots.read_all_batches(spark, f"{opts.out_dir}/counts", "area_code string, n bigint, total double, n_positive bigint")
    return totals.groupBy("area_code").agg(
        F.sum("n").alias("n_scored"), (F.sum("total") / F.sum("n")).alias("mean_probability"),
        F.sum("n_positive").alias("n_predicted_positive"))


# ---------------------------------------------------------------- counts

def streaming_arrival_counts(spark: SparkSession, tables_dir: str, opts: StreamOptions | None = None,
                             source_dir: str | None = None) -> DataFrame:
    """Running counts per survey area and interview day (UTC): n_messages,
    n_records, last_arrived_at.

    Every message is stored once; both counts come from that one table.
    """
    opts = _options(spark, opts, "arrival-counts")
    kept = ["area_code", "event_time", "record_id", "arrived_at"]

    def store(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_snapshot(batch.select(*kept), f"{opts.out_dir}/messages", batch_id)

    stream = arrival_stream(spark, tables_dir, opts, source_dir)
    _run(stream.writeStream.foreachBatch(_each_message_once(spark, opts, store)), opts, "messages")
    messages = snapshots.read_all_batches(spark, f"{opts.out_dir}/messages", stream.select(*kept).schema)
    return messages.groupBy("area_code", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("record_id").alias("n_records"),
        F.max("arrived_at").alias("last_arrived_at"))


def windowed_counts_with_watermark(spark: SparkSession, tables_dir: str, lateness: str = "6 hours",
                                   opts: StreamOptions | None = None, source_dir: str | None = None) -> DataFrame:
    """Hourly event-time message counts per survey area, emitted once a window closes.

    The watermark trails the newest interview time by ``lateness``; a window
    is final (appended to the sink, exactly once through the file sink's log)
    when the watermark passes its end, and messages older than the watermark
    are dropped. Windows still open when the stream stops are not reported.
    Output: area_code, window_start, window_end, n_messages.
    """
    opts = _options(spark, opts, "windowed-counts")
    stream = arrival_stream(spark, tables_dir, opts, source_dir).withWatermark("event_time", lateness)
    counts = (
        stream.dropDuplicatesWithinWatermark(["arrival_id"])
        .groupBy(F.window("event_time", "1 hour"), "area_code")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select("area_code", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "n_messages")
    )
    sink = f"{opts.out_dir}/windows"
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", sink), opts, "windows")
    return spark.read.schema(counts.schema).parquet(sink)


# ---------------------------------------------------------------- reference SQL

_DISTINCT_MESSAGES_SQL = "SELECT DISTINCT ON (arrival_id) * FROM census_arrivals"

STREAMING_VALIDATE_ARRIVALS_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES_SQL}),
f AS (
  SELECT arrival_id, record_id, list_filter([
      CASE WHEN workclass IS NULL OR trim(workclass, ' ') = '?' THEN 'workclass' END,
      CASE WHEN occupation IS NULL OR trim(occupation, ' ') = '?' THEN 'occupation' END,
      CASE WHEN native_country IS NULL OR trim(native_country, ' ') = '?' THEN 'native_country' END
    ], lambda x: x IS NOT NULL) AS bad_columns
  FROM m
)
SELECT arrival_id, record_id, CASE WHEN len(bad_columns) = 0 THEN 'clean' ELSE 'quarantined' END AS status,
       bad_columns
FROM f
"""

STREAMING_ARRIVAL_COUNTS_SQL = f"""
WITH m AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM ({_DISTINCT_MESSAGES_SQL}))
SELECT area_code, day, count(*) AS n_messages, count(DISTINCT record_id) AS n_records,
       max(arrived_at) AS last_arrived_at
FROM m GROUP BY area_code, day
"""
