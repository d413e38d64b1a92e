"""Streaming jobs over the telemetry topic.

Every job reads telemetry with its declared schema, validates and parses the
JSON body without state, and drops redeliveries with
``dropDuplicates`` on message_id without a watermark, so that no message is
ever too late. Scoring is
a stateless Arrow batch kernel (:func:`millguard.operators.trees.score`), so
no stage of these queries sends a machine's messages to one task.

Sinks are idempotent per micro-batch: either Spark's exactly-once file sink,
or ``foreachBatch`` writes that replace their own ``batch_id`` partition, so
a retried batch overwrites its earlier attempt and a restart resumes from
the checkpoint without duplicates or loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millguard.functions.encode import encode_json
from millguard.functions.rules import health_status, stream_alert_status
from millguard.operators import explain as shap
from millguard.operators.features import logged_features
from millguard.operators.trees import TreeEnsemble, first_per_key
from millguard.plans.model import load_model
from millguard.plans.telemetry import FEATURE_NAMES, risk_percent, scored_messages
from millguard.schemas import LOG_COLUMNS
from millguard.session import ship_package, work_dir
from millguard.sources import log as logio
from millguard.sources import telemetry as tm
from millguard.sources.topic import publish
from millguard.streaming.runner import DRAIN, batch_versions, drain, latest_version, start

SCORED_OUTPUT = [
    "message_id", "timestamp_utc", "machine_id", "product_id", "type", "air_temperature_c",
    "process_temperature_c", "rotational_speed_rpm", "torque_nm", "tool_wear_min", "failure_target",
    "ml_failure_probability", "ml_prediction_lead",
]


def deduplicated(messages: DataFrame) -> DataFrame:
    """Each message_id once, however late a message or a copy of it arrives.

    Delivered ids stay in the query's state store (RocksDB, on disk, dealt out by
    id), which therefore grows with the topic; only ids are kept."""
    return messages.dropDuplicates(["message_id"])


def scored_unique(telemetry: DataFrame, model: TreeEnsemble, extra: list[str] = ()) -> DataFrame:
    """Valid messages scored, then de-duplicated by message id.

    Scoring runs first because it is stateless and row-wise: rows reach the
    kernel round-robin and each Arrow batch drops its repeated message ids, so
    a storm of redelivered copies is spread over all tasks and collapsed before
    the de-duplication shuffles by message id. Copies are identical, so which
    one survives does not matter."""
    scored = scored_messages(tm.valid(tm.parse(telemetry)), model, ["publish_time", *extra], collapse_copies=True)
    unique = deduplicated(scored)
    return unique if "publish_time" in extra else unique.drop("publish_time")


def written_by(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch's output: the query's id, which lives in its checkpoint, and
    the batch number. A retried batch replaces itself; a query with another
    checkpoint, whose numbers begin again, adds to the same target."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("the micro-batch has no query id")
    return f"{query}-{batch_id}"


# Library API: explicit paths and triggers --------------------------------

def start_scoring(telemetry: DataFrame, model: TreeEnsemble, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score each valid, de-duplicated message into a Parquet folder (exactly-once file sink)."""
    scored = scored_unique(telemetry, model).select(*SCORED_OUTPUT)
    return start(scored.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def start_critical_alerts(telemetry: DataFrame, model: TreeEnsemble, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """An alert record for every message flagged as a failure risk (p > 0.5)."""
    scored = scored_unique(telemetry, model).where(F.col("p") > 0.5)
    alerts = scored.select(
        "message_id", "timestamp_utc", "machine_id", "product_id",
        risk_percent(F.col("p")).alias("risk_percent"),
        stream_alert_status(F.col("p")).alias("alert_status"),
    )
    return start(alerts.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def start_critical_explanations(telemetry: DataFrame, model: TreeEnsemble, out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Eight explanation rows for every message flagged as a failure risk."""
    flagged = scored_unique(telemetry, model).where(F.col("p") > 0.5)
    feats = [c.alias(n) for c, n in zip(logged_features(), FEATURE_NAMES)]
    framed = flagged.select("message_id", *feats)
    explained = shap.explain(framed, model, ["message_id"], FEATURE_NAMES)
    rows = shap.per_feature_rows(explained, ["message_id"]).select(
        "message_id", "feature_index", "label", "contribution", "impact"
    )
    return start(rows.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def start_health_counts(telemetry: DataFrame, model: TreeEnsemble, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct messages per health status (state store
    aggregate). Each micro-batch writes the full, small count table under its
    batch id; the newest batch id is the current table."""
    scored = scored_unique(telemetry, model)
    counts = scored.groupBy(health_status(F.col("ml_failure_probability")).alias("health_status")).agg(
        F.count(F.lit(1)).alias("messages")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


MACHINE_COLUMNS = ["machine_id", "message_id", "timestamp_utc", "ml_failure_probability", "health_status", "messages"]


def start_machine_status(telemetry: DataFrame, model: TreeEnsemble, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per machine: the message with the greatest (timestamp_utc, message_id)
    and the count of distinct valid messages, kept in the state store. A late
    message changes the row only if it is newer, because the aggregate is a
    max, not the last arrival.

    The table is merge-on-read: each micro-batch writes, under its batch id,
    only the machines whose aggregate changed (update mode), each with its
    complete current values; :func:`read_machine_table` takes every machine's
    row from its highest batch id. A batch therefore costs in proportion to
    the machines it touched, not to the table, and a retried batch replaces
    its own folder."""
    scored = scored_unique(telemetry, model)
    latest = scored.groupBy("machine_id").agg(
        F.max(F.struct("timestamp_utc", "message_id", "ml_failure_probability")).alias("latest"),
        F.count(F.lit(1)).alias("messages"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "machine_id",
            F.col("latest.message_id").alias("message_id"),
            F.col("latest.timestamp_utc").alias("timestamp_utc"),
            F.col("latest.ml_failure_probability").alias("ml_failure_probability"),
            health_status(F.col("latest.ml_failure_probability")).alias("health_status"),
            F.col("messages").cast("bigint").alias("messages"),
        )
        updates.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint, trigger)


def read_machine_table(spark: SparkSession, out: str) -> DataFrame | None:
    """The machine table: each machine's row from the highest batch that wrote
    it (one aggregate with partial aggregation), or None before the first batch."""
    versions = batch_versions(spark, out)
    if versions is None:
        return None
    row = F.struct(*[F.col(c) for c in MACHINE_COLUMNS[1:]])
    return (
        versions.groupBy("machine_id")
        .agg(F.max_by(row, F.col("batch_id")).alias("r"))
        .select("machine_id", "r.*")
    )


def start_delivery(telemetry: DataFrame, model: TreeEnsemble, log_path: str, topic_path: str, checkpoint: str,
                   writer: str = "stream", trigger: dict | None = None, topic_format: str = "parquet",
                   topic_options: dict | None = None) -> StreamingQuery:
    """Deliver scored telemetry to the prediction log and the scored topic.

    Each micro-batch is persisted once, appended to the date-partitioned log
    under write id '<writer>-<query id>-<batch id>' and published as one JSON message per
    row into the topic folder's ``batch_id`` partition. Both writes replace
    their own earlier attempt, so a failure between them, a retried batch or
    a restart from the checkpoint never duplicates or loses a row. Write
    errors propagate and fail the query. With ``topic_format="kafka"``,
    ``topic_path`` is the topic name and a retried batch may publish its
    messages again (a broker sink is at-least-once)."""
    scored = scored_unique(telemetry, model).select(*SCORED_OUTPUT)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            logio.append_log(rows, log_path, f"{writer}-{written_by(batch, batch_id)}", retried=True)
            messages = rows.select(
                "message_id", encode_json(*[F.col(c) for c in LOG_COLUMNS]).alias("value")
            )
            if topic_format == "kafka":
                publish(messages.withColumnRenamed("message_id", "key"), topic_path, "kafka", topic_options)
            else:
                publish(messages, f"{topic_path}/batch_id={written_by(batch, batch_id)}", topic_format, mode="overwrite")
        finally:
            rows.unpersist()

    return start(scored.writeStream.foreachBatch(deliver), checkpoint, trigger)


def collapse_copies(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Drop repeated ``key`` values inside each Arrow batch of each input
    partition (no shuffle). Copies of a message are identical, so this only
    removes work: a storm of copies landing in the same files shrinks to one row
    per batch before the de-duplication shuffles by message id."""
    ship_package(messages.sparkSession)

    def kernel(batches):
        for batch in batches:
            yield first_per_key(batch, key) if batch.num_rows > 1 else batch

    return messages.mapInArrow(kernel, messages.schema)


def start_landing(telemetry: DataFrame, table: str, quarantine: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land telemetry into a typed table keyed by message_id.

    Redeliveries are merged by the stream's de-duplication on message_id
    after copies in the same input batch have collapsed. Valid messages are written
    partitioned by the UTC date of timestamp_utc (late messages of any age land
    in their own day) and by batch id; invalid ones go to the quarantine with
    their reason. A retried batch replaces its own partitions, and a restart
    resumes from the checkpoint."""
    parsed = deduplicated(collapse_copies(tm.parse(telemetry)))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            (
                tm.valid(rows)
                .withColumn("event_date", tm.event_date())
                .withColumn("batch_id", F.lit(written_by(batch, batch_id)))
                .hint("rebalance", "event_date")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date", "batch_id").parquet(table)
            )
            tm.invalid(rows).write.mode("overwrite").parquet(f"{quarantine}/batch_id={written_by(batch, batch_id)}")
        finally:
            rows.unpersist()

    return start(parsed.writeStream.foreachBatch(land), checkpoint, trigger)


def latest_landed(spark: SparkSession, table: str) -> DataFrame | None:
    """The landed table (all batches), or None before the first batch."""
    return batch_versions(spark, table)


# Jobs: drain the topic once and return the result -------------------------

def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.stream_telemetry(spark, data_dir)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and flag for each telemetry message, scored as it arrives."""
    base = work_dir(spark, "score_stream")
    drain(start_scoring(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return spark.read.parquet(f"{base}/out").select(*SCORED_OUTPUT)


def critical_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every message the model flags as a critical failure risk."""
    base = work_dir(spark, "critical_alert_stream")
    drain(start_critical_alerts(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/out",
                                f"{base}/checkpoint", DRAIN))
    return spark.read.parquet(f"{base}/out")


def explain_critical_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-by-feature explanation of every flagged message as it arrives."""
    base = work_dir(spark, "explain_critical_stream")
    drain(start_critical_explanations(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/out",
                                      f"{base}/checkpoint", DRAIN))
    return spark.read.parquet(f"{base}/out")


def stream_health_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of scored messages per health status."""
    base = work_dir(spark, "stream_health_counts")
    drain(start_health_counts(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/out",
                              f"{base}/checkpoint", DRAIN))
    final = latest_version(spark, f"{base}/out")
    if final is None:
        return spark.createDataFrame([], "health_status string, messages bigint")
    return final.select("health_status", "messages")


def machine_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's latest scored reading, maintained from the stream."""
    base = work_dir(spark, "machine_status_upsert")
    drain(start_machine_status(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/out",
                               f"{base}/checkpoint", DRAIN))
    final = read_machine_table(spark, f"{base}/out")
    if final is None:
        return spark.createDataFrame(
            [], "machine_id bigint, message_id string, timestamp_utc timestamp, ml_failure_probability double, "
                "health_status string, messages bigint")
    return final.select("machine_id", "message_id", "timestamp_utc", "ml_failure_probability", "health_status", "messages")


def write_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivers scored telemetry to the log and the scored topic; returns the log."""
    base = work_dir(spark, "write_scored")
    drain(start_delivery(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/log", f"{base}/topic",
                         f"{base}/checkpoint", trigger=DRAIN))
    return _read_or_empty_log(spark, f"{base}/log")


def publish_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes each scored telemetry row as a JSON message; returns the topic."""
    base = work_dir(spark, "publish_scored")
    drain(start_delivery(_source(spark, data_dir), load_model(spark, data_dir), f"{base}/log", f"{base}/topic",
                         f"{base}/checkpoint", trigger=DRAIN))
    return latest_or_all(spark, f"{base}/topic")


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands telemetry into the typed, date-partitioned table; returns the table."""
    base = work_dir(spark, "ingest_telemetry")
    drain(start_landing(_source(spark, data_dir), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", DRAIN))
    landed = latest_landed(spark, f"{base}/table")
    if landed is None:
        return tm.valid(tm.parse(tm.read_telemetry(spark, data_dir))).limit(0)
    return landed.select(*tm.MESSAGE_COLUMNS)


def _read_or_empty_log(spark: SparkSession, path: str) -> DataFrame:
    if batch_versions(spark, path) is None:
        return spark.createDataFrame([], logio.LOG).select(*LOG_COLUMNS)
    return logio.read_log_folder(spark, path).select(*LOG_COLUMNS)


def latest_or_all(spark: SparkSession, path: str) -> DataFrame:
    found = batch_versions(spark, path)
    if found is None:
        return spark.createDataFrame([], "message_id string, value binary")
    return found.select("message_id", "value")

