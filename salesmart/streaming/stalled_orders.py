"""Alerts for open orders that have stood still, from their status changes as these arrive.

The changes of an order that follow each other within the limit form one session. When a
session closes, its last change has stood for the limit, which calls for an alert unless the
order was then rejected or shipped. Spark keeps the open sessions as keyed state and closes
them by the watermark, so an alert is raised once, and no earlier than late changes allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import dates
from ..plans.entrypoints import scenario_root
from ..sources import schemas

FINISHED = (4, 5)
STILL_DAYS, LATE_DAYS = 14, 3
ALERTS = "sales_order_id long, stalled_since timestamp_ntz, status int, alert_ts timestamp_ntz"


def read_status_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_STATUS_EVENTS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stalled_orders(changes: DataFrame) -> DataFrame:
    """One alert per change to an open status that no other change followed within ``STILL_DAYS``.

    Repeated changes make no difference, and of several at one moment the highest status counts. Changes may
    arrive ``LATE_DAYS`` late in any order.
    """
    known = changes.where("status IS NOT NULL AND changed_ts IS NOT NULL").withColumn("instant", dates.as_instant("changed_ts"))
    known = known.withWatermark("instant", f"{LATE_DAYS * 24} hours")
    # A change at the very end of the limit still belongs to the session.
    session = F.session_window("instant", f"{STILL_DAYS * 24} hours 1 microsecond")
    last = known.groupBy("sales_order_id", session).agg(F.max(F.struct("changed_ts", "status")).alias("last"))
    return last.where(~F.col("last.status").isin(*FINISHED)).select(
        "sales_order_id", F.col("last.changed_ts").alias("stalled_since"), "last.status",
        (F.col("last.changed_ts") + F.expr(f"INTERVAL {STILL_DAYS} DAYS")).alias("alert_ts"),
    )


def start_alerts(alerts: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each alert to ``folder`` once; a restart with the same checkpoint goes on where the last run stopped."""
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stalled_order_alerts_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Alerts for orders that stood still for two weeks, over all status changes received so far."""
    root = scenario_root(spark, sources_dir, "stalled-orders")
    alerts = stalled_orders(read_status_stream(spark, sources_dir, "order_status_events.parquet"))
    start_alerts(alerts, f"{root}/alerts", f"{root}/_streams/alerts").awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")
