"""Streaming job: hourly fetch outcomes by response code, with late rows allowed.

Replayed fetches are dropped by ``fetch_id`` within the watermark, and each
hour is appended to the sink once the watermark (latest ``fetched_at`` minus
the lateness allowance) has passed its end.  The sink is Spark's file sink,
whose commit log makes restarts exactly-once.  When the input ends, the
hours still open are read from the aggregation's own state, so the final
table holds every hour once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import response_code

__all__ = ["hourly_outcomes", "start_fetch_stats_stream", "fetch_stats_view", "LATENESS"]

LATENESS = "72 hours"


def hourly_outcomes(responses: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly counts per response code over a (streaming or batch) responses DataFrame."""
    deduped = responses.withWatermark("fetched_at", lateness).dropDuplicatesWithinWatermark(["fetch_id"])
    st = F.col("status")
    return (
        deduped.groupBy(F.window("fetched_at", "1 hour").alias("w"), response_code("status").alias("response_code"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(st.isNull()).alias("failed"),
            F.count_if(st.isNotNull() & ~st.between(200, 299)).alias("http_error"),
        )
        .select(F.col("w.start").alias("hour"), "response_code", "requests", "failed", "http_error")
    )


def start_fetch_stats_stream(responses: DataFrame, sink_path: str, checkpoint_path: str) -> StreamingQuery:
    """Append complete hours to a Parquet sink until the available input is consumed."""
    return (
        hourly_outcomes(responses).writeStream.outputMode("append").format("parquet")
        .option("path", sink_path).option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True).start()
    )


def open_hours(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Hours the stream still holds in its aggregation state (not yet past the watermark).

    Read with Spark's state data source from the last committed batch; the
    aggregation buffers come in the order of ``hourly_outcomes``' aggregates.
    """
    meta = spark.read.format("state-metadata").load(checkpoint_path).collect()
    operators = [r.operatorId for r in meta if r.operatorName == "stateStoreSave"]
    if not operators:
        return spark.createDataFrame([], "hour timestamp, response_code int, requests bigint, failed bigint, http_error bigint")
    state = spark.read.format("statestore").option("operatorId", operators[0]).load(checkpoint_path)
    counts = F.col("value").cast("struct<requests:bigint,failed:bigint,http_error:bigint>")
    return state.select(
        F.col("key.window.start").alias("hour"),
        F.col("key._groupingexpression").cast("int").alias("response_code"),
        counts.alias("c"),
    ).select("hour", "response_code", "c.requests", "c.failed", "c.http_error")


def fetch_stats_view(spark: SparkSession, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Every hour: those appended to the sink and those still open in the stream's state."""
    emitted = spark.read.parquet(sink_path).select("hour", "response_code", "requests", "failed", "http_error")
    return emitted.unionByName(open_hours(spark, checkpoint_path))
