"""Late-delivery requests scored continuously as they arrive.

Requests stream in from Parquet files in arrival order. A resent request
(same id) is dropped by keyed deduplication state, which keeps every id seen
so far: no watermark is used, so a late or out-of-order request is still
scored exactly once. The static inputs of completion (shipment-history
profiles, city dimension) are materialised once before the stream starts.
Scored and rejected requests go to one checkpointed Parquet file sink,
partitioned by ``valid``, which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.model import requests as req
from parcelspark.sources.schemas import schema_of


def start(spark: SparkSession, source_dir: str, model, profile: DataFrame, cities: DataFrame,
          context: req.ContextTables, output: str, checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
          available_now: bool = True, global_means: DataFrame | None = None):
    """Start the scoring stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(schema_of("score_requests"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    scored = req.score_requests(stream, model, None, cities, context, profile=profile, means=global_means)
    w = (scored.writeStream.format("parquet").outputMode("append").partitionBy("valid")
         .option("path", output).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(req.SCORED_REQUEST_DDL).parquet(output).select(*req.SCORED_REQUEST_COLUMNS)
