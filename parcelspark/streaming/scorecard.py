"""A carrier scorecard kept current while shipments arrive.

Shipments stream in from Parquet files. A stateful aggregate keeps, per
carrier, the row count, on-time count and the exact decimal cost sum and
count; nothing is dropped for lateness, since the scorecard has no time
window. After each micro-batch the whole per-carrier state (one row per
carrier) replaces a snapshot table, so a replayed batch rewrites the same
snapshot and a restart from the checkpoint never counts a row twice. The
rounded scorecard is computed from the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.columns import MONEY, count_on_time, pct_r2, r2_dec, rows
from parcelspark.operators.metrics import finish_scorecard
from parcelspark.sources.schemas import schema_of


def carrier_partials(shipments: DataFrame) -> DataFrame:
    """Per carrier: rows, on-time rows, exact cost sum and cost count (mergeable partials)."""
    return (shipments.where(F.col("carrier").isNotNull()).groupBy("carrier")
            .agg(rows().alias("rows"), count_on_time().alias("on_time"),
                 F.sum(F.col("delivery_cost").cast(MONEY)).alias("cost_sum"),
                 F.count("delivery_cost").alias("cost_n")))


def scorecard_from_partials(partials: DataFrame) -> DataFrame:
    g = partials.select("carrier", pct_r2(F.col("on_time"), F.col("rows")).alias("on_time_pct"),
                        r2_dec(F.try_divide(F.col("cost_sum"), F.col("cost_n"))).alias("avg_cost"),
                        F.col("rows").alias("order_count"))
    return finish_scorecard(g).select("carrier", "on_time_pct", "avg_cost", "order_count", "efficiency_score", "rank")


def start(spark: SparkSession, source_dir: str, snapshot_path: str, checkpoint: str, glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming aggregate; returns the StreamingQuery."""
    reader = spark.readStream.schema(schema_of("shipments"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    partials = carrier_partials(stream)

    def replace_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path)

    w = (partials.writeStream.outputMode("complete").foreachBatch(replace_snapshot)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_scorecard(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return scorecard_from_partials(spark.read.parquet(snapshot_path))
