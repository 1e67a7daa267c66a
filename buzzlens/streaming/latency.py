"""A monitor of the flags while harvest files arrive, by slots of arrival time.

Every micro-batch adds to a log what its rows change: per slot and account the engagement,
and how many rows were valid. Sums don't depend on the order in which they are added up, so
a file that arrives late, or in another batch than its neighbours, changes its own slot and
all later ones as if it had come in time. A batch that is processed again after a stop
replaces its own part of the log.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzlens.functions.timestamps import epoch_micros
from buzzlens.operators.activity import row_engagement
from buzzlens.operators.detection import DEFAULT_MULTIPLIER
from buzzlens.operators.flagtimes import daily_thresholds, flagged_runs
from buzzlens.operators.ingest import classify_records
from buzzlens.streaming.sinks import read_batches, write_batch
from buzzlens.streaming.sources import raw_record_stream
from buzzlens.workfiles import stored

SLOT_MINUTES = 5


def slot_changes(raw: DataFrame) -> DataFrame:
    """What raw records add to each ``slot`` and ``username``; invalid ones belong to no account."""
    valid = F.col("reason").isNull()
    slot = F.floor(epoch_micros(F.col("drop_time")) / F.lit(SLOT_MINUTES * 60_000_000)).cast("int")
    return (
        classify_records(raw)
        .groupBy(slot.alias("slot"), F.when(valid, F.col("username")).alias("username"))
        .agg(
            F.count_if(valid).alias("n_rows"),
            F.count_if(~valid).alias("n_invalid"),
            F.coalesce(F.sum(F.when(valid, row_engagement())), F.lit(0)).alias("engagement"),
        )
    )


def start_monitor(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Log the changes of arriving files, and the seconds that each micro-batch took, below ``out_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        write_batch(slot_changes(batch), os.path.join(out_dir, "changes"), batch_id)
        took = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(time.monotonic() - began).alias("seconds"))
        write_batch(took, os.path.join(out_dir, "durations"), batch_id)

    writer = raw_record_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(process)
    return writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(**(trigger or {"availableNow": True})).start()


def batch_durations(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_id`` and ``seconds`` of every processed micro-batch."""
    return read_batches(spark, os.path.join(out_dir, "durations"))


def slot_report(spark: SparkSession, out_dir: str, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """Per slot its rows and accounts, and how many accounts gained, lost and have the flag after it.

    Flags are those of all valid rows up to the end of the slot. The running number of
    flagged accounts is counted in one task, over one row per slot.
    """
    log = read_batches(spark, os.path.join(out_dir, "changes"))
    numbers = ["n_rows", "n_invalid", "engagement"]
    changes = stored(log.groupBy(F.col("slot").alias("day"), "username").agg(*[F.sum(c).alias(c) for c in numbers]))
    thresholds = daily_thresholds(changes, multiplier)
    runs = stored(flagged_runs(changes.select("username", "day", "engagement"), thresholds))
    places = spark.createDataFrame(list(enumerate(thresholds.days.tolist())), "place int, day int")
    gained = runs.groupBy(F.col("first").alias("place")).agg(F.count("*").alias("n_gained"))
    lost = runs.groupBy(F.col("last").alias("place")).agg(F.count("*").alias("n_lost"))
    slots = changes.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_invalid").alias("n_invalid"), F.count("username").alias("n_accounts")
    )
    whole = slots.join(places, "day").join(gained, "place", "left").join(lost, "place", "left").fillna(0, ["n_gained", "n_lost"])
    return whole.select(
        F.expr(f"timestampadd(MINUTE, day * {SLOT_MINUTES}, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("batch_start"),
        "n_rows",
        "n_invalid",
        "n_accounts",
        "n_gained",
        "n_lost",
        F.sum(F.col("n_gained") - F.col("n_lost")).over(Window.orderBy("day")).alias("n_flagged"),
    )
