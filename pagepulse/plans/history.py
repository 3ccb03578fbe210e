"""A lasting table of all transactions, each exactly once however often it was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans.backfill import SOURCE_KEYS, backfill_flat
from pagepulse.plans.common import fresh_dir, in_even_parts, split_rejects

ROWS_TOGETHER = 200_000
PLACE = [*SOURCE_KEYS, "pos"]
VALUES = "transactionId string, transactionType string, sessionId string, pageId string, pageUrl string, duration bigint, logTime bigint"
RECEIVED_SCHEMA = f"source string, partition int, offset bigint, pos int, {VALUES}"
HISTORY_SCHEMA = f"{RECEIVED_SCHEMA}, copies bigint, event_date date"

DAY_MS = 86_400_000
# 0001-01-01 and 9999-12-31 as days since 1970: the days that a date can be written for.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def event_date(log_time: Column) -> Column:
    """The UTC day of an epoch-millisecond log time; null outside the years 1 to 9999."""
    inside = log_time.between(FIRST_DAY * DAY_MS, (LAST_DAY + 1) * DAY_MS - 1)
    day = F.floor(F.when(inside, log_time) / DAY_MS).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day)


def each_once(received: DataFrame) -> DataFrame:
    """One row per transaction: the first in source order, with the number of ``copies`` it stands for.

    Rows with the same transactionId are copies of each other; a row without
    one is a transaction of its own.
    """
    unnamed = F.when(F.col("transactionId") == "", F.struct(*PLACE))
    row = F.struct(*PLACE, *[name for name in received.columns if name not in PLACE])
    named = received.select("transactionId", unnamed.alias("unnamed"), row.alias("row"))
    named = in_even_parts(named, ["transactionId", "unnamed"], ROWS_TOGETHER)
    found = named.groupBy("transactionId", "unnamed").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    return found.select("row.*", "copies").withColumn("event_date", event_date(F.col("logTime")))


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """The history; rows that only mark a written day stand for no transaction."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/history").where("copies > 0")


def load(rows: DataFrame, base: str) -> DataFrame:
    """Add transactions to the history under ``base`` and return it.

    ``received`` keeps every row that ever came, so a row that comes again
    changes nothing, and an earlier copy that comes late takes its place. Days
    on which a transaction of this load has a copy are written anew from it,
    each with a marking row, so that a day whose last transaction moved is
    replaced too; other days stay untouched. A load that was cut short is
    completed by repeating it. One load may run at a time.
    """
    spark = rows.sparkSession
    received = f"{base}/received"
    rows = rows.select(*spark.createDataFrame([], RECEIVED_SCHEMA).columns)
    rows.limit(0).write.mode("append").parquet(received)  # the folder exists from the first load on
    known = spark.read.schema(RECEIVED_SCHEMA).parquet(received).select(*PLACE)
    in_even_parts(rows, PLACE, ROWS_TOGETHER).join(known, PLACE, "left_anti").dropDuplicates(PLACE).write.mode("append").parquet(received)

    everything = spark.read.schema(RECEIVED_SCHEMA).parquet(received)
    day = event_date(F.col("logTime")).alias("day")
    named = in_even_parts(everything.where("transactionId <> ''").select("transactionId", "logTime"), ["transactionId"], ROWS_TOGETHER)
    touched = named.join(rows.select("transactionId").distinct(), "transactionId", "left_semi")
    days = touched.select(day).union(rows.select(day)).distinct()
    changed = each_once(everything).join(days, F.col("event_date").eqNullSafe(F.col("day")), "left_semi")
    marks = days.select(F.col("day").alias("event_date"), F.lit(0).cast("bigint").alias("copies"))
    changed = changed.unionByName(marks, allowMissingColumns=True).hint("rebalance", F.col("event_date"))
    table = changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
    table.parquet(f"{base}/history")
    return read_history(spark, base)


def transaction_history(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Load the transactions of topic and archive into the history under ``base``; bad messages go to a quarantine.

    By default the history is a new one under the checkpoint folder.
    """
    base = base or fresh_dir(spark, "transaction_history")
    found = backfill_flat(spark, tables_dir, ids=True).drop("_from_archive")
    return load(split_rejects(found, fresh_dir(spark, "transaction_history_load")), base)
