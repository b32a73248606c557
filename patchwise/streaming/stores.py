"""Continuous loading of landed score files and record batches.

Both streams read landed Parquet files with Structured Streaming. A score load
(score day and load time) or a record batch (feed) is judged as a unit, but its
rows may arrive in any number of files and micro-batches. So every micro-batch
first stages its rows, and what it touches is then judged again from all rows
staged so far, with the same rules as the batch jobs.

Progress lives in the stream's checkpoint folder. A micro-batch writes its staged
rows under its own number, so that a re-run after a failure replaces them, and commits
the changed parts of the store together with its load-log rows. Nothing is lost or
applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patchwise.operators import epss, nvd, upkeep
from patchwise.partstore import Change, PartStore
from patchwise.session import write_table
from patchwise.sources.tables import SCHEMAS


def _read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at `path`, or an empty one if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


LOG_COLUMNS = "source string, version string, row_count bigint, loaded_at timestamp_ntz, covered_until timestamp_ntz"
LOAD_LOG_SCHEMA = f"{LOG_COLUMNS}, unit string, accepted boolean, batch int"


def _scores(spark: SparkSession, root: str) -> PartStore:
    return PartStore(spark, f"{root}/scores")


def _records(spark: SparkSession, root: str) -> PartStore:
    return PartStore(spark, f"{root}/records")


def _staged(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All rows staged so far, with the number of the micro-batch that brought them."""
    return _read_if_written(spark, path, f"{SCHEMAS[table]}, batch int")


def _stage(batch: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Keep the micro-batch's rows under its number, by `key` so that a later look at a few keys reads little."""
    batch.write.mode("overwrite").partitionBy(key).parquet(f"{path}/batch={batch_id}")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load that is accepted as last judged; later rows of a load can turn it into a refused one."""
    scores, records = (store.read(upkeep.LOADS, LOAD_LOG_SCHEMA) for store in (_scores(spark, root), _records(spark, root)))
    log = scores.unionByName(records)
    last = log.groupBy("source", "unit").agg(F.max("batch").alias("batch"))
    return log.join(last, ["source", "unit", "batch"], "left_semi").filter("accepted").drop("batch", "unit", "accepted")


def _run(spark: SparkSession, table: str, source: str, pattern: str | None, files: int, checkpoint: str, apply) -> None:
    """Apply all landed files not seen before, `files` at a time."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    writer = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def epss_stream(
    spark: SparkSession,
    source: str,
    root: str,
    min_rows: int = 1,
    files_per_trigger: int = 1,
    file_filter: str | None = None,
) -> DataFrame:
    """Apply every landed score load under `source`; return the stored scores.

    Each score day keeps its latest accepted load, whatever the order or grouping
    of arrivals. A micro-batch judges only the days it touches and replaces only those.
    """
    landed, store = f"{root}/epss_landed", _scores(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, landed, batch_id, "score_date")
        staged = _staged(spark, landed, "epss_scores")
        days = [row.score_date for row in staged.filter(F.col("batch") == batch_id).select("score_date").distinct().collect()]
        touched = staged.filter(F.col("score_date").isin(days))
        judged = write_table(epss.validate(touched, min_rows), "judged-loads")
        loads = judged.select(
            F.lit("epss").alias("source"),
            F.col("score_date").cast("string").alias("version"),
            "row_count",
            "loaded_at",
            F.lit(None).cast("timestamp_ntz").alias("covered_until"),
            F.concat_ws(" ", "score_date", "loaded_at").alias("unit"),
            (~F.col("refused")).alias("accepted"),
            F.lit(batch_id).alias("batch"),
        )
        # A day whose only load turned out to be bad is gone.
        scores = Change(epss.chosen_rows(touched, judged), F.col("score_date"), gone=map(str, days))
        store.commit({upkeep.SCORES: scores, upkeep.LOADS: Change(loads, F.col("batch"))})

    _run(spark, "epss_scores", source, file_filter, files_per_trigger, f"{root}/_checkpoints/epss", apply)
    return store.read(upkeep.SCORES, upkeep.SCORE_SCHEMA)


def nvd_stream(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int = 1,
    file_filter: str | None = None,
) -> DataFrame:
    """Apply every landed record under `source`; return the merged store.

    Later files can complete a feed or turn it into a refused one, so the feeds that a
    micro-batch touches are judged from all their staged rows. Then only the buckets of
    the record store that hold their CVEs are merged. Delivering a feed again changes
    nothing: repeats within a feed count once.
    """
    landed, store = f"{root}/nvd_landed", _records(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, landed, batch_id, "feed")
        staged = _staged(spark, landed, "nvd_records")
        touched = staged.filter(F.col("batch") == batch_id).select("feed").distinct()
        # Feeds are few, but a single one can hold a large share of the rows: they are not dealt by feed.
        accepted = nvd.accepted_rows(nvd.prepare_records(staged.join(F.broadcast(touched), "feed", "left_semi").drop("batch")))
        accepted = write_table(accepted, "accepted-records")
        facts = accepted.groupBy("feed").agg(
            F.count(F.lit(1)).alias("row_count"), F.max("last_modified").alias("covered_until"), F.max("batch_landed_at").alias("loaded_at")
        )
        judged = touched.join(facts, "feed", "left").withColumn("accepted", F.col("row_count").isNotNull())
        judged = write_table(judged, "judged-feeds")
        loads = judged.select(
            F.lit("nvd").alias("source"),
            F.col("feed").alias("version"),
            "row_count",
            "loaded_at",
            "covered_until",
            F.col("feed").alias("unit"),
            "accepted",
            F.lit(batch_id).alias("batch"),
        )
        store.commit(upkeep.merge_feeds(store, batch_id, judged, accepted) | {upkeep.LOADS: Change(loads, F.col("batch"))})

    _run(spark, "nvd_records", source, file_filter, files_per_trigger, f"{root}/_checkpoints/nvd", apply)
    return upkeep.stored_records(store)
