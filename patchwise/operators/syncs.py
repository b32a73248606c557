"""Vulnerability records from fetched files: check each file, skip unchanged ones, merge the rest.

A run fetches whole feed files, each a batch of its own, or pages of changed
records, which form one batch together. Runs apply in the order in which they
finished. Because a file's own soundness does not depend on earlier files, all
files are judged at once: what was loaded last under a file name is the latest
sound file before, and the final store is, per CVE, the loaded record with the
greatest modification time and then the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions.nested import first_english
from patchwise.functions.text import is_cve_id
from patchwise.operators.loadlog import log_rows
from patchwise.operators.reports import manifest_value

_DOCUMENT = (
    "vulnerabilities array<struct<cve: struct<id: string, published: string, lastModified: string, vulnStatus: string, "
    "descriptions: array<struct<lang: string, value: string>>>>>, damaged string"
)
STORE_COLUMNS = ["cve_id", "published", "last_modified", "vuln_status", "description_en", "file_id"]


def read_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Every file of a known run with its records and what speaks against it (`fault`, NULL if nothing does).

    `place` orders files as they apply; `batch` names what is accepted or refused as a whole.
    """
    is_feed = F.coalesce(F.col("sync_mode") != "changes", F.lit(True))
    content = F.encode("content", "UTF-8")
    sha256 = F.lower(manifest_value("sha256"))
    intact = (manifest_value("size").try_cast("bigint") == F.octet_length("content")) & (sha256 == F.sha2(content, 256))
    document = F.from_json("content", _DOCUMENT, {"columnNameOfCorruptRecord": "damaged"})
    found = files.join(runs.dropDuplicates(["sync_id"]), "sync_id").select(
        "sync_id",
        "sync_mode",
        "window_end",
        "finished_at",
        "file_name",
        "file_id",
        is_feed.alias("is_feed"),
        F.when(is_feed, F.to_json(F.struct("sync_id", "file_name", "file_id"))).otherwise(F.col("sync_id")).alias("batch"),
        F.struct("finished_at", "sync_id", "file_name", "file_id").alias("place"),
        sha256.alias("sha256"),
        F.coalesce(intact, F.lit(False)).alias("intact"),
        (F.col("content").rlike(r"\A\s*\{")).alias("is_object"),
        document.alias("document"),
    )
    records = F.col("document.vulnerabilities")
    readable = F.col("is_object") & F.col("document.damaged").isNull() & records.isNotNull()
    fault = (
        F.when(F.col("is_feed") & ~F.col("intact"), "content differs from its manifest")
        .when(~F.coalesce(readable, F.lit(False)), "no readable record list")
        .when(F.col("is_feed") & (F.size(records) == 0), "feed without records")
    )
    return found.select("*", fault.alias("fault"), records.alias("records")).drop("document", "is_object", "intact")


def newest_records(files: DataFrame) -> DataFrame:
    """One row per batch and CVE: the latest modification time, and of equal ones the later record."""
    rows = files.select("batch", "place", "file_id", F.posexplode("records").alias("position", "record")).select(
        "batch",
        "place",
        "position",
        "file_id",
        F.col("record.cve.id").alias("cve_id"),
        F.col("record.cve.published").try_cast("timestamp_ntz").alias("published"),
        F.col("record.cve.lastModified").try_cast("timestamp_ntz").alias("last_modified"),
        F.col("record.cve.vulnStatus").alias("vuln_status"),
        first_english(F.col("record.cve.descriptions")).alias("description_en"),
    )
    latest = Window.partitionBy("batch", "cve_id").orderBy(F.desc_nulls_last("last_modified"), F.desc("place"), F.desc("position"))
    return rows.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn", "position")


def judge_files(files: DataFrame, newest: DataFrame) -> DataFrame:
    """Each file as loaded, skipped or refused, with the reason, and what its batch holds."""
    complete = is_cve_id(F.col("cve_id")) & F.col("published").isNotNull() & F.col("last_modified").isNotNull() & F.col("vuln_status").isNotNull()
    contents = newest.groupBy("batch").agg(
        F.count("cve_id").alias("cve_count"),
        F.max("last_modified").alias("last_modified"),
        F.count_if(~F.coalesce(complete, F.lit(False))).alias("bad_records"),
    )
    narrow = files.drop("records").join(contents, "batch", "left")
    batch_fault = F.coalesce(
        F.col("fault"),
        F.min("fault").over(Window.partitionBy("batch")),
        F.when(F.col("bad_records") > 0, "record without a valid id, date or status"),
    )
    before = Window.partitionBy("is_feed", "file_name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    judged = narrow.withColumn("fault", batch_fault).withColumn(
        "loaded_before", F.last(F.when(F.col("fault").isNull(), F.col("sha256")), ignorenulls=True).over(before)
    )
    unchanged = F.col("is_feed") & F.coalesce(F.col("sha256") == F.col("loaded_before"), F.lit(False))
    return judged.select(
        "*",
        F.when(unchanged, "skipped").when(F.col("fault").isNotNull(), "refused").otherwise("loaded").alias("status"),
        F.when(unchanged, "unchanged since it was loaded").otherwise(F.col("fault")).alias("reason"),
    ).drop("loaded_before", "fault", "bad_records")


def merged_store(newest: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The store after all runs: a loaded record replaces a stored one that is not newer."""
    loaded = newest.join(verdicts.filter("status = 'loaded'").select("batch"), "batch", "left_semi")
    last = Window.partitionBy("cve_id").orderBy(F.desc("last_modified"), F.desc("place"))
    return loaded.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").select(*STORE_COLUMNS)


def _loaded_batches(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("status = 'loaded'").dropDuplicates(["batch"])


def sync_log(verdicts: DataFrame) -> DataFrame:
    """One row per feed or change run without a refused batch: the mark it leaves and how many CVEs it loaded."""
    loads = _loaded_batches(verdicts).groupBy("sync_id").agg(F.sum("cve_count").alias("cve_count"), F.max("last_modified").alias("newest"))
    runs = verdicts.groupBy("sync_id", "sync_mode", "window_end", "finished_at").agg(F.bool_or(F.col("status") == "refused").alias("refused"))
    # One row per run, about one a day, so a single ordered window is small.
    so_far = F.max("newest").over(Window.orderBy("finished_at", "sync_id"))
    marked = runs.join(loads, "sync_id", "left").withColumn("stored_until", so_far)
    return marked.filter("not refused and sync_mode in ('feeds', 'changes')").select(
        "sync_id",
        F.col("sync_mode").alias("mode"),
        F.when(F.col("sync_mode") == "changes", F.col("window_end")).otherwise(F.col("stored_until")).alias("covered_until"),
        "finished_at",
        F.coalesce("cve_count", F.lit(0)).cast("bigint").alias("cve_count"),
    )


def load_rows(verdicts: DataFrame) -> DataFrame:
    """Load-log rows: one per loaded batch, feed files with their hash."""
    version = F.when(F.col("is_feed"), F.col("file_name")).otherwise(F.col("sync_id"))
    count = F.coalesce("cve_count", F.lit(0))
    return log_rows(_loaded_batches(verdicts), "nvd", version, count, F.col("finished_at"), sha256=F.when(F.col("is_feed"), F.col("sha256")))


def mark_rows(verdicts: DataFrame) -> DataFrame:
    """Load-log rows of the completed runs, with the mark that the next sync starts from."""
    return log_rows(
        sync_log(verdicts), "nvd_sync", F.col("sync_id"), F.col("cve_count"), F.col("finished_at"), F.col("mode"), F.col("covered_until")
    )
