"""Readers for landed feed files, each with a declared schema.

* Catalog documents: one JSON document per catalog version.
* Record feeds and API pages: one JSON document per feed, records under
  ``vulnerabilities[].cve``; ``metrics`` is declared as text, so Spark keeps
  the raw JSON of that open-keyed object. A document is split where its records
  start, so many tasks read a large one and none holds it as a whole.
* Score files: gzip CSV in three historical layouts, laid out as
  ``<root>/day=<requested day>/load=<load stamp>/<file>.csv.gz``, read line by line.
* Advisories: JSON documents, one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.functions.nested import first_english, vulnerable_cpes
from patchwise.session import write_table

KEV_DOCUMENT = (
    "title string, catalogVersion string, dateReleased string, count bigint, "
    "vulnerabilities array<struct<cveID: string, vendorProject: string, product: string, "
    "vulnerabilityName: string, dateAdded: string, shortDescription: string, requiredAction: string, "
    "dueDate: string, knownRansomwareCampaignUse: string, notes: string, cwes: array<string>>>"
)

NVD_RECORD = (
    "cve struct<id: string, sourceIdentifier: string, published: string, "
    "lastModified: string, vulnStatus: string, "
    "cveTags: array<struct<sourceIdentifier: string, tags: array<string>>>, "
    "descriptions: array<struct<lang: string, value: string>>, "
    "metrics: string, "
    "weaknesses: array<struct<source: string, type: string, description: array<struct<lang: string, value: string>>>>, "
    "configurations: array<struct<nodes: array<struct<cpeMatch: array<struct<vulnerable: boolean, criteria: string>>>>>>, "
    "references: array<struct<url: string, source: string, tags: array<string>>>>"
)
NVD_DOCUMENT = f"resultsPerPage bigint, startIndex bigint, totalResults bigint, vulnerabilities array<struct<{NVD_RECORD}>>"
#: How a record starts in a compact document. No text value can hold this, since its quotes would be escaped.
RECORD_START = '{"cve":'

OSV_DOCUMENT = (
    "id string, modified string, aliases array<string>, summary string, "
    "severity array<struct<type: string, score: string>>, "
    "affected array<struct<package: struct<name: string, ecosystem: string>, versions: array<string>, "
    "ranges: array<struct<type: string, events: array<struct<introduced: string, fixed: string, "
    "last_affected: string>>>>>>"
)

EPSS_COLUMN_LINES = ("cve,epss", "cve,epss,percentile")


def _or_fail(whole: Column, column: str) -> Column:
    """The column where the document is whole; a damaged document fails the read with its path."""
    damaged = F.raise_error(F.concat(F.lit("damaged document: "), F.col("_metadata.file_path")))
    return F.when(whole, F.col(column)).otherwise(damaged)


def read_kev_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per catalog entry in document order, stamped with the catalog version.

    A document that cannot be read, has no entry list or counts other than its
    entries fails the read.
    """
    docs = spark.read.schema(KEV_DOCUMENT).option("multiLine", True).option("mode", "FAILFAST").json(path)
    found = F.size("vulnerabilities")
    whole = F.col("vulnerabilities").isNotNull() & (F.coalesce("count", found) == found)
    entries = docs.select("catalogVersion", F.posexplode(_or_fail(whole, "vulnerabilities")).alias("pos", "v"))
    return entries.select(
        F.col("catalogVersion").alias("catalog_version"),
        F.col("pos").alias("entry_no"),
        F.col("v.cveID").alias("cve_id"),
        F.col("v.vendorProject").alias("vendor_project"),
        F.col("v.product").alias("product"),
        F.col("v.vulnerabilityName").alias("vulnerability_name"),
        F.col("v.dateAdded").alias("date_added"),
        F.col("v.shortDescription").alias("short_description"),
        F.col("v.requiredAction").alias("required_action"),
        F.when(F.col("v.dueDate") != "", F.col("v.dueDate")).alias("due_date"),
        F.col("v.knownRansomwareCampaignUse").alias("known_ransomware_use"),
        F.col("v.notes").alias("notes"),
        F.coalesce(F.col("v.cwes"), F.array().cast("array<string>")).alias("cwes"),
    )


def _nvd_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(path, feed, v, expected): one row per record, and one without record for the head of each document."""
    file = F.col("_metadata.file_path")
    folder = F.regexp_extract(file, r"/feed=([^/]+)/[^/]*\z", 1)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"\A(.*?)(\.json)?(\.gz)?\z", 1)
    pieces = spark.read.option("lineSep", RECORD_START).text(path)
    pieces = pieces.select(file.alias("path"), F.when(folder != "", F.url_decode(folder)).otherwise(stem).alias("feed"), "value")
    strict = {"mode": "FAILFAST"}
    # A piece that names the record list is a head that ends where the first record starts, or else a whole document.
    heads = F.contains("value", F.lit('"vulnerabilities"'))
    records = pieces.filter(~heads).select(
        "path", "feed", F.from_json(F.concat(F.lit(RECORD_START), "value"), NVD_RECORD, strict)["cve"].alias("v"), F.lit(None).cast("bigint").alias("expected")
    )
    text = F.when(F.col("value").rlike(r"\[\s*\z"), F.concat("value", F.lit("]}"))).otherwise(F.col("value"))
    documents = pieces.filter(heads).select("path", "feed", F.from_json(text, NVD_DOCUMENT, strict).alias("d"))
    expected = F.least("d.resultsPerPage", F.col("d.totalResults") - F.col("d.startIndex"))
    entries = F.concat(F.array(F.lit(None)), F.col("d.vulnerabilities.cve"))
    spread = documents.select("path", "feed", expected.alias("expected"), F.posexplode(entries).alias("pos", "v"))
    return records.unionByName(spread.select("path", "feed", "v", F.when(F.col("pos") == 0, F.coalesce("expected", F.lit(0))).alias("expected")))


def read_nvd_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, repeats kept; the parsed rows are landed as columnar files first.

    The feed is the file name without extension, or the ``feed=`` folder for
    files written by Spark's partitioned writer. A document that cannot be read, has
    no record list or fewer records than its head promises fails the read.
    """
    landed = write_table(_nvd_pieces(spark, path), "landed-records")
    found = landed.groupBy("path").agg(F.count_if(F.col("expected").isNull()).alias("records"), F.sum("expected").alias("expected"))
    damaged = found.filter("expected is null or records < expected").first()
    if damaged:
        raise ValueError(f"damaged document: {damaged.path} holds {damaged.records} records of {damaged.expected}")
    recs = landed.filter("expected is null").select("feed", "v.*")
    configurations = F.transform(
        F.col("configurations"),
        lambda c: F.struct(
            F.transform(c["nodes"], lambda n: F.struct(n["cpeMatch"].alias("cpe_match"))).alias("nodes")
        ),
    )
    return recs.select(
        "feed",
        F.col("id").alias("cve_id"),
        F.col("sourceIdentifier").alias("source_identifier"),
        F.col("published").try_cast("timestamp_ntz").alias("published"),
        F.col("lastModified").try_cast("timestamp_ntz").alias("last_modified"),
        F.col("vulnStatus").alias("vuln_status"),
        F.col("cveTags").alias("cve_tags"),
        F.col("descriptions").alias("descriptions"),
        "metrics",
        "weaknesses",
        configurations.alias("configurations"),
        F.col("references").alias("refs"),
    )


def nvd_scan_rows(records: DataFrame) -> DataFrame:
    """Scan output columns: first English description, vulnerable CPEs, raw metrics."""
    return records.select(
        "feed",
        "cve_id",
        "published",
        "last_modified",
        "vuln_status",
        first_english(F.col("descriptions")).alias("description_en"),
        "metrics",
        vulnerable_cpes(F.col("configurations")).alias("cpes"),
    )


def _score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every score file, with its number in the read and whether it can stand above the data."""
    lines = spark.read.text(f"{root.rstrip('/')}/day=*/load=*/*")
    head = F.col("value").startswith("#") | F.col("value").isin(*EPSS_COLUMN_LINES)
    start = F.col("_metadata.file_block_start") == 0
    return lines.select(F.col("_metadata.file_path").alias("path"), "value", head.alias("head"), start.alias("start"), F.monotonically_increasing_id().alias("line"))


def epss_file_meta(spark: SparkSession, root: str) -> DataFrame:
    """Per file: model version and score day from the optional header, and the layout.

    The header line is ``#k:v,k:v`` with pairs split at the first colon. The day
    is the header's, else the requested day; a conflict, a missing day or an
    unknown column line fails the read, as does a file without lines.
    """
    # The file list tells of empty files too; no content is read for it.
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/day=*/load=*/*").select(F.col("_metadata.file_path").alias("path"))
    heads = _score_lines(spark, root).groupBy("path").agg(
        F.min(F.when(F.col("start"), F.col("line"))).alias("top"),
        F.array_sort(F.collect_list(F.when(F.col("head"), F.struct("line", "value")))).alias("heads"),
    )
    first = F.try_element_at("heads", F.lit(1))["value"]
    has_header = F.coalesce(first.startswith("#"), F.lit(False))
    pairs = F.transform(
        F.split(F.substr(first, F.lit(2)), ","),
        lambda kv: F.struct(
            F.substring_index(kv, ":", 1).alias("k"),
            F.when(F.instr(kv, ":") > 0, F.substr(kv, F.instr(kv, ":") + 1)).alias("v"),
        ),
    )
    # The header, if any, and the column line stand at the top, and nothing like them below.
    depth = F.when(has_header, 2).otherwise(1)
    last = F.try_element_at("heads", depth)
    placed = (F.size("heads") == depth) & (last["line"] == F.col("top") + depth - 1)
    staged = files.join(heads, "path", "left").select(
        "path",
        F.regexp_extract("path", r"/load=([^/]+)/", 1).alias("load"),
        F.try_to_date(F.regexp_extract("path", r"/day=([0-9-]+)/", 1)).alias("requested_day"),
        F.when(has_header, pairs).alias("_pairs"),
        has_header.alias("_has_header"),
        F.when(placed, last["value"]).alias("columns"),
    )

    def meta_value(key: str):
        return F.try_element_at(F.filter("_pairs", lambda p: p["k"] == key), F.lit(1))["v"]

    header_day = F.try_to_date(F.substring(meta_value("score_date"), 1, 10))
    columns = F.col("columns")
    day = F.coalesce(header_day, F.col("requested_day"))
    checked = (
        F.when(columns.isNull() | ~columns.isin(*EPSS_COLUMN_LINES), F.raise_error(F.concat(F.lit("unknown columns in "), F.col("path"))))
        .when(day.isNull(), F.raise_error(F.concat(F.lit("no score day for "), F.col("path"))))
        .when(
            header_day.isNotNull() & F.col("requested_day").isNotNull() & (header_day != F.col("requested_day")),
            F.raise_error(F.concat(F.lit("score day differs from the requested day in "), F.col("path"))),
        )
        .otherwise(day)
    )
    layout = F.when(F.col("_has_header"), F.concat(F.lit("header+"), columns)).otherwise(columns)
    return staged.select(
        "path",
        "load",
        checked.cast("date").alias("score_date"),
        F.when(F.col("_has_header"), meta_value("model_version")).alias("model_version"),
        layout.alias("layout"),
        "columns",
    )


def read_epss_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line of every score file, with the file's metadata joined on.

    An absent percentile column or an empty field gives NULL; a non-empty
    score that is not a number fails the read.
    """
    lines = _score_lines(spark, root).filter("not head and value <> ''").select("path", F.col("value").alias("_line"))
    # One row per file, of which a day brings one or two.
    lines = lines.join(F.broadcast(epss_file_meta(spark, root)), "path")
    parts = F.split(F.col("_line"), ",", -1)
    staged = lines.select(
        "path", "load", "score_date", "model_version", "columns", "_line",
        F.try_element_at(parts, F.lit(1)).alias("cve_id"),
        F.try_element_at(parts, F.lit(2)).alias("_epss"),
        F.try_element_at(parts, F.lit(3)).alias("_pct"),
    )

    def number(text, name):
        parsed = text.try_cast("double")
        return (
            F.when((text.isNull()) | (text == ""), F.lit(None).cast("double"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"{name} is not a number in "), F.col("path"))))
            .otherwise(parsed)
        )

    has_pct = F.col("columns") == "cve,epss,percentile"
    return staged.select(
        "load",
        "score_date",
        "cve_id",
        number(F.col("_epss"), "score").cast("double").alias("epss"),
        F.when(has_pct, number(F.col("_pct"), "percentile")).cast("double").alias("percentile"),
        "model_version",
    )


def read_osv_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per advisory document (JSON lines)."""
    return spark.read.schema(OSV_DOCUMENT).json(path).withColumnRenamed("id", "osv_id")
