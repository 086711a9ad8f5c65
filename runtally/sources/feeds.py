"""Landed feed documents: decoding, validation and flattening.

A feed document is the JSON body of one HTTP response::

    {"<country>": {"All": {"population": n, "dates": {"yyyy-MM-dd": total, ...}},
                   "<region>": {"dates": {...}}, ...}, ...}

Each body is parsed once, strictly, into a VARIANT, which keeps the type of every
value: text that holds JSON stays text and is never taken for an object.  The
variant is then read as nested maps, so no schema is inferred: inference would
make one field per country and per date.

A repeated key keeps its last value, as in most JSON readers.  Escaped names
(``\\u00e9``) decode to the same text as unescaped ones.

All parsing is per row, so it runs where the document was read; scale comes
from many documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date

DOC_SCHEMA = "map<string, map<string, map<string, variant>>>"
DOC_COLUMNS = ["doc_id", "measure", "fetched_at", "source_url"]
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
VARIANT_LIMIT = 16 * 1024 * 1024
"""Bytes from which a body may be too large for a VARIANT."""


def parse_strictly(body: Column) -> Column:
    """The JSON document that ``body`` is as a whole, as nested maps; null when it is none.

    The parser stops after the first complete value, so the body is read as the first
    item of a list that its own hash closes: text after the document breaks the list
    or hides the hash.  A body beyond the size limit of a VARIANT fails the job
    where it looks like JSON, instead of being taken for a bad one.
    """
    mark = F.xxhash64(body)
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(items, "$[1]", "bigint") == mark
    too_large = (F.octet_length(body) >= VARIANT_LIMIT) & items.isNull() & F.json_object_keys(body).isNotNull()
    return (F.when(too_large, F.raise_error(F.lit("a feed document is too large to parse")).cast(DOC_SCHEMA))
            .when(whole, F.try_variant_get(items, "$[0]", DOC_SCHEMA)))


def bloc_of(url: Column | str) -> Column:
    """The ``bloc`` query parameter of a feed URL, null when absent."""
    url = F.col(url) if isinstance(url, str) else url
    value = F.regexp_extract(url, r"[?&]bloc=([^&#]*)", 1)
    return F.when(value != "", value)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def spread(feed_docs: DataFrame) -> DataFrame:
    """Documents hashed over all cores by doc_id before parsing.

    A landed file often holds many large bodies in one row group, which a
    scan reads in a single task; parsing is the expensive part, so it should
    not inherit that task count.  A fixed partition count keeps adaptive
    execution from merging the partitions back.
    """
    n = max(2, feed_docs.sparkSession.sparkContext.defaultParallelism)
    return feed_docs.repartition(n, "doc_id")


def read_document_folder(spark, path: str, measure: str) -> DataFrame:
    """Feed documents stored one per file in a folder, in the landed-response layout.

    Each file is read whole (one row per file, however many lines it has);
    the file's path is its source and its modification time its fetch time,
    and a hash of the path is its id.
    """
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"))
    return files.select(F.xxhash64("file_path").alias("doc_id"), F.lit(measure).alias("measure"),
                        F.col("modified").alias("fetched_at"), F.col("file_path").alias("source_url"),
                        F.lit(200).alias("http_status"), F.col("value").alias("body"))


def decode(feed_docs: DataFrame) -> DataFrame:
    """Every landed response with ``accepted`` and, when accepted, its parsed body.

    A response is accepted when its status is 200 and its body is a JSON object
    whose every value is an object whose every value is an object.  ``doc``
    holds country -> area -> the area's members.
    """
    conf = feed_docs.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")  # read while the expression is built
    try:
        parsed = spread(feed_docs).withColumn("doc", F.when(F.col("http_status") == 200, parse_strictly(F.col("body"))))
    finally:
        conf.set(REPEATED_KEYS, before)
    well_formed = F.forall(F.map_values("doc"), lambda areas: areas.isNotNull() & F.forall(
        F.map_values(areas), lambda area: area.isNotNull()))
    return (parsed.withColumn("accepted", F.coalesce(well_formed, F.lit(False)))
            .withColumn("doc", F.when(F.col("accepted"), F.col("doc"))))


def countries(decoded: DataFrame) -> DataFrame:
    """One row per accepted document and country, with the country's areas."""
    return (decoded.where(F.col("accepted"))
            .select(*DOC_COLUMNS, F.explode("doc").alias("country", "areas")))


def areas_of(by_country: DataFrame) -> DataFrame:
    """One row per document, country and area, with the area's members."""
    return by_country.select(*DOC_COLUMNS, "country", F.explode("areas").alias("region", "area"))


def areas(decoded: DataFrame) -> DataFrame:
    """One row per accepted document, country and area, with the area's members."""
    return areas_of(countries(decoded))


def dates_of(area: Column) -> Column:
    """The area's ``dates`` object as a map of its values' text; null when missing or not an object."""
    return F.try_variant_get(area["dates"], "$", "map<string, string>")


def whole_number(text: Column) -> Column:
    """A JSON number as a whole number: ``12`` or ``12.0``; null for null or fractions."""
    exact = text.try_cast("bigint")
    dec = text.try_cast("decimal(38,6)")
    integral = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    return F.coalesce(exact, integral)


def document_counts(decoded: DataFrame) -> DataFrame:
    """Per response: accepted, distinct countries and date entries of all areas, counted inside the row."""
    sizes = F.transform(F.flatten(F.transform(F.map_values("doc"), F.map_values)),
                        lambda area: F.coalesce(F.size(F.map_keys(dates_of(area))), F.lit(0)))
    entries = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, n: total + F.greatest(n, F.lit(0)))
    return decoded.select("doc_id", "measure", "accepted",
                          F.when(F.col("accepted"), F.size(F.map_keys("doc"))).alias("n_countries"),
                          F.when(F.col("accepted"), entries).alias("n_entries"))


def entries(decoded: DataFrame) -> DataFrame:
    """One row per accepted document, country, area and valid date entry.

    Columns: doc_id, measure, fetched_at, source_url, country, region,
    obs_date, total.  Entries with malformed date keys are left out; sibling
    fields such as population are ignored; countries are not filtered.
    """
    return entries_of(countries(decoded))


def entries_of(by_country: DataFrame) -> DataFrame:
    """Valid date entries of per-country rows (see ``countries``)."""
    a = areas_of(by_country)
    e = a.select(*DOC_COLUMNS, "country", "region",
                 F.explode(dates_of(F.col("area"))).alias("obs_date", "raw"))
    return (e.where(is_valid_date("obs_date"))
            .select(*DOC_COLUMNS, "country", "region", "obs_date",
                    whole_number(F.col("raw")).alias("total")))


def populations(decoded: DataFrame) -> DataFrame:
    """Each country's population from its newest accepted document that has a positive one."""
    a = areas(decoded).where(F.col("region") == "All")
    pop = whole_number(F.try_variant_get(F.col("area")["population"], "$", "string"))
    newest = F.max_by("population", F.struct("fetched_at", "doc_id"))
    return (a.select("country", "fetched_at", "doc_id", pop.alias("population"))
            .where(F.col("population") > 0)
            .groupBy("country").agg(newest.alias("population")))


def country_keys(decoded: DataFrame) -> DataFrame:
    """(doc columns, country) for every top-level key of every accepted document."""
    return (decoded.where(F.col("accepted"))
            .select(*DOC_COLUMNS, F.explode(F.map_keys("doc")).alias("country")))
