"""Bronze landing of CSV files that may add columns at their end.

Fields bind by position. Each file's header tells which names follow the entity's own columns;
these become text columns of the bronze table from then on. Files that are already stored stay as
they are: a list of all added columns is kept beside them, and reading fills the gaps with nulls.

Layout under one folder for an entity: ``bronze/source=<s>/batch_id=<n>`` holds the rows, and
``columns/source=<s>/batch_id=<n>`` the columns that the files of this micro-batch add, with counts.
A batch that runs again after a stop writes the same folders again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources import published
from encore.sources.feeds import Entity
from encore.sources.landing import CSV_OPTIONS, strip_line_end

COLUMN_LOG = "column_name string, first_arrived_at timestamp, files long, rows long, filled long"


def lines_stream(spark: SparkSession, folder: str, arrived_at: Column | None = None) -> DataFrame:
    """The lines of CSV files as a stream. Unless ``arrived_at`` says otherwise, a file arrived when
    it was last written."""
    lines = spark.readStream.option("recursiveFileLookup", True).text(folder)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        (F.col("_metadata.file_modification_time") if arrived_at is None else arrived_at).alias("arrived_at"))


def _added(header: Column, width: int, own: list[str]) -> Column:
    """(name, place) of the columns that a header of up to ``width`` fields adds to the entity's own.

    Names are in lower case. Empty names, the entity's own and repeated ones add nothing.
    """
    fields = F.from_csv(strip_line_end(header), ", ".join(f"h{i} STRING" for i in range(width)), CSV_OPTIONS)
    names = F.array(*(F.lower(F.coalesce(fields[f"h{i}"], F.lit(""))) for i in range(len(own), width)))
    places = F.transform(names, lambda name, i: F.struct(name.alias("name"), (i + len(own)).alias("place")))
    return F.filter(places, lambda p: (p["name"] != "") & ~p["name"].isin(*own) &
                    (F.array_position(names, p["name"]) + len(own) - 1 == p["place"]))


def _store(spec: Entity, root: str, source: str, batch: DataFrame, batch_id: int) -> None:
    own = spec.source_columns
    lines = batch.where(F.trim(strip_line_end("line")) != "").withColumn("at", F.monotonically_increasing_id()).persist()
    headers = lines.where("block = 0").groupBy("file").agg(F.min("at").alias("header_at"), F.min_by("line", "at").alias("header"), F.min("arrived_at").alias("arrived_at"))
    width = max(len(own) + 1, (headers.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0] or 0) + 1)
    headers = headers.select("file", "header_at", "arrived_at", _added(F.col("header"), width, own).alias("added")).persist()
    files = headers.select("arrived_at", F.explode("added").alias("column"))
    places: dict[str, list[int]] = {}
    for row in files.select("column.*").distinct().orderBy("name", "place").collect():  # a few names, however many files
        places.setdefault(row.name, []).append(row.place)
    last = max((p for own_places in places.values() for p in own_places), default=len(own) - 1)
    schema = ", ".join([spec.source_ddl, *(f"x{i} STRING" for i in range(len(own), last + 1))])

    def has(name: str, place: int | None = None) -> Column:
        return F.exists("added", lambda a: (a["name"] == name) & (F.lit(place is None) | (a["place"] == place)))

    def value(name: str) -> Column:
        return F.coalesce(*(F.when(has(name, p), F.col(f"fields.x{p}")) for p in places[name])).alias(name)

    rows = lines.join(headers.select("file", "header_at", "added"), "file").where("at != header_at") \
        .withColumn("fields", F.from_csv(strip_line_end("line"), schema, CSV_OPTIONS))
    place = f"source={source}/batch_id={batch_id}"
    rows.select(*(F.col(f"fields.{c}") for c in own), *(value(name) for name in places)).write.mode("overwrite").parquet(f"{root}/bronze/{place}")
    counts = [F.struct(F.lit(name).alias("column_name"), F.count_if(has(name)).alias("rows"),
                       F.count(value(name)).alias("filled")) for name in places]
    found = files.groupBy(F.col("column.name").alias("column_name")).agg(F.min("arrived_at").alias("first_arrived_at"), F.count("*").alias("files"))
    if places:
        found = found.join(rows.agg(F.array(*counts).alias("all")).select(F.inline("all")), "column_name")
    else:
        found = found.withColumns({"rows": F.lit(0), "filled": F.lit(0)})
    found.selectExpr(*(f"cast({f.split()[0]} AS {f.split()[1]})" for f in COLUMN_LOG.split(", "))).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/columns/{place}")
    headers.unpersist()
    lines.unpersist()


def land(spec: Entity, sources: dict[str, DataFrame], root: str) -> None:
    """Append what each source (a :func:`lines_stream`) has brought since the last call to the bronze
    table under ``root``. Progress is kept there too, so a stop loses and repeats no line."""
    running = [stream.writeStream.foreachBatch(partial(_store, spec, root, name)).trigger(availableNow=True)
               .option("checkpointLocation", f"{root}/_progress/{name}").start() for name, stream in sources.items()]
    for query in running:
        query.awaitTermination()


def added_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row for each added column: when it first came, in how many files, and how many of their
    rows have a value there."""
    log = spark.read.schema(COLUMN_LOG).option("recursiveFileLookup", True).parquet(f"{root}/columns") \
        if published.exists(spark, f"{root}/columns") else spark.createDataFrame([], COLUMN_LOG)
    return log.groupBy("column_name").agg(F.min("first_arrived_at").alias("first_arrived_at"),
                                          *(F.sum(c).alias(c) for c in ("files", "rows", "filled")))


def read(spark: SparkSession, spec: Entity, root: str) -> DataFrame:
    """The bronze table: the entity's own columns, then all added ones by name."""
    names = sorted(r.column_name for r in added_columns(spark, root).select("column_name").collect())
    schema = T.StructType(spec.source_schema.fields + [T.StructField(name, T.StringType()) for name in names])
    if not published.exists(spark, f"{root}/bronze"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{root}/bronze")
