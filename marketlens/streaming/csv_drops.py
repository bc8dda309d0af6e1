"""Daily drops of the order tables as CSV files, read as a stream.

The inbox has a file for each table and day, `<inbox>/<table>/batch_date=<day>/<name>.csv`,
with a header. Columns are matched by name: extra ones are ignored, and a file that
lacks a declared column, or has a value that doesn't fit its declared type, is
rejected whole and stays in the inbox. The others load like any drop, and are copied
to the archive once they have. The stream's checkpoint, the audit of finished drops and
the stored rows make a restart at any point lose and repeat nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans import ingest
from marketlens.sources.tables import ORDER_TABLES, POS_FILE, POS_ROW, Tables
from marketlens.sources.warehouse import append_batch, new_location, read_appended

FILE = "path string, modificationTime timestamp, length long, content binary"
FILE_AUDIT = "table_name string, batch_date date, rows_read bigint, missing_columns string, bad_values bigint"
HEADER_BYTES = 1 << 16


def read_csv(spark: SparkSession, files: dict[str, str], declared: T.StructType) -> DataFrame:
    """Rows of CSV files, given as path and header line, in the declared columns and types.

    Added are `batch_date`, the position of each row, `_missing`, the declared columns that
    the file lacks, and `_bad`, the number of the row's cells that don't fit their type.
    Empty cells are null.
    """
    by_header: dict[str, list[str]] = {}
    for path, header in files.items():
        by_header.setdefault(header, []).append(path)
    frames = []
    for header, paths in by_header.items():
        names = [name.strip('"') for name in header.rstrip("\r").split(",")]
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = spark.read.csv(paths, schema=schema, header=True, multiLine=True, escape='"')
        position = F.monotonically_increasing_id().alias(POS_ROW)
        rows = rows.select("*", F.col("_metadata.file_path").alias(POS_FILE), position)
        missing = [f.name for f in declared if f.name not in names]
        cells = {
            f.name: F.nullif(F.col(f.name), F.lit("")) if f.name in names else F.lit(None).cast("string")
            for f in declared
        }
        typed = {f.name: cells[f.name].try_cast(f.dataType) for f in declared}
        bad = reduce(lambda a, b: a + b, [(cells[c].isNotNull() & typed[c].isNull()).cast("int") for c in cells])
        frames.append(
            rows.select(
                *[column.alias(name) for name, column in typed.items()],
                F.regexp_extract(POS_FILE, r"batch_date=([0-9-]{10})", 1).cast("date").alias("batch_date"),
                POS_FILE,
                POS_ROW,
                F.lit(", ".join(missing) or None).cast("string").alias("_missing"),
                bad.alias("_bad"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def run_csv_drop_stream(
    spark: SparkSession, source, inbox: str, warehouse: str, archive: str, checkpoint: str
) -> DataFrame:
    """Load every new file of the inbox; stops when all are processed. One row per file so far.

    `source` has the customers, products and sellers that orders and items refer to, and
    the declared column types.
    """
    t = Tables.of(spark, source)
    parents = {name: t.raw(name) for name in ("customers", "products", "sellers")}
    base = warehouse.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        header = F.substring_index(F.substring("content", 1, HEADER_BYTES).cast("string"), "\n", 1)
        table = F.regexp_extract("path", r"/([a-z_]+)/batch_date=", 1)
        files = batch.select("path", header.alias("header"), table.alias("table")).collect()
        drops, checks = {}, []
        for name in ORDER_TABLES:
            own = {row.path: row.header for row in files if row.table == name}
            if not own:
                continue
            declared = T.StructType([f for f in t.raw(name).schema if f.name != "batch_date"])
            path = new_location(spark, f"csv-{name}")
            read_csv(spark, own, declared).write.parquet(path)
            rows = spark.read.parquet(path)
            check = rows.groupBy("batch_date").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.max("_missing").alias("missing_columns"),
                F.sum("_bad").alias("bad_values"),
            )
            checks.append(check.select(F.lit(name).alias("table_name"), "*"))
            fit = check.where("missing_columns is null and bad_values = 0").select("batch_date")
            drops[name] = rows.join(F.broadcast(fit), "batch_date", "left_semi").drop("_missing", "_bad")
        if checks:
            append_batch(reduce(DataFrame.unionByName, checks), f"{base}/_files")
            ingest.load_drops(spark, drops, warehouse, parents)
            loaded = {(r.table_name, str(r.batch_date)) for r in _loaded(spark, base).where("status = 'loaded'").collect()}
            _copy(spark, [r.path for r in files if (r.table, r.path.split("batch_date=")[1][:10]) in loaded], inbox, archive)

    stream = spark.readStream.format("binaryFile").schema(FILE).option("pathGlobFilter", "*.csv")
    query = (
        stream.option("recursiveFileLookup", "true")
        .load(inbox)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    files = read_appended(spark, f"{base}/_files")
    if files is None:
        return spark.createDataFrame([], f"{FILE_AUDIT}, inserted_rows bigint, status string")
    loads = _loaded(spark, base).select("table_name", "batch_date", "inserted_rows", "status")
    return files.dropDuplicates(["table_name", "batch_date"]).join(loads, ["table_name", "batch_date"], "left").select(
        *[f.split()[0] for f in FILE_AUDIT.split(", ")],
        F.coalesce("inserted_rows", F.lit(0)).alias("inserted_rows"),
        F.coalesce("status", F.lit("rejected")).alias("status"),
    )


def _loaded(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the finished drops."""
    audit = read_appended(spark, f"{base}/_drops")
    return spark.createDataFrame([], ingest.DROP_AUDIT_SCHEMA) if audit is None else audit


def _copy(spark: SparkSession, paths: list[str], inbox: str, archive: str) -> None:
    """Copy files to the same places under the archive, over what a stopped run has left there."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    root = hadoop.Path(inbox).getName()
    for path in paths:
        source = hadoop.Path(path)
        target = hadoop.Path(f"{archive.rstrip('/')}/{path.split(f'/{root}/', 1)[1]}")
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, True, conf)
