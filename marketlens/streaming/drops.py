"""Structured Streaming over daily drops.

Drops land in an inbox folder, one sub-folder per table partitioned by
batch_date. The order tables are read as streams of their rows. The KPI stream
needs orders and payments of the same days together; for it, an upstream step
announces completed drops by adding a small marker file (one or more batch
dates) to `<inbox>/_ready`. It reads the markers, so a micro-batch is "the drops
announced since the last trigger", in date order, and the stream checkpoint
records which markers were processed: a restart resumes with the next
unprocessed drop. Each micro-batch is idempotent:
drops already marked done in the warehouse are skipped and rows are only ever
appended for keys not yet stored, so a micro-batch replayed after a failure
adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import ingest
from marketlens.plans.marts import kpi_rows
from marketlens.sources.tables import ORDER_TABLES, POS_FILE, POS_ROW, SPECS, Tables, first_per_key
from marketlens.sources.warehouse import (
    append_batch,
    read_appended,
    read_snapshot,
    snapshot_exists,
    upsert_snapshot,
)

MARKER_SCHEMA = "batch_date date"


def announce_drops(spark: SparkSession, inbox: str, dates: list) -> None:
    """Add one marker file listing completed drops to `<inbox>/_ready`, atomically."""
    staging = f"{inbox.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    spark.createDataFrame([(d,) for d in dates], MARKER_SCHEMA).coalesce(1).write.json(staging)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    ready = jvm.org.apache.hadoop.fs.Path(f"{inbox.rstrip('/')}/_ready")
    fs.mkdirs(ready)
    for st in fs.listStatus(src):
        name = st.getPath().getName()
        if name.startswith("part-"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(ready, f"drops-{uuid.uuid4().hex}.json"))
    fs.delete(src, True)


def read_drops(spark: SparkSession, inbox: str, table: str, dates: list) -> DataFrame:
    """Positioned rows of the given drops of one table from the inbox (partition-pruned)."""
    df = spark.read.parquet(f"{inbox.rstrip('/')}/{table}")
    df = df.select("*", F.col("_metadata.file_path").alias(POS_FILE), F.col("_metadata.row_index").alias(POS_ROW))
    return df.where(F.col("batch_date").isin(dates))


def _marker_stream(spark: SparkSession, inbox: str, max_files: int | None):
    reader = spark.readStream.schema(MARKER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(f"{inbox.rstrip('/')}/_ready")


def _dates(batch: DataFrame) -> list:
    return sorted(r["batch_date"] for r in batch.select("batch_date").distinct().collect())


def stream_table(spark: SparkSession, inbox: str, table: str, max_files: int | None) -> DataFrame:
    """The rows of a table's drops as a stream, oldest files first, with their positions."""
    path = f"{inbox.rstrip('/')}/{table}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(path)
    return rows.select("*", F.col("_metadata.file_path").alias(POS_FILE), F.col("_metadata.row_index").alias(POS_ROW))


def run_order_drop_stream(spark: SparkSession, source, inbox: str, warehouse: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every drop of the four order tables that has landed in `<inbox>/<table>/batch_date=...`,
    appending new keys to the warehouse, and stop. Returns the stored order_headers rows.

    Each table is a stream of its own with its own progress under `checkpoint`, orders first,
    as the others refer to them. A stop at any point, also inside a drop, loses and repeats
    nothing: the next run takes up every table where it was, and an order counts as known
    only for drops from its own day on, however far ahead the orders are.
    """
    t = Tables.of(spark, source)
    parents = {n: t.raw(n) for n in ("customers", "products", "sellers")}
    for name in ORDER_TABLES:

        def load(batch: DataFrame, batch_id: int, name: str = name) -> None:
            ingest.load_drops(spark, {name: batch}, warehouse, parents, in_date_order=True)

        stream = stream_table(spark, inbox, name, max_files_per_trigger).writeStream.foreachBatch(load)
        stream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").trigger(availableNow=True).start().awaitTermination()
    stored = read_appended(spark, f"{warehouse.rstrip('/')}/order_headers")
    cols = spark.read.parquet(f"{inbox.rstrip('/')}/order_headers").columns
    return stored.select(*[c for c in cols if c in stored.columns])


def run_streaming_daily_kpis(spark: SparkSession, source, inbox: str, kpi_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily KPI table current while order and payment drops arrive. Rows are
    kept only for keys not seen before; after each micro-batch every purchase date whose
    measures could change is recomputed over all kept rows and upserted by kpi_date."""
    t = Tables.of(spark, source)
    customers = t.customers
    base = kpi_dir.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch)
        if not dates:
            return
        new = {}
        for name in ("order_headers", "order_payments"):
            key = list(SPECS[name].key)
            rows = first_per_key(read_drops(spark, inbox, name, dates), key, order=("batch_date", POS_FILE, POS_ROW))
            store = f"{base}/_kept/{name}"
            seen = read_appended(spark, store)
            fresh = rows if seen is None else rows.join(seen.select(*key), key, "left_anti")
            append_batch(fresh.drop(POS_FILE, POS_ROW), store)
            # All rows of the drops count, also those stored by a run that stopped before it revised their days.
            new[name] = read_appended(spark, store).join(rows.select(*key), key, "left_semi")
        orders = read_appended(spark, f"{base}/_kept/order_headers")
        payments = read_appended(spark, f"{base}/_kept/order_payments")
        if orders is None:
            return
        if payments is None:
            payments = new["order_payments"].limit(0)
        touched_orders = new["order_headers"].select("order_id").unionByName(
            new["order_payments"].select("order_id")
        ).distinct()
        persons = (
            new["order_headers"].select("customer_id")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .select("customer_unique_id")
            .distinct()
        )
        person_orders = (
            orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(persons, "customer_unique_id", "left_semi")
            .select("order_id")
        )
        affected = (
            orders.join(touched_orders.unionByName(person_orders).distinct(), "order_id", "left_semi")
            .select(F.to_date("order_purchase_timestamp").alias("kpi_date"))
            .distinct()
        )
        upsert_snapshot(spark, kpi_rows(orders, payments, customers, affected), base, ["kpi_date"])

    q = (
        _marker_stream(spark, inbox, max_files_per_trigger)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not snapshot_exists(spark, base):
        return spark.createDataFrame([], "kpi_date date, total_orders int, gmv decimal(14,2), new_customers int")
    return read_snapshot(spark, base).drop("updated_at")
