"""Table catalogue and the bundle of marketplace tables.

Each raw table is one Parquet dataset (a file or a folder of part files) named
after the table. Raw files may repeat rows and keys; the warehouse keeps the
*stored rows*: the first row per key in file order (drop order, then arrival
order within a drop). File order is captured at scan time from the Parquet
file path and row index, so it does not depend on how Spark splits the files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POS_FILE = "_pos_file"
POS_ROW = "_pos_row"


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a warehouse table.

    key: warehouse key columns. cluster: column the table is hash-partitioned on
    when deduplicated, so that later joins on it reuse the partitioning.
    not_null / max_length / patterns / value lists / bounds are the declared
    column rules; references are (column, parent table, parent column).
    """

    name: str
    key: tuple[str, ...]
    cluster: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict = field(default_factory=dict)
    zip_cols: tuple[str, ...] = ()
    state_cols: tuple[str, ...] = ()
    value_lists: dict = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()
    aliases: dict = field(default_factory=dict)


PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

SPECS: dict[str, TableSpec] = {
    "state_regions": TableSpec("state_regions", key=("state",)),
    "category_translation": TableSpec(
        "category_translation",
        key=("product_category_name",),
        not_null=("product_category_name_english",),
        max_length={"product_category_name": 200, "product_category_name_english": 200},
    ),
    "geolocation": TableSpec(
        "geolocation",
        key=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        not_null=("geolocation_city", "geolocation_state"),
        max_length={"geolocation_zip_code_prefix": 5, "geolocation_city": 60, "geolocation_state": 2},
        zip_cols=("geolocation_zip_code_prefix",),
        state_cols=("geolocation_state",),
    ),
    "customers": TableSpec(
        "customers",
        key=("customer_id",),
        not_null=("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        max_length={
            "customer_id": 32,
            "customer_unique_id": 32,
            "customer_zip_code_prefix": 5,
            "customer_city": 60,
            "customer_state": 2,
        },
        zip_cols=("customer_zip_code_prefix",),
        state_cols=("customer_state",),
    ),
    "sellers": TableSpec(
        "sellers",
        key=("seller_id",),
        not_null=("seller_zip_code_prefix", "seller_city", "seller_state"),
        max_length={"seller_id": 32, "seller_zip_code_prefix": 5, "seller_city": 60, "seller_state": 2},
        zip_cols=("seller_zip_code_prefix",),
        state_cols=("seller_state",),
    ),
    "products": TableSpec(
        "products",
        key=("product_id",),
        max_length={"product_id": 32, "product_category_name": 200},
        aliases={
            "product_name_length": "product_name_lenght",
            "product_description_length": "product_description_lenght",
        },
    ),
    "order_headers": TableSpec(
        "order_headers",
        key=("order_id",),
        cluster=("order_id",),
        not_null=("customer_id", "order_status", "order_purchase_timestamp"),
        max_length={"order_id": 32, "customer_id": 32, "order_status": 11},
        references=(("customer_id", "customers", "customer_id"),),
    ),
    "order_items": TableSpec(
        "order_items",
        key=("order_id", "order_item_id"),
        cluster=("order_id",),
        not_null=("product_id", "seller_id"),
        max_length={"order_id": 32, "product_id": 32, "seller_id": 32},
        non_negative=("price", "freight_value"),
        references=(
            ("order_id", "order_headers", "order_id"),
            ("product_id", "products", "product_id"),
            ("seller_id", "sellers", "seller_id"),
        ),
    ),
    "order_payments": TableSpec(
        "order_payments",
        key=("order_id", "payment_sequential"),
        cluster=("order_id",),
        not_null=("payment_type", "payment_installments", "payment_value"),
        max_length={"order_id": 32, "payment_type": 11},
        value_lists={"payment_type": PAYMENT_TYPES},
        non_negative=("payment_installments", "payment_value"),
        positive=("payment_sequential",),
        references=(("order_id", "order_headers", "order_id"),),
    ),
    "order_reviews": TableSpec(
        "order_reviews",
        key=("review_id",),
        not_null=("order_id", "review_score"),
        max_length={"review_id": 32, "order_id": 32, "review_comment_title": 200, "review_comment_message": 400},
        references=(("order_id", "order_headers", "order_id"),),
    ),
}

# Parents before children: the order in which a full load runs.
LOAD_ORDER = (
    "state_regions",
    "category_translation",
    "geolocation",
    "customers",
    "sellers",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)

ORDER_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, positioned: bool = False) -> DataFrame:
    """All raw rows of a table; with positioned=True also its file-order position."""
    df = spark.read.parquet(table_path(root, name))
    if positioned:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(POS_FILE),
            F.col("_metadata.row_index").alias(POS_ROW),
        )
    return df


def first_per_key(df: DataFrame, key: list[str] | tuple[str, ...], cluster=(), order=(POS_FILE, POS_ROW)) -> DataFrame:
    """Keep the first row per key in the given order and drop the position columns.

    When `cluster` is given the rows are hash-partitioned on it first; the key
    window then runs inside that partitioning, and joins on the cluster columns
    downstream need no further exchange.
    """
    if cluster:
        df = df.repartition(*cluster)
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return out.drop(*[c for c in order if c in (POS_FILE, POS_ROW)])


def pad_zip(c: Column | str) -> Column:
    """Left-pad a zip prefix with zeros to five characters; never truncates, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


class Tables:
    """Lazy bundle of the marketplace tables under one folder.

    `t.raw(name)` is every raw row; `t.stored(name)` (and the attribute of the
    same name, e.g. `t.order_items`) is the first row per warehouse key.
    `t.geolocation` is all raw points, as the warehouse keeps every point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, source)

    def replaced(self, stored: dict[str, DataFrame]) -> "Tables":
        """The same tables, but with the given stored rows."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **stored}
        return other

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def stored(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = SPECS[name]
            if name == "geolocation":
                df = self.raw(name)
            else:
                df = first_per_key(read_raw(self.spark, self.root, name, positioned=True), spec.key, spec.cluster)
            self._cache[name] = df
        return self._cache[name]

    def narrowed(self, name: str, columns: list[Column | str]) -> DataFrame:
        """Stored rows with the given columns, which must hold the key.

        They are computed before the first row per key is picked, so that no other column is shuffled.
        """
        if name in self._cache or name == "geolocation":
            return self.stored(name).select(*columns)
        rows = read_raw(self.spark, self.root, name, positioned=True).select(*columns, POS_FILE, POS_ROW)
        return first_per_key(rows, SPECS[name].key, SPECS[name].cluster)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.stored(name)
        raise AttributeError(name)
