"""Merge a batch of new raw rows into an existing warehouse instead of rebuilding it.

The raw layer only grows, so a batch can change only the warehouse rows
whose keys it touches:

* orders, items and reviews touch their orders' facts;
* a customer row touches its dimension row and the facts of its orders
  (the order fact carries the person id);
* geolocation samples touch the locations of their zips and the customers
  and sellers linked through those zips;
* seller and product rows touch their dimension rows, and translation rows
  touch every product of the categories they name.

The job appends the batch to the raw tables, rebuilds only the touched rows
from the raw layer (the rebuild is the batch code behind a semi join on the
touched keys), and replaces only the storage buckets holding them with
dynamic partition overwrite. Untouched buckets are not rewritten. The result
equals a full rebuild over the earlier rows plus the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercato.functions import trim_space
from mercato.operators import staging as stg
from mercato.operators import warehouse as dw
from mercato.plans.jobs import (
    BUCKET_KEYS,
    DEFAULT_BUCKETS,
    PARTITION_COLUMN,
    WAREHOUSE_TABLES,
    bucket_of,
    check_facts,
    count_rows,
    read_buckets,
    read_table,
    write_staging,
    write_warehouse,
)
from mercato.plans.layers import Layers
from mercato.sources import exports, ingest
from mercato.sources.raw import RAW_FILES, land_raw, read_export_lines, read_raw, table_path


def append_raw(root: str, batch: dict[str, DataFrame]) -> None:
    """Append the batch's rows to the raw tables stored below ``root``."""
    for table, rows in batch.items():
        land_raw(rows, table).write.mode("append").parquet(table_path(root, RAW_FILES[table]))


def _ids(batch: dict[str, DataFrame], table: str, column: str, alias: str, keep_null: bool = False) -> DataFrame | None:
    df = batch.get(table)
    if df is None:
        return None
    ids = df.select(F.col(column).alias(alias))
    return ids if keep_null else ids.where(F.col(alias).isNotNull())


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def merge_table(
    spark: SparkSession,
    path: str,
    key: str,
    touched: DataFrame,
    rebuilt: DataFrame,
    scratch: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace the rows of ``touched`` keys in the table at ``path`` with ``rebuilt``.

    Only buckets holding a touched key are read and rewritten. The new bucket
    contents are written to ``scratch`` first, because a table cannot be
    overwritten by a plan that reads it.
    """
    keys = touched.select(F.col(key).alias("_key")).distinct().withColumn(PARTITION_COLUMN, bucket_of("_key", buckets))
    # At most one number for each bucket; as literals they keep the scan out of the other folders.
    hit = [row[0] for row in keys.select(PARTITION_COLUMN).distinct().collect()]
    current = spark.read.parquet(path)
    in_hit = current.where(F.col(PARTITION_COLUMN).isin(hit))
    # Null-safe key match: a NULL key (such as a location without zip) is a key like any other.
    same = (in_hit[PARTITION_COLUMN] == keys[PARTITION_COLUMN]) & in_hit[key].eqNullSafe(keys["_key"])
    kept = in_hit.join(keys, same, "left_anti")
    fresh = rebuilt.withColumn(PARTITION_COLUMN, bucket_of(key, buckets)).select(*current.columns)
    merged = kept.unionByName(fresh).repartition(buckets, key)
    merged.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(scratch)
    (
        spark.read.parquet(scratch)
        .select(*current.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def refresh_warehouse(
    spark: SparkSession,
    raw_root: str,
    batch: dict[str, DataFrame],
    warehouse: str,
    scratch_root: str,
) -> dict[str, int]:
    """Append ``batch`` (raw table name to rows) to the raw layer and merge it into ``warehouse``.

    Returns the row count of every warehouse table after the merge. Keys go
    to the buckets the warehouse was written with.
    """
    buckets = read_buckets(spark, warehouse)
    batch = {t: land_raw(df, t) for t, df in batch.items()}
    # Keys touched by the batch, saved before the append changes the raw tables.
    orders = _union(
        [
            _ids(batch, "orders", "order_id", "order_id"),
            _ids(batch, "order_items", "order_id", "order_id"),
            _ids(batch, "order_reviews", "order_id", "order_id"),
        ]
    )
    customer_ids = _ids(batch, "customers", "customer_id", "customer_id")
    zips = _ids(batch, "geolocation", "geolocation_zip_code_prefix", "zip_code_prefix", keep_null=True)
    seller_ids = _ids(batch, "sellers", "seller_id", "seller_id")
    product_ids = _ids(batch, "products", "product_id", "product_id")
    categories = None
    if "product_category_name_translation" in batch:
        categories = stg.stage_category_translation(batch["product_category_name_translation"]).select(
            "product_category_name"
        )
    # Materialise the touched keys so the append below cannot change them.
    run = uuid.uuid4().hex

    def keep(name: str, df: DataFrame | None) -> DataFrame | None:
        """``df`` written once, as every merge reads its keys several times."""
        if df is None:
            return None
        path = f"{scratch_root}/{run}/keys/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    saved: dict[str, DataFrame | None] = {}
    for name, df in (
        ("orders", orders),
        ("customers", customer_ids),
        ("zips", zips),
        ("sellers", seller_ids),
        ("products", product_ids),
        ("categories", categories),
    ):
        saved[name] = keep(name, None if df is None else df.distinct())

    append_raw(raw_root, batch)
    layers = Layers(spark, raw_root)
    paths = {t: f"{warehouse}/{t}" for t in WAREHOUSE_TABLES}

    def merge(table: str, touched: DataFrame, rebuilt: DataFrame) -> None:
        merge_table(spark, paths[table], BUCKET_KEYS[table], touched, rebuilt, f"{scratch_root}/{run}/{table}", buckets)

    # Locations of touched zips, then the customers and sellers linked through them.
    if saved["zips"] is not None:
        z = saved["zips"].select(F.col("zip_code_prefix").alias("_zip"))
        locs = layers.dim_location
        rebuilt = locs.join(z, locs["zip_code_prefix"].eqNullSafe(z["_zip"]), "left_semi")
        merge("dim_location", saved["zips"], rebuilt)
    locations = read_table(spark, paths["dim_location"])

    def touched_people(ids: DataFrame | None, dim: DataFrame, key: str, zip_col: str) -> DataFrame | None:
        parts = [ids]
        if saved["zips"] is not None:
            zips_near = saved["zips"].select(F.col("zip_code_prefix").alias("_zip"))
            near = dim.join(zips_near, dim[zip_col] == zips_near["_zip"], "left_semi")
            parts.append(near.select(key))
        return _union(parts)

    customers = keep("linked_customers", touched_people(saved["customers"], layers.dim_customer, "customer_id", "customer_zip_code_prefix"))
    if customers is not None:
        rebuilt = dw.link_customer_location(layers.dim_customer.join(customers, "customer_id", "left_semi"), locations)
        merge("dim_customer", customers, rebuilt)
    sellers = keep("linked_sellers", touched_people(saved["sellers"], layers.dim_seller, "seller_id", "seller_zip_code_prefix"))
    if sellers is not None:
        rebuilt = dw.link_seller_location(layers.dim_seller.join(sellers, "seller_id", "left_semi"), locations)
        merge("dim_seller", sellers, rebuilt)

    products = saved["products"]
    if saved["categories"] is not None:
        cats = saved["categories"].select(F.col("product_category_name").alias("_category"))
        raw_products = layers.raw("products")
        named = raw_products.join(cats, trim_space(raw_products["product_category_name"]) == cats["_category"], "left_semi")
        products = keep("named_products", _union([products, named.select("product_id").where(F.col("product_id").isNotNull())]))
    if products is not None:
        merge("dim_product", products, layers.dim_product.join(products, "product_id", "left_semi"))

    # Facts of touched orders, and of every order of a touched customer.
    fact_orders = saved["orders"]
    if saved["customers"] is not None:
        of_customers = layers.current_orders.join(saved["customers"], "customer_id", "left_semi").select("order_id")
        fact_orders = keep("fact_orders", _union([fact_orders, of_customers]))
    if fact_orders is not None:
        # The current rows of these orders serve both facts.
        current = keep("current_orders", layers.current_orders.join(fact_orders, "order_id", "left_semi"))
        if saved["orders"] is not None:
            staged_items = layers.order_items.join(saved["orders"], "order_id", "left_semi")
            merge("fact_order_items", saved["orders"], dw.fact_order_items(staged_items, current))
        item_fact = read_table(spark, paths["fact_order_items"]).join(fact_orders, "order_id", "left_semi")
        reviews = layers.order_reviews.join(fact_orders, "order_id", "left_semi")
        people = read_table(spark, paths["dim_customer"])
        rebuilt = dw.fact_orders(current, item_fact, reviews, people)
        merge("fact_orders", fact_orders, rebuilt)

    check_facts(spark, read_table(spark, paths["fact_orders"]), read_table(spark, paths["fact_order_items"]))
    return {t: count_rows(spark, p) for t, p in paths.items()}


def _done(spark: SparkSession, marker: str) -> bool:
    try:
        return spark.read.json(marker).count() > 0
    except AnalysisException:
        return False


def _closed_runs(spark: SparkSession, folder: str) -> DataFrame | None:
    """The files that finished runs have loaded (``run``, ``file_name``), or None before the first."""
    try:
        found = spark.read.schema("file_name string, run int").json(f"{folder}/*")
        return None if found.isEmpty() else found
    except AnalysisException:
        return None


def _mark(spark: SparkSession, marker: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").write.mode("overwrite").json(marker)


def refresh_end_to_end(
    spark: SparkSession,
    source_root: str,
    out: str,
    manifest=ingest.DEFAULT_MANIFEST,
) -> DataFrame:
    """Append the landed exports to raw, restage, and rebuild the warehouse, resumably.

    ``source_root`` holds the current raw tables and the table of landed
    export lines; everything is written below ``out``. Each step of a run
    writes to its own folder with ``overwrite`` and leaves a marker when it
    finishes, so after a stop the next call resumes the same run: it skips
    finished steps and redoes the interrupted one from scratch. A run that
    reaches its end is closed with the list of files it loaded; the next call
    starts a new run, which loads only files that no closed run has loaded.
    """
    raw = f"{out}/raw"
    closed = _closed_runs(spark, f"{out}/runs")
    run = 0 if closed is None else closed.agg(F.max("run")).first()[0] + 1
    state = f"{out}/state/run={run}"
    landed = read_export_lines(spark, source_root)
    new = landed.select("file_name").distinct()
    if closed is not None:
        new = new.join(closed.select("file_name"), "file_name", "left_anti")

    def step(name: str, work) -> None:
        marker = f"{state}/{name}"
        if not _done(spark, marker):
            work()
            _mark(spark, marker, name)

    # The list of files is fixed first, so what lands while a run is stopped waits for the next one.
    # A row without a file stands for the run itself, also when nothing new has landed.
    listed = f"{out}/files/run={run}"
    run_itself = spark.createDataFrame([(None,)], "file_name string")
    step("list_files", lambda: new.union(run_itself).write.mode("overwrite").parquet(listed))
    files_of_run = spark.read.parquet(listed)
    lines = landed.join(files_of_run, "file_name", "left_semi")

    def seed() -> None:
        for table, name in RAW_FILES.items():
            read_raw(spark, source_root, table).write.mode("overwrite").parquet(f"{table_path(raw, name)}/load=seed")

    def reviews() -> None:
        split = ingest.review_exports(lines)
        split.accepted.write.mode("overwrite").parquet(f"{table_path(raw, RAW_FILES['order_reviews'])}/load=exports{run}")
        split.rejected.write.mode("overwrite").parquet(f"{out}/rejects/load=reviews{run}")

    def translation() -> None:
        split = ingest.translation_export(lines)
        if split.rejected.limit(1).count():
            raise ingest.LoadError("malformed record in the category translation export")
        target = f"{table_path(raw, RAW_FILES['product_category_name_translation'])}/load=exports{run}"
        split.accepted.write.mode("overwrite").parquet(target)

    def manifest_entries() -> None:
        for i, (pattern, name) in enumerate(manifest):
            table = ingest.table_name(name)
            files = exports.file_filter(pattern=pattern)
            unknown = ingest.unknown_header_columns(lines, files, table)
            if unknown:
                raise ingest.LoadError(f"manifest entry {pattern!r}: header columns {unknown} not in {table}")
            split = ingest.split_table(lines, table, files)
            split.accepted.write.mode("overwrite").parquet(f"{table_path(raw, RAW_FILES[table])}/load=manifest{run}-{i}")
            split.rejected.write.mode("overwrite").parquet(f"{out}/rejects/load=manifest{run}-{i}")

    step("seed_raw", seed)
    step("load_reviews", reviews)
    step("load_translation", translation)
    step("load_manifest", manifest_entries)
    layers = Layers(spark, raw)
    step("staging", lambda: write_staging(spark, layers, f"{out}/staging"))
    step("warehouse", lambda: write_warehouse(spark, layers, f"{out}/warehouse"))
    files_of_run.withColumn("run", F.lit(run)).write.mode("overwrite").json(f"{out}/runs/{run}")
    counts = [(t, count_rows(spark, f"{out}/warehouse/{t}")) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
