"""Jobs over the shop tables: constraint checks, the checked load, pricing joins, rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import vocab
from stockroom.operators import constraints as C
from stockroom.sources.tables import read_table, table_scan

__all__ = ["table_scan"]

TRIM_WS = r"(?U)^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Strip surrounding white space of any kind, not only spaces."""
    return F.regexp_replace(c, TRIM_WS, "")


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name, with_position=True)


def row_rule_check(spark: SparkSession, base: str) -> DataFrame:
    """One row per (row, broken rule) over the six shop tables."""
    parts = []
    for t in C.LOAD_ORDER:
        df = _read(spark, base, t)
        pk = C.PRIMARY_KEY[t]
        parts.append(df.select(F.lit(t).alias("table_name"), F.col(pk).alias("row_key"),
                               F.explode(C.broken_rules(t)).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose parent does not exist, per declared foreign key."""
    parts = []
    for child, col, parent, pcol in C.FOREIGN_KEYS:
        c = read_table(spark, base, child, [C.PRIMARY_KEY[child], col])
        p = read_table(spark, base, parent, [pcol])
        o = C.orphans(c, col, p, pcol)
        parts.append(o.select(F.lit(f"{child}.{col}").alias("fk"),
                              F.col(C.PRIMARY_KEY[child]).alias("child_key"),
                              F.col(col).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Later rows repeating a shopper email or an inventory (product, warehouse) pair."""
    shoppers = _read(spark, base, "shoppers")
    s = C.later_duplicates(shoppers, ["cust_email"], "cust_id").select(
        F.lit("shoppers").alias("table_name"), F.col("cust_id").alias("row_key"), "first_key",
        F.col("cust_email").alias("value"))
    inv = _read(spark, base, "inventory")
    i = C.later_duplicates(inv, ["product_id", "warehouse_id"], "inventory_id").select(
        F.lit("inventory").alias("table_name"), F.col("inventory_id").alias("row_key"),
        "first_key", F.concat_ws("|", "product_id", "warehouse_id").alias("value"))
    return s.unionByName(i)


def email_conflicts_casefold(spark: SparkSession, base: str) -> DataFrame:
    """Emails that collide once case and surrounding white space are ignored."""
    s = read_table(spark, base, "shoppers", ["cust_email"])
    norm = F.lower(trim_ws(F.col("cust_email")))
    g = s.where(F.col("cust_email").isNotNull()).groupBy(norm.alias("email_norm")).agg(
        F.count(F.lit(1)).alias("shoppers"), F.count_distinct("cust_email").alias("variants"))
    return g.where(F.col("shoppers") >= 2)


def checked_master_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the six tables in order, keeping rows that meet every constraint.

    Per table, in file order: row rules (null, length, allowed status,
    quantity and price ranges), then foreign keys against the parents
    accepted earlier in the load, then unique keys where the first passing
    row keeps the value. Returns the quarantine (table_name, row_key,
    reason, the first broken rule); with ``out`` also writes the accepted
    rows of each table and the quarantine.
    """
    accepted: dict[str, DataFrame] = {}
    quarantine = []
    for t in C.LOAD_ORDER:
        df = _read(spark, base, t).withColumn("reason", C.first_broken_rule(t))
        for child, col, parent, pcol in C.LOAD_FK_ORDER:
            if child != t:
                continue
            keys = accepted[parent].select(F.col(pcol).alias(col), F.lit(True).alias("_ok")) \
                .dropDuplicates([col])
            df = df.join(keys, col, "left").withColumn(
                "reason", F.when(F.col("reason").isNull() & F.col(col).isNotNull()
                                 & F.col("_ok").isNull(), F.lit(f"{col}:fk"))
                .otherwise(F.col("reason"))).drop("_ok")
        passed = df.where(F.col("reason").isNull()).drop("reason")
        failed = df.where(F.col("reason").isNotNull())
        ok, dup = C.first_wins(passed, C.UNIQUE[t])
        accepted[t] = ok
        pk = C.PRIMARY_KEY[t]
        for part in (failed, dup):
            quarantine.append(part.select(F.lit(t).alias("table_name"),
                                          F.col(pk).alias("row_key"), "reason"))
    q = quarantine[0]
    for part in quarantine[1:]:
        q = q.unionByName(part)
    if out is not None:
        for t, df in accepted.items():
            df.drop("file_pos").write.mode("overwrite").parquet(f"{out}/{t}.parquet")
        q.write.mode("overwrite").parquet(f"{out}/quarantine.parquet")
    return q


def cascade_order_delete(spark: SparkSession, base: str,
                         deleted: DataFrame | None = None) -> DataFrame:
    """Order items that survive deleting ``deleted`` orders (by default, orders
    whose status is not one of the eight allowed values)."""
    items = read_table(spark, base, "order_items", ["order_item_id", "order_id"])
    if deleted is None:
        orders = read_table(spark, base, "purchase_orders", ["order_id", "order_status"])
        deleted = orders.where(~F.coalesce(F.col("order_status").isin(*vocab.ORDER_STATUSES),
                                           F.lit(False))).select("order_id")
    return items.join(deleted.select("order_id").where(F.col("order_id").isNotNull()),
                      "order_id", "left_anti").select("order_item_id", "order_id")


def priced(spark: SparkSession, base: str) -> DataFrame:
    inv = read_table(spark, base, "inventory",
                     ["inventory_id", "product_id", "warehouse_id", "quantity"])
    prices = read_table(spark, base, "products", ["product_id", "price"])
    return inv.join(prices, "product_id", "inner").select(
        "inventory_id", "product_id", "warehouse_id", "quantity", "price")


def priced_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every stock row with its product's price (inner equi-join)."""
    return priced(spark, base)


def inventory_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every product and warehouse pair, with the number of stock rows it has.

    The grid is the product of the two dimension tables, which is the
    output itself. Spark chooses which side to replicate from its own size
    estimates.
    """
    products = read_table(spark, base, "products", ["product_id"])
    warehouses = read_table(spark, base, "warehouses", ["warehouse_id"])
    grid = products.crossJoin(warehouses)
    stock = read_table(spark, base, "inventory", ["product_id", "warehouse_id"]) \
        .groupBy("product_id", "warehouse_id").agg(F.count(F.lit(1)).cast("int").alias("stock_rows"))
    j = grid.join(stock, ["product_id", "warehouse_id"], "left")
    rows = F.coalesce("stock_rows", F.lit(0))
    return j.select("product_id", "warehouse_id", (rows > 0).alias("stocked"),
                    rows.alias("stock_rows"))


def sample_rows(spark: SparkSession, base: str, n: int = 5, seed: str = "s1") -> DataFrame:
    """n priced stock rows without replacement, repeatable for a seed.

    Each row is ranked by md5(seed || ':' || inventory_id); the n smallest
    ranks are drawn with a distributed top-k.
    """
    rank = F.md5(F.concat(F.lit(seed), F.lit(":"), F.col("inventory_id")))
    order = [rank, "inventory_id", "product_id", "warehouse_id"]
    top = priced(spark, base).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pick"),
                      "inventory_id", "product_id", "warehouse_id", "price")


# ------------------------------------------------------------------ rollups

def _valid_items(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    items = read_table(spark, base, "order_items", cols)
    return items.where((F.col("quantity") > 0) & (F.col("price") >= 0))


def _line_value() -> Column:
    return (F.col("quantity").cast("decimal(10,0)") * F.col("price"))


def warehouse_demand_daily(spark: SparkSession, base: str) -> DataFrame:
    """Ordered lines, units and value per warehouse and order day."""
    items = _valid_items(spark, base, ["order_id", "warehouse_id", "quantity", "price"])
    orders = read_table(spark, base, "purchase_orders", ["order_id", "created_at"]) \
        .where(F.col("created_at").isNotNull())
    j = items.join(orders, "order_id")
    agg = j.groupBy("warehouse_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(_line_value()).cast("decimal(20,2)").alias("value"))
    wh = read_table(spark, base, "warehouses", ["warehouse_id", "warehouse_name"]) \
        .select("warehouse_id", trim_ws(F.col("warehouse_name")).alias("warehouse_name"))
    return agg.join(wh, "warehouse_id", "left").select(
        "warehouse_id", "day", "warehouse_name", "lines", "units", "value")


def category_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Units, value and orders per normalised category and month."""
    items = _valid_items(spark, base, ["order_id", "product_id", "quantity", "price"])
    orders = read_table(spark, base, "purchase_orders", ["order_id", "created_at"]) \
        .where(F.col("created_at").isNotNull())
    products = read_table(spark, base, "products", ["product_id", "category"])
    j = items.join(orders, "order_id").join(products, "product_id")
    cat = F.upper(trim_ws(F.col("category")))
    return j.groupBy(cat.alias("category"),
                     F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(_line_value()).cast("decimal(20,2)").alias("value"),
        F.count_distinct("order_id").alias("orders"))


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, value and first and last order time per shopper.

    Line values are summed per order before the join to orders, and orders
    are combined per shopper inside each task, so a shopper holding a large
    share of orders (a shared guest account) does not become one hot task.
    """
    items = _valid_items(spark, base, ["order_id", "quantity", "price"])
    per_order = items.groupBy("order_id").agg(F.sum(_line_value()).alias("_v"))
    orders = read_table(spark, base, "purchase_orders", ["order_id", "cust_id", "created_at"])
    o = orders.join(per_order, "order_id", "left")
    per_cust = o.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_v").alias("_value"),
        F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order"))
    shoppers = read_table(spark, base, "shoppers", ["cust_id"])
    j = shoppers.join(per_cust, "cust_id", "left")
    return j.select("cust_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("_value", F.lit(0)).cast("decimal(20,2)").alias("value"),
                    "first_order", "last_order")


def distinct_buyers_daily(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct buyers per day (HyperLogLog++), with exact order counts."""
    o = read_table(spark, base, "purchase_orders", ["cust_id", "created_at"]) \
        .where(F.col("created_at").isNotNull())
    return o.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("cust_id", rsd).alias("buyers"),
        F.count(F.lit(1)).alias("orders"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the shop tables (registered as views by name) that
# state what the jobs above return; tests compare each job with its SQL.

ROW_RULE_CHECK_SQL = """
WITH r AS (
    SELECT 'shoppers' AS table_name, cust_id AS row_key, unnest([
        CASE WHEN cust_id IS NULL THEN 'cust_id:null' END,
        CASE WHEN cust_name IS NULL THEN 'cust_name:null' END,
        CASE WHEN cust_email IS NULL THEN 'cust_email:null' END,
        CASE WHEN length(cust_name) > 100 THEN 'cust_name:length' END,
        CASE WHEN length(cust_email) > 100 THEN 'cust_email:length' END,
        CASE WHEN length(cust_city) > 100 THEN 'cust_city:length' END,
        CASE WHEN length(cust_country) > 100 THEN 'cust_country:length' END]) AS rule
    FROM shoppers
    UNION ALL
    SELECT 'products', product_id, unnest([
        CASE WHEN product_id IS NULL THEN 'product_id:null' END,
        CASE WHEN product_name IS NULL THEN 'product_name:null' END,
        CASE WHEN category IS NULL THEN 'category:null' END,
        CASE WHEN price IS NULL THEN 'price:null' END,
        CASE WHEN length(product_name) > 100 THEN 'product_name:length' END,
        CASE WHEN length(category) > 100 THEN 'category:length' END])
    FROM products
    UNION ALL
    SELECT 'warehouses', warehouse_id, unnest([
        CASE WHEN warehouse_id IS NULL THEN 'warehouse_id:null' END,
        CASE WHEN warehouse_name IS NULL THEN 'warehouse_name:null' END,
        CASE WHEN warehouse_city IS NULL THEN 'warehouse_city:null' END,
        CASE WHEN warehouse_country IS NULL THEN 'warehouse_country:null' END,
        CASE WHEN length(warehouse_name) > 100 THEN 'warehouse_name:length' END,
        CASE WHEN length(warehouse_city) > 100 THEN 'warehouse_city:length' END,
        CASE WHEN length(warehouse_country) > 100 THEN 'warehouse_country:length' END])
    FROM warehouses
    UNION ALL
    SELECT 'inventory', inventory_id, unnest([
        CASE WHEN inventory_id IS NULL THEN 'inventory_id:null' END,
        CASE WHEN product_id IS NULL THEN 'product_id:null' END,
        CASE WHEN warehouse_id IS NULL THEN 'warehouse_id:null' END,
        CASE WHEN quantity IS NULL THEN 'quantity:null' END])
    FROM inventory
    UNION ALL
    SELECT 'purchase_orders', order_id, unnest([
        CASE WHEN order_id IS NULL THEN 'order_id:null' END,
        CASE WHEN cust_id IS NULL THEN 'cust_id:null' END,
        CASE WHEN order_status IS NULL THEN 'order_status:null' END,
        CASE WHEN order_status NOT IN ('CREATED', 'PAYMENT_SUCCESSFULL', 'PAYMENT_FAILED',
            'SHIPMENT_SUCCESSFULL', 'SHIPMENT_FAILED', 'CANCELLED', 'REJECTED', 'COMPLETED')
            THEN 'order_status:allowed' END])
    FROM purchase_orders
    UNION ALL
    SELECT 'order_items', order_item_id, unnest([
        CASE WHEN order_item_id IS NULL THEN 'order_item_id:null' END,
        CASE WHEN order_id IS NULL THEN 'order_id:null' END,
        CASE WHEN product_id IS NULL THEN 'product_id:null' END,
        CASE WHEN warehouse_id IS NULL THEN 'warehouse_id:null' END,
        CASE WHEN quantity IS NULL THEN 'quantity:null' END,
        CASE WHEN price IS NULL THEN 'price:null' END,
        CASE WHEN quantity <= 0 THEN 'quantity:range' END,
        CASE WHEN price < 0 THEN 'price:range' END])
    FROM order_items)
SELECT table_name, row_key, rule FROM r WHERE rule IS NOT NULL
"""

FOREIGN_KEY_CHECK_SQL = """
SELECT 'inventory.product_id' AS fk, inventory_id AS child_key, product_id AS value FROM inventory
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                     WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'inventory.warehouse_id', inventory_id, warehouse_id FROM inventory
 WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses
                                                         WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'purchase_orders.cust_id', order_id, cust_id FROM purchase_orders
 WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM shoppers
                                               WHERE cust_id IS NOT NULL)
UNION ALL
SELECT 'order_items.order_id', order_item_id, order_id FROM order_items
 WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders
                                                 WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', order_item_id, product_id FROM order_items
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                     WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.warehouse_id', order_item_id, warehouse_id FROM order_items
 WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses
                                                         WHERE warehouse_id IS NOT NULL)
"""

EMAIL_CONFLICTS_CASEFOLD_SQL = """
SELECT lower(regexp_replace(cust_email, '^\\s+|\\s+$', '', 'g')) AS email_norm,
       count(*) AS shoppers, count(DISTINCT cust_email) AS variants
FROM shoppers WHERE cust_email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

CASCADE_ORDER_DELETE_SQL = """
SELECT order_item_id, order_id FROM order_items
WHERE order_id IS NULL OR order_id NOT IN (
    SELECT order_id FROM purchase_orders
    WHERE order_id IS NOT NULL AND (order_status IS NULL OR order_status NOT IN (
        'CREATED', 'PAYMENT_SUCCESSFULL', 'PAYMENT_FAILED', 'SHIPMENT_SUCCESSFULL',
        'SHIPMENT_FAILED', 'CANCELLED', 'REJECTED', 'COMPLETED')))
"""

PRICED_INVENTORY_SQL = """
SELECT i.inventory_id, i.product_id, i.warehouse_id, i.quantity, p.price
FROM inventory i JOIN products p USING (product_id)
"""

INVENTORY_GRID_SQL = """
SELECT p.product_id, w.warehouse_id, coalesce(s.n, 0) > 0 AS stocked,
       CAST(coalesce(s.n, 0) AS INTEGER) AS stock_rows
FROM products p CROSS JOIN warehouses w
LEFT JOIN (SELECT product_id, warehouse_id, count(*) AS n FROM inventory GROUP BY 1, 2) s
  ON s.product_id = p.product_id AND s.warehouse_id = w.warehouse_id
"""

SAMPLE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('s1:' || inventory_id), inventory_id, product_id,
                                        warehouse_id) AS INTEGER) AS pick,
       inventory_id, product_id, warehouse_id, price
FROM (SELECT i.inventory_id, i.product_id, i.warehouse_id, p.price
      FROM inventory i JOIN products p USING (product_id))
QUALIFY pick <= 5
"""

WAREHOUSE_DEMAND_DAILY_SQL = """
SELECT i.warehouse_id, CAST(o.created_at AS DATE) AS day,
       regexp_replace(w.warehouse_name, '^\\s+|\\s+$', '', 'g') AS warehouse_name,
       count(*) AS lines, sum(i.quantity) AS units,
       CAST(sum(i.quantity * i.price) AS DECIMAL(20, 2)) AS value
FROM order_items i JOIN purchase_orders o USING (order_id)
LEFT JOIN warehouses w ON w.warehouse_id = i.warehouse_id
WHERE o.created_at IS NOT NULL AND i.quantity > 0 AND i.price >= 0
GROUP BY i.warehouse_id, CAST(o.created_at AS DATE), w.warehouse_name
"""

CATEGORY_REVENUE_MONTHLY_SQL = """
SELECT upper(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) AS category,
       CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       sum(i.quantity) AS units, CAST(sum(i.quantity * i.price) AS DECIMAL(20, 2)) AS value,
       count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN purchase_orders o USING (order_id) JOIN products p USING (product_id)
WHERE o.created_at IS NOT NULL AND i.quantity > 0 AND i.price >= 0
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH v AS (SELECT order_id, sum(quantity * price) AS v FROM order_items
           WHERE quantity > 0 AND price >= 0 GROUP BY order_id),
c AS (SELECT o.cust_id, count(*) AS orders, sum(v.v) AS value, min(o.created_at) AS first_order,
             max(o.created_at) AS last_order
      FROM purchase_orders o LEFT JOIN v USING (order_id) GROUP BY o.cust_id)
SELECT s.cust_id, coalesce(c.orders, 0) AS orders,
       CAST(coalesce(c.value, 0) AS DECIMAL(20, 2)) AS value, c.first_order, c.last_order
FROM shoppers s LEFT JOIN c USING (cust_id)
"""
