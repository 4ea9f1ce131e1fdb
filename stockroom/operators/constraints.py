"""Table constraints as DataFrame checks: row rules, foreign keys, unique keys.

Row rules are evaluated as one array of broken-rule names per row, so every
rule of a table costs one pass. Foreign keys are anti-joins. Unique keys
keep the first row in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import vocab

# Column rules per table, in the order they are reported.
REQUIRED = {
    "shoppers": ["cust_id", "cust_name", "cust_email"],
    "products": ["product_id", "product_name", "category", "price"],
    "warehouses": ["warehouse_id", "warehouse_name", "warehouse_city", "warehouse_country"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity"],
    "purchase_orders": ["order_id", "cust_id", "order_status"],
    "order_items": ["order_item_id", "order_id", "product_id", "warehouse_id", "quantity", "price"],
}
# Names, emails, cities, countries and categories hold at most 100 characters.
MAX_LENGTH = 100
BOUNDED_TEXT = {
    "shoppers": ["cust_name", "cust_email", "cust_city", "cust_country"],
    "products": ["product_name", "category"],
    "warehouses": ["warehouse_name", "warehouse_city", "warehouse_country"],
}
# The six declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("inventory", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_orders", "cust_id", "shoppers", "cust_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "warehouse_id", "warehouses", "warehouse_id"),
]
PRIMARY_KEY = {
    "shoppers": "cust_id", "products": "product_id", "warehouses": "warehouse_id",
    "inventory": "inventory_id", "purchase_orders": "order_id", "order_items": "order_item_id",
}
UNIQUE = {
    "shoppers": [["cust_id"], ["cust_email"]],
    "products": [["product_id"]],
    "warehouses": [["warehouse_id"]],
    "inventory": [["inventory_id"], ["product_id", "warehouse_id"]],
    "purchase_orders": [["order_id"]],
    "order_items": [["order_item_id"]],
}
# Order in which the checked load tests foreign keys, first broken one reported.
LOAD_FK_ORDER = [
    ("inventory", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_orders", "cust_id", "shoppers", "cust_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
]
LOAD_ORDER = ["shoppers", "products", "warehouses", "inventory", "purchase_orders", "order_items"]


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken condition) pairs for one table, in reporting order."""
    rules: list[tuple[str, Column]] = []
    for c in REQUIRED.get(table, []):
        rules.append((f"{c}:null", F.col(c).isNull()))
    for c in BOUNDED_TEXT.get(table, []):
        rules.append((f"{c}:length", F.coalesce(F.char_length(c) > MAX_LENGTH, F.lit(False))))
    if table == "purchase_orders":
        rules.append(("order_status:allowed", F.col("order_status").isNotNull()
                      & ~F.col("order_status").isin(*vocab.ORDER_STATUSES)))
    if table == "order_items":
        rules.append(("quantity:range", F.coalesce(F.col("quantity") <= 0, F.lit(False))))
        rules.append(("price:range", F.coalesce(F.col("price") < 0, F.lit(False))))
    return rules


def broken_rules(table: str) -> Column:
    """Array of the names of every rule the row breaks (empty when none)."""
    rules = row_rules(table)
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())


def first_broken_rule(table: str) -> Column:
    rules = row_rules(table)
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def later_duplicates(df: DataFrame, key: Sequence[str], first_col: str) -> DataFrame:
    """Rows repeating a key value already held by an earlier row in file order.

    Adds ``first_key`` (the first row's ``first_col``). Rows with a null in
    the key never conflict. ``df`` needs ``file_pos``.
    """
    keyed = df.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False)) \
        if len(key) > 1 else df.where(F.col(key[0]).isNotNull())
    firsts = keyed.groupBy(*key).agg(
        F.min("file_pos").alias("_first_pos"),
        F.min_by(first_col, "file_pos").alias("first_key"))
    return keyed.join(firsts, list(key)).where(F.col("file_pos") != F.col("_first_pos")) \
        .drop("_first_pos")


def first_wins(df: DataFrame, keys: Sequence[Sequence[str]]) -> tuple[DataFrame, DataFrame]:
    """Accept rows in file order, refusing a row that repeats any key of an accepted row.

    Returns (accepted, refused) where refused has ``reason`` ``<cols>:unique``.
    This equals loading the rows one at a time: a refused row never blocks a
    later one. It runs in rounds; each round refuses rows that repeat a key of
    an accepted row and accepts rows that come first, among those still
    open, in every one of their keys. The earliest open row is always
    accepted, so the rounds end; with no chained conflicts one round does.
    """
    from stockroom.session import materialize

    open_rows = df
    accepted_parts: list[DataFrame] = []
    refused_parts: list[DataFrame] = []
    while True:
        open_rows = materialize(open_rows)
        if open_rows.isEmpty():
            break
        flags = open_rows
        for i, key in enumerate(keys):
            not_null = F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False) \
                if len(key) > 1 else F.col(key[0]).isNotNull()
            firsts = (open_rows.where(not_null).groupBy(*key)
                      .agg(F.min("file_pos").alias(f"_first{i}")))
            flags = flags.join(firsts, list(key), "left")
        accepted_now = F.lit(True)
        for i, _ in enumerate(keys):
            accepted_now = accepted_now & (F.col(f"_first{i}").isNull()
                                           | (F.col(f"_first{i}") == F.col("file_pos")))
        helper = [f"_first{i}" for i in range(len(keys))]
        flags = materialize(flags.withColumn("_acc", accepted_now))
        acc = flags.where("_acc").drop("_acc", *helper)
        accepted_parts.append(acc)
        rest = flags.where(~F.col("_acc")).drop("_acc", *helper)
        # Rows repeating a key of a row just accepted are refused for that key.
        reason = F.lit(None).cast("string")
        for key in reversed(keys):
            hit = (acc.select(*key, F.lit(True).alias("_hit"))
                   .dropDuplicates(list(key)))
            rest = rest.join(hit, list(key), "left").withColumnRenamed("_hit", f"_hit_{'_'.join(key)}")
        for key in reversed(keys):
            reason = F.when(F.col(f"_hit_{'_'.join(key)}").isNotNull(),
                            F.lit(f"{'+'.join(key)}:unique")).otherwise(reason)
        rest = rest.withColumn("reason", reason)
        hits = [f"_hit_{'_'.join(k)}" for k in keys]
        refused_parts.append(rest.where(F.col("reason").isNotNull()).drop(*hits))
        open_rows = rest.where(F.col("reason").isNull()).drop("reason", *hits)
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.schema)
    accepted = empty
    for part in accepted_parts:
        accepted = accepted.unionByName(part)
    refused = empty.withColumn("reason", F.lit(None).cast("string"))
    for part in refused_parts:
        refused = refused.unionByName(part)
    return accepted, refused
