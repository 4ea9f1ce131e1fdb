"""Declared schemas of the shop tables, topic records and derived rows."""

from __future__ import annotations

from pyspark.sql import types as T

# Shop tables, as declared by the shop's DDL (first column is the primary key).
SHOPPERS = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("cust_name", T.StringType()),
    T.StructField("cust_email", T.StringType()),
    T.StructField("cust_address", T.StringType()),
    T.StructField("cust_city", T.StringType()),
    T.StructField("cust_country", T.StringType()),
    T.StructField("cust_created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("warehouse_city", T.StringType()),
    T.StructField("warehouse_country", T.StringType()),
])

INVENTORY = T.StructType([
    T.StructField("inventory_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("cust_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

OUTBOX = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("aggregate_type", T.StringType()),
    T.StructField("aggregate_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("cust_id", T.StringType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("inventory_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("event_ts", T.TimestampNTZType()),
])

SERVICE_LOGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("line", T.StringType()),
])

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# A topic record in the row shape of Spark's Kafka source.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "inventory": INVENTORY,
    "purchase_orders": PURCHASE_ORDERS,
    "order_items": ORDER_ITEMS,
    "outbox": OUTBOX,
    "order_requests": ORDER_REQUESTS,
    "service_logs": SERVICE_LOGS,
    "event_feed": TOPIC_RECORD,
    "inventory_feed": TOPIC_RECORD,
}

# Validated fold rows: one per stock change or order item applied to a balance.
FOLD_ROW = T.StructType([
    T.StructField("inventory_id", T.StringType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("balance_after", T.LongType()),
])
