"""Vocabularies of the order-event wire format.

These values are part of the wire format and must be spelled exactly as the
shop's services write them (including ``SUCCESSFULL``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types, each with its domain (aggregate type) and the order status it writes.
EVENT_DOMAIN = {
    "create-order": "orders",
    "reject-order": "orders",
    "completed-order": "orders",
    "success-payment": "payments",
    "failed-payment": "payments",
    "success-shipment": "shipments",
    "failed-shipment": "shipments",
}
EVENT_STATUS = {
    "create-order": "CREATED",
    "reject-order": "REJECTED",
    "completed-order": "COMPLETED",
    "success-payment": "PAYMENT_SUCCESSFULL",
    "failed-payment": "PAYMENT_FAILED",
    "success-shipment": "SHIPMENT_SUCCESSFULL",
    "failed-shipment": "SHIPMENT_FAILED",
}
# Tie-break among events at the same time: later in this list wins.
STAGE_RANK = {
    "create-order": 0,
    "success-payment": 1,
    "failed-payment": 1,
    "success-shipment": 2,
    "failed-shipment": 2,
    "reject-order": 3,
    "completed-order": 4,
}
# The eight order statuses the orders table allows.
ORDER_STATUSES = (
    "CREATED", "PAYMENT_SUCCESSFULL", "PAYMENT_FAILED", "SHIPMENT_SUCCESSFULL",
    "SHIPMENT_FAILED", "CANCELLED", "REJECTED", "COMPLETED",
)
# Order events that close an order and never touch stock.
TERMINAL_EVENTS = ("reject-order", "completed-order")
# Order events that return stock.
RELEASE_EVENTS = ("failed-payment", "failed-shipment")

# Fold outcomes.
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
INVALID = "INVALID"
RELEASED = "RELEASED"
STATE_UPDATED = "STATE_UPDATED"
SNAPSHOT_COMPLETED = "SNAPSHOT_COMPLETED"

# Topics.
INVENTORY_TOPIC = "inventory.events"
LEGACY_INVENTORY_TOPIC = "events.public.inventory"
ORDER_TOPICS = ("orders.events", "payments.events", "shipments.events")
PAYMENT_REQUEST_TOPIC = "request.payments"
REJECTED_TOPIC = "rejected.orders"
SHIPMENT_REQUEST_TOPIC = "request.shipments"
COMPLETED_TOPIC = "completed.orders"


def lookup(mapping: dict, key: Column) -> Column:
    """Exact lookup in a literal map; null for an unknown or null key."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)
