"""The seven raw-vault tables: what each takes from a staged batch.

Every loader takes a staged batch, the stored table (None for a full load) and
the columns that rank copies of one key from earliest to latest, and returns
the rows to write.  The stored table's greatest load date can be given as ``mark``.

Staging leaves all copies of one customer or order number in one partition, and
hash keys are made from that number.  So no loader shuffles the batch again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from vaultline.functions.hashing import hash_key
from vaultline.operators import vault

VERSION_ORDER = ("load_date", "extracted_at")


def hub_customer(customers: DataFrame, target: DataFrame | None = None,
                 order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_hub(customers, "customer_pk", ["customer_id"], target, order, mark=mark, dealt_by=["customer_id"])


def hub_order(orders: DataFrame, target: DataFrame | None = None,
              order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_hub(orders, "order_pk", ["order_id"], target, order, mark=mark, dealt_by=["order_id"])


def link_customer_order(orders: DataFrame, target: DataFrame | None = None,
                        order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    pk = "link_customer_order_pk"
    if pk not in orders.columns:
        orders = orders.withColumn(pk, hash_key(["order_pk", "customer_pk"], "record_source"))
    return vault.load_link(orders, pk, ["order_pk", "customer_pk"], target, order, mark=mark, dealt_by=["order_id"])


def sat_customer_invar(customers: DataFrame, target: DataFrame | None = None,
                       order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_satellite(customers, "customer_pk", "hashdiff_invar", ["customer_name", "mkt_segment"],
                                target, order, mark=mark, dealt_by=["customer_id"])


def sat_customer_var(customers: DataFrame, target: DataFrame | None = None,
                     order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_satellite(customers.withColumnRenamed("account_balance", "acct_balance"), "customer_pk",
                                "hashdiff_var", ["customer_address", "customer_phone", "acct_balance"],
                                target, order, mark=mark, dealt_by=["customer_id"])


def sat_order_details(orders: DataFrame, target: DataFrame | None = None,
                      order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_satellite(orders, "order_pk", "hashdiff_details",
                                ["order_date", "order_priority", "ship_priority", "clerk", "total_price",
                                 "order_comment"], target, order, mark=mark, dealt_by=["order_id"])


def sat_order_status(orders: DataFrame, target: DataFrame | None = None,
                     order: Sequence[str] = VERSION_ORDER, mark: dt.date | None = None) -> DataFrame:
    return vault.load_satellite(orders, "order_pk", "hashdiff_status", ["order_status"],
                                target, order, mark=mark, dealt_by=["order_id"])


# Each table's staged input and loader, in load order.
LOADERS = {
    "hub_customer": ("customers", hub_customer),
    "hub_order": ("orders", hub_order),
    "link_customer_order": ("orders", link_customer_order),
    "sat_customer_invar": ("customers", sat_customer_invar),
    "sat_customer_var": ("customers", sat_customer_var),
    "sat_order_details": ("orders", sat_order_details),
    "sat_order_status": ("orders", sat_order_status),
}

# Key and hashdiff of each satellite, for its table of current versions.
SATELLITE_KEYS = {"sat_customer_invar": "customer_pk", "sat_customer_var": "customer_pk", "sat_order_details": "order_pk",
                  "sat_order_status": "order_pk"}
