"""The customer and order warehouse: which tables, from what, in which order.

A load writes seed, raw vault, business vault and marts in that order.  Each raw
table stages those columns of the batch that it needs, which moves less data than
to store the staged batch; every later table reads the stored tables it depends on.  That keeps plans short (each layer
starts from files, not from the lineage of the one before), and it makes a
rerun after a stop complete the work: a table that holds the batch is left
alone, and one whose write was lost derives its rows from what is stored upstream.

Initial loads overwrite every table.  Incremental loads append to hubs,
link, satellites, PIT and fact, merge the effectivity table and rebuild the
seed and the dimensions.  The last batch can be undone, any one table can be
refreshed by its name, given customers can be erased, and a checked load builds
nothing on a table that failed its column checks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline import LOW_DATE
from vaultline.functions.dates import run_timestamp
from vaultline.functions.hashing import binary_hashes, hash_diff, text_hashes
from vaultline.operators import marts, quality, vault
from vaultline.operators.merge import reject_repeated_keys
from vaultline.plans import raw_vault
from vaultline.plans.current import current_versions
from vaultline.plans.staging import seed_load
from vaultline.sources.store import TableStore

RAW_VAULT = list(raw_vault.LOADERS)
BUSINESS_VAULT = ["sat_customer_business", "sat_eff_customer_order", "pit_customer"]
MARTS = ["dim_customer", "dim_date", "dim_product", "fct_orders"]
TABLES = ["customer_marketing", *RAW_VAULT, *BUSINESS_VAULT, *MARTS]
# Tables that every load builds anew; the others grow with each batch.
REBUILT = ["customer_marketing", "dim_customer", "dim_date", "dim_product"]
INCREMENTAL = [t for t in TABLES if t not in REBUILT]
EFFECTIVITY = "sat_eff_customer_order"
# Customers whose data was erased, so that later loads leave them out.
ERASED = "erased_customers"
# Date column of each incremental table whose greatest value is its high-water mark.
MARKS = {name: "load_date" for name in INCREMENTAL} | {
    EFFECTIVITY: "start_date", "pit_customer": "as_of_date", "fct_orders": "order_date"}

# Column checks declared for the stored tables.
NOT_NULL_CHECKS = {
    "hub_customer": ["customer_pk", "customer_id", "record_source"],
    "hub_order": ["order_pk", "order_id", "record_source"],
    "link_customer_order": ["link_customer_order_pk", "order_pk", "customer_pk", "record_source"],
    "sat_customer_invar": ["customer_pk", "load_date", "hashdiff"],
    "sat_customer_var": ["customer_pk", "load_date", "hashdiff"],
    "sat_order_details": ["order_pk", "load_date", "hashdiff"],
    "sat_order_status": ["order_pk", "load_date", "hashdiff"],
    "sat_customer_business": ["customer_pk", "load_date", "hashdiff_biz"],
    "sat_eff_customer_order": ["link_customer_order_pk", "start_date", "end_date", "is_current"],
    "pit_customer": ["customer_pk", "as_of_date", "sat_invar_load_date", "sat_var_load_date",
                     "sat_biz_load_date"],
    "dim_customer": ["customer_pk", "customer_id"],
    "fct_orders": ["order_pk", "customer_pk", "order_date"],
}
UNIQUE_CHECKS = {
    "hub_customer": ["customer_pk"],
    "hub_order": ["order_pk"],
    "link_customer_order": ["link_customer_order_pk"],
    "dim_customer": ["customer_pk"],
    "fct_orders": ["order_pk"],
}

PIT_POINTERS = {
    "sat_invar_load_date": "sat_customer_invar",
    "sat_var_load_date": "sat_customer_var",
    "sat_biz_load_date": "sat_customer_business",
}

# The tables whose failed checks keep another table from being built.
BUILT_ON = {
    "sat_customer_business": ["sat_customer_var"],
    "sat_eff_customer_order": ["link_customer_order"],
    "pit_customer": ["hub_customer", *PIT_POINTERS.values()],
    "dim_customer": ["pit_customer", "hub_customer", *PIT_POINTERS.values()],
    "fct_orders": ["link_customer_order", "sat_order_details", "sat_order_status"],
}


@dataclass
class Sources:
    """What one load reads.

    ``customers`` and ``orders`` are staged batches (see ``plans.staging``);
    ``products`` holds (part_id, l_extendedprice) rows of every line as it
    stands, since line items bypass the vault; ``marketing`` is the raw
    marketing list, reloaded on every run.  ``batch`` names the batch, so that
    loading it again changes nothing and it can be undone.
    """

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    marketing: DataFrame
    batch: str = ""


@dataclass
class WarehouseConfig:
    """Per-warehouse settings.

    ``version_order`` ranks copies of one key from earliest to latest; feeds
    rank by load date, then extraction time.  ``calendar`` is the date range
    of ``dim_date``, end excluded.
    """

    version_order: tuple[str, ...] = ("load_date", "extracted_at")
    calendar: tuple[str, str] = ("1990-01-01", "2000-01-01")


@dataclass
class Warehouse:
    """Loads the warehouse into a ``TableStore``."""

    store: TableStore
    config: WarehouseConfig = field(default_factory=WarehouseConfig)

    def load_mode(self) -> str:
        """'initial' when the customer hub is missing or empty, else 'incremental'.

        Any other failure while probing propagates instead of forcing a
        rebuild.
        """
        hub = self.store.find("hub_customer")
        if hub is None or hub.isEmpty():
            return "initial"
        return "incremental"

    def load(self, sources: Sources, mode: str | None = None,
             at: dt.datetime | None = None) -> DataFrame:
        """Runs one load and returns (table_name, row_count) of every stored table."""
        mode = mode or self.load_mode()
        if mode not in ("initial", "incremental"):
            raise ValueError(f"unknown load mode {mode!r}")
        at = at or dt.datetime.now(dt.timezone.utc)
        batch = self._without_erased(sources)
        for name in TABLES:
            self.write(name, batch, mode == "incremental", at)
        return self.row_counts()

    def write(self, name: str, sources: Sources, incremental: bool, at: dt.datetime) -> None:
        """Loads one table, from the sources and the stored tables it depends on.

        An incremental table that holds the batch already is left as it is.
        """
        store = self.store
        if not incremental or name in REBUILT or not store.exists(name):
            rows = self._rows(name, sources, False, at)
            if name == EFFECTIVITY:
                replace_intervals(store, rows, sources.batch)
            else:
                store.replace(name, rows, sources.batch)
        elif store.holds(name, sources.batch):
            return
        elif name == EFFECTIVITY:
            merge_intervals(store, self._rows(name, sources, True, at), sources.batch)
        else:
            store.append(name, self._rows(name, sources, True, at), sources.batch)

    def undo(self, batch: str) -> DataFrame:
        """Takes the last loaded batch out of every table; returns their row counts.

        Tables get back what they held before, so nothing is loaded again.  A
        batch that no table holds changes nothing.
        """
        for name in reversed(TABLES):
            self.store.undo(name, batch)
        return self.row_counts()

    def _without_erased(self, sources: Sources) -> Sources:
        erased = self.store.find(ERASED)
        if erased is None:
            return sources
        return replace(sources, **{kind: getattr(sources, kind).join(erased, "customer_id", "left_anti")
                                   for kind in ("customers", "marketing")})

    def erase(self, customers: DataFrame, at: dt.datetime | None = None) -> dict[str, int]:
        """Erases the personal data of ``customers`` (customer_id); returns the rows erased from each table.

        Their hub keys and orders stay, so orders still count.  Their names,
        addresses and marketing entries go from every table, and the copies of
        tables that this replaces are removed.  Later loads leave them out.  The
        history of a table ends here: earlier batches can't be undone any more.
        """
        store, before = self.store, {t: self.store.row_count(t) for t in TABLES}
        ids = customers.select(F.col("customer_id").cast("long")).where("customer_id is not null")
        known = store.find(ERASED)
        erased = store.replace(ERASED, (ids if known is None else ids.union(known)).distinct())
        keys = store.read("hub_customer").join(erased, "customer_id", "left_semi").select("customer_pk")
        for name in ["customer_marketing", *PIT_POINTERS.values()]:
            key = "customer_id" if name == "customer_marketing" else "customer_pk"
            left_out = erased if name == "customer_marketing" else keys
            store.replace(name, store.read(name).join(left_out, key, "left_anti").select(store.read(name).columns))
        pit, low = store.read("pit_customer"), F.lit(LOW_DATE).cast("date")
        nothing = keys.select("customer_pk", low.alias("as_of_date"), *[low.alias(p) for p in PIT_POINTERS],
                              run_timestamp(at).alias("pit_load_date"))
        store.replace("pit_customer", pit.join(keys, "customer_pk", "left_anti").select(pit.columns).unionByName(nothing))
        store.replace("dim_customer", self._rows("dim_customer", None, False, at))
        for name in ["customer_marketing", *PIT_POINTERS.values(), "pit_customer", "dim_customer"]:
            if store.exists(f"{name}_current"):
                current_versions(store, name, ["customer_pk"], "hashdiff_biz" if "business" in name else "hashdiff")
                store.free_replaced(f"{name}_current")
            store.free_replaced(name)
        return {t: before[t] - store.row_count(t) for t in TABLES}

    def refresh(self, name: str, sources: Sources, at: dt.datetime | None = None) -> DataFrame:
        """Discards one table's rows and rebuilds it in full; returns the stored table.

        ``sources`` must hold all that ever landed.  Tables of the business
        vault and marts are rebuilt from the stored tables as they stand, so
        refresh those first where they are outdated too.
        """
        if name not in TABLES:
            raise ValueError(f"unknown table {name!r}")
        self.write(name, sources, False, at or dt.datetime.now(dt.timezone.utc))
        return self.store.read(name)

    def load_checked(self, sources: Sources, at: dt.datetime | None = None) -> dict[str, int | None]:
        """An initial load that checks each table before building those that read it.

        Returns the number of failures per table.  A table that reads a failed
        one, directly or through others, is not built: it gets None, and its
        earlier stored copy stays.
        """
        at = at or dt.datetime.now(dt.timezone.utc)
        failures: dict[str, int | None] = {}
        batch = self._without_erased(sources)
        for name in TABLES:
            if any(failures[t] != 0 for t in BUILT_ON.get(name, [])):
                failures[name] = None
                continue
            self.write(name, batch, False, at)
            failures[name] = self.check_report([name]).agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
        return failures

    def check_report(self, tables: list[str] = TABLES) -> DataFrame:
        """table_name, column_name, check_name and failures of every column check of ``tables``.

        NULLs were counted while the tables were written; only unique checks read them.
        """
        counted = [(t, c, "not_null", self.store.null_count(t, c)) for t in tables for c in NOT_NULL_CHECKS.get(t, [])]
        report = self.store.spark.createDataFrame(
            counted, "table_name string, column_name string, check_name string, failures bigint")
        unique = {t: UNIQUE_CHECKS[t] for t in tables if t in UNIQUE_CHECKS}
        return report.unionByName(quality.check_suite({t: binary_hashes(self.store.read(t)) for t in unique}, {}, unique)) if unique else report

    def _rows(self, name: str, sources: Sources, incremental: bool, at: dt.datetime | None) -> DataFrame:
        """What a load writes to a table: all its rows, or those that the stored table lacks."""
        return text_hashes(self._binary_rows(name, sources, incremental, at))

    def _binary_rows(self, name: str, sources: Sources, incremental: bool, at: dt.datetime | None) -> DataFrame:
        """The rows of ``_rows`` with binary hash keys, in which form they are joined and shuffled."""
        read, target, mark = lambda table: binary_hashes(self.store.read(table)), None, None
        if incremental:
            mark = self.store.mark(name, MARKS[name])
            if name in raw_vault.SATELLITE_KEYS:
                target = current_versions(self.store, name, [raw_vault.SATELLITE_KEYS[name]])
            elif name == "sat_customer_business":
                target = current_versions(self.store, name, ["customer_pk"], "hashdiff_biz")
            else:
                target = open_intervals(self.store) if name == EFFECTIVITY else self.store.read(name)
            target = binary_hashes(target)
        if name in raw_vault.LOADERS:
            kind, loader = raw_vault.LOADERS[name]
            return loader(binary_hashes(getattr(sources, kind)), target, self.config.version_order, mark)
        match name:
            case "customer_marketing":
                return seed_load(sources.marketing)
            case "sat_customer_business":
                return business_satellite(read("sat_customer_var"), read("hub_customer"),
                                          read("customer_marketing"), target, mark)
            case "sat_eff_customer_order":
                return vault.load_effectivity(read("link_customer_order"), "link_customer_order_pk", target, at, mark)
            case "pit_customer":
                return vault.load_pit(read("hub_customer"), {p: read(t) for p, t in PIT_POINTERS.items()},
                                      "customer_pk", target, at, mark=mark)
            case "dim_customer":
                return marts.dim_customer(read("pit_customer"), read("hub_customer"), read("sat_customer_invar"),
                                          read("sat_customer_var"), read("sat_customer_business"))
            case "dim_date":
                return marts.dim_date(self.store.spark, *self.config.calendar)
            case "dim_product":
                return marts.measure_stats(sources.products, "part_id", "l_extendedprice")
            case "fct_orders":
                return marts.fct_orders(read("link_customer_order"), read("sat_order_details"),
                                        read("sat_order_status"), target, mark)
        raise ValueError(f"unknown table {name!r}")

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of every stored table, as observed when it was written."""
        return self.store.spark.createDataFrame([(t, self.store.row_count(t)) for t in TABLES],
                                                "table_name string, row_count bigint")

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.store.read(t) for t in TABLES}


def open_intervals(store: TableStore) -> DataFrame:
    """The stored validity intervals without an end, from the folders that hold them."""
    version = store.version(EFFECTIVITY)
    return store.read_parts(EFFECTIVITY, version.schema, [p for p in version.parts if p.label == "open"])


def replace_intervals(store: TableStore, intervals: DataFrame, batch: str = "") -> DataFrame:
    """Stores all validity intervals, closed and open ones in folders of their own, and returns the table."""
    intervals = intervals.persist()
    try:
        return store.change(EFFECTIVITY, [(intervals.where("not is_current"), "closed"),
                                          (intervals.where("is_current"), "open")], batch, lambda part: True, intervals.schema)
    finally:
        intervals.unpersist()


def merge_intervals(store: TableStore, changes: DataFrame, batch: str = "") -> DataFrame:
    """Merges changed validity intervals into the stored effectivity table and returns it.

    Only open intervals ever change.  Where a change ends some, the open ones are
    written anew without them; where it does not, it is appended.  Closed
    intervals are never rewritten, and without changes nothing is.
    """
    keys = ["link_customer_order_pk", "start_date"]
    changes = store.replace(f"{EFFECTIVITY}_changes", changes)
    if not store.row_count(f"{EFFECTIVITY}_changes"):
        return store.read(EFFECTIVITY)
    reject_repeated_keys(changes, keys)
    closed, still_open, stored = changes.where("not is_current"), changes.where("is_current"), open_intervals(store)
    if stored.join(changes, keys, "left_semi").isEmpty():
        frames, drops = [(closed, "closed"), (still_open, "open")], lambda part: False
    else:
        kept = stored.join(changes, keys, "left_anti").select(stored.columns)
        frames = [(closed, "closed"), (kept.unionByName(still_open), "open")]
        drops = lambda part: part.label == "open"
    store.change(EFFECTIVITY, frames, batch, drops)
    return store.read(EFFECTIVITY)


def business_satellite(sat_var: DataFrame, hub: DataFrame, marketing: DataFrame,
                       target: DataFrame | None = None, mark: dt.date | None = None) -> DataFrame:
    """Address-and-balance versions combined with the marketing group and VIP flag.

    Versions are resolved to the business key through the hub, then looked
    up in the marketing list (customers not on it get NULLs).  One row per
    distinct business version at its earliest date, so phone-only changes
    add nothing.  Spark broadcasts the list if its files are small enough.
    """
    # The list is looked up for each customer, not for each version; versions are shuffled by customer only.
    customers = hub.select("customer_pk", "customer_id").join(marketing, "customer_id", "left")
    diff = hash_diff(["customer_address", "acct_balance", "marketing_group", "vip_status"])
    rows = (sat_var.join(customers, "customer_pk", "left")
            .withColumn("hashdiff_biz", F.unhex(diff) if dict(sat_var.dtypes)["customer_pk"] == "binary" else diff)
            .withColumnRenamed("hashdiff", "hashdiff_var"))
    versions = vault.load_satellite(rows, "customer_pk", "hashdiff_biz",
                                    ["customer_address", "acct_balance", "marketing_group", "vip_status"],
                                    target, ("load_date", "hashdiff_var"), "hashdiff_biz", mark)
    return versions.select("customer_pk", "load_date", "record_source", "customer_address", "acct_balance",
                           "marketing_group", "vip_status", "hashdiff_biz")
