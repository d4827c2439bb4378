"""Raw rows sorted into those that the warehouse's constraints let in and those they reject.

A row gets the first outcome that applies: a required value is missing, a value rule is
broken, a parent row is unknown, the key is taken, or the row is loaded. Parents must be
loaded rows themselves, so a rejected user takes their sessions along, and these their events.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.functions import to_id, to_int, to_number, to_ts
from clicklab.operators.quality import missing_values, value_rules

OUTCOMES = ("missing_value", "broken_rule", "unknown_parent", "repeated_key", "loaded")


@dataclass(frozen=True)
class WarehouseTable:
    """A table of the warehouse: the raw table it is loaded from, its columns with the kind
    of value each holds, its primary key, and which columns refer to which raw table's key."""

    name: str
    raw: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)


# In an order that loads parents first.
WAREHOUSE_TABLES = (
    WarehouseTable("users", "shop_users", {"user_id": "id", "signup_ts": "ts", "country": "text", "device_type": "text",
                                           "is_new_user": "flag"}, ("user_id",)),
    WarehouseTable("products", "catalog_products", {"product_id": "id", "category": "text", "base_price": "number"},
                   ("product_id",)),
    WarehouseTable("sessions", "web_sessions", {"session_id": "id", "user_id": "id", "session_start_ts": "ts",
                                                "session_end_ts": "ts", "device_type": "text"},
                   ("session_id",), {"user_id": "shop_users"}),
    WarehouseTable("experiment_assignments", "experiment_assignments",
                   {"experiment_name": "text", "user_id": "id", "variant": "text", "assignment_ts": "ts"},
                   ("experiment_name", "user_id"), {"user_id": "shop_users"}),
    WarehouseTable("events", "event_log", {"event_id": "text", "event_ts": "ts", "user_id": "id", "session_id": "id",
                                           "product_id": "id", "event_type": "text", "price_paid": "number",
                                           "quantity": "count", "discount_amount": "number", "properties": "text"},
                   ("event_id",), {"user_id": "shop_users", "session_id": "web_sessions", "product_id": "catalog_products"}),
)


def _typed(df: DataFrame, column: str, kind: str) -> Column:
    read = {"id": to_id, "ts": lambda c, dtype: to_ts(c, dtype, date_only=True), "number": to_number, "count": to_int,
            "text": lambda c, dtype: F.col(c).cast("string"), "flag": lambda c, dtype: F.col(c).try_cast("boolean")}
    return read[kind](column, df.schema[column].dataType)


def check_rows(raw: DataFrame, table: WarehouseTable, loaded_keys: Mapping[str, DataFrame]) -> DataFrame:
    """A row for each raw row: ``row``, a number that is its own; ``raw``, its raw columns;
    ``outcome``, why it is rejected, or NULL if only its key is left to check; and the
    typed columns of the key. The others are typed by :func:`typed_rows` when the rows are
    loaded, so that no value is shuffled and written in two forms.

    ``loaded_keys`` holds the keys (one column ``key``, each once) of the raw tables that the
    table refers to. A NULL reference has no parent to miss; an unreadable one is unknown.
    """
    missing, broken = (sum((F.coalesce(c, F.lit(False)).cast("int") for c in rules.values()), F.lit(0)) > 0
                       for rules in (missing_values(raw, table.raw), value_rules(raw, table.raw)))
    rows = raw.select(F.struct(*raw.columns).alias("raw"),
                      F.when(missing, "missing_value").when(broken, "broken_rule").alias("outcome"),
                      *(F.col(c).isNotNull().alias(f"_refers_{c}") for c in table.parents),
                      *(_typed(raw, c, kind).alias(c) for c, kind in table.columns.items() if c in (*table.key, *table.parents)))
    orphan = F.lit(False)
    for column, parent in table.parents.items():
        known = loaded_keys[parent].select(F.col("key").alias(column), F.lit(True).alias(f"_known_{column}"))
        rows = rows.join(known, column, "left")
        orphan = orphan | (F.col(f"_refers_{column}") & F.col(f"_known_{column}").isNull())
    return rows.select(F.monotonically_increasing_id().alias("row"), "raw",
                       F.coalesce("outcome", F.when(orphan, "unknown_parent")).alias("outcome"), *table.key)


def settle_keys(checked: DataFrame, table: WarehouseTable) -> DataFrame:
    """``checked``, a written table of :func:`check_rows`, with every outcome filled in: of
    the rows left with one key, the first is loaded.

    The first rows are found by an aggregate and looked up by their own numbers, so that the
    many rows of a repeated key never meet in one task.
    """
    first = (checked.where("outcome is null").groupBy(*table.key).agg(F.min("row").alias("row"))
                    .select("row", F.lit("loaded").alias("_first")))
    return (checked.join(first, "row", "left")
                   .withColumn("outcome", F.coalesce("outcome", "_first", F.lit("repeated_key"))).drop("_first"))


def typed_rows(settled: DataFrame, table: WarehouseTable) -> DataFrame:
    """The loaded rows of :func:`settle_keys` with the table's typed columns."""
    raw = settled.where("outcome = 'loaded'").select("raw.*")
    return raw.select(*(_typed(raw, c, kind).alias(c) for c, kind in table.columns.items()))
