"""What happens within a session: which event follows which, and what a search earns.

Both first reduce the events of a session to one row per second (event times have no
finer parts) and event name, in the map tasks already. Repeated rows and floods therefore
collapse before a session is put in order, and what is ordered is bounded by its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.functions import blank_to_null, decode_properties, strip_ws, to_id

ENTRY, EXIT = "(entry)", "(exit)"


def session_event_flow(clean: DataFrame) -> DataFrame:
    """Steps between successive events of a session, per variant (NULL is a group).

    Rows that agree in user, session, instant and name are one event. Events of one instant
    run by their smallest readable id, then by name. A step from ``(entry)`` leads to the
    first event and one to ``(exit)`` from the last. ``share`` is out of all steps of the
    variant that leave the same event.

    Joining the variants, collapsing the events and ordering the sessions each hold a part
    of the rows in memory, so even parts are dealt anew between them.
    """
    visit = ["user_id", "session_id"]
    events = (clean.select(*visit, "event_ts", "event_name", to_id("event_id").alias("_id"), "variant")
                   .hint("rebalance", *visit, "event_ts")
                   .groupBy(*visit, "event_ts", "event_name")
                   .agg(F.min("_id").alias("_id"), F.min("variant").alias("variant")))
    order = Window.partitionBy(*visit).orderBy("event_ts", F.asc_nulls_last("_id"), "event_name")
    before, after = F.lag("event_name").over(order), F.lead("event_name").over(order)
    near = events.select("variant", "event_name", F.coalesce(before, F.lit(ENTRY)).alias("_before"),
                         after.isNull().alias("_last"))
    into = F.struct(F.col("_before").alias("from_event"), F.col("event_name").alias("to_event"))
    out = F.struct(F.col("event_name").alias("from_event"), F.lit(EXIT).alias("to_event"))
    steps = (near.select("variant", F.explode(F.when(F.col("_last"), F.array(into, out))
                                              .otherwise(F.array(into))).alias("step"))
                 .groupBy("variant", "step.from_event", "step.to_event")
                 .agg(F.count(F.lit(1)).alias("steps")))
    leaving = F.sum("steps").over(Window.partitionBy("variant", "from_event"))
    return steps.withColumn("share", F.col("steps") / leaving)


def search_text(properties: str = "properties") -> Column:
    """The query of a search payload, trimmed and lower-cased; NULL where the payload is not
    valid JSON or its ``query`` is missing, blank or not a text."""
    value = decode_properties(properties, "query VARIANT")["query"]
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return blank_to_null(F.lower(strip_ws(text)))


def searches_and_purchases(clean: DataFrame, spec, search_event: str = "search") -> DataFrame:
    """The rows that :func:`search_attributed_revenue` reads, with the payload parsed."""
    return (clean.where(F.col("event_name").isin(search_event, spec.purchase_event))
                 .select("user_id", "session_id", "event_ts",
                         (F.col("event_name") == search_event).alias("is_search"),
                         F.when(F.col("event_name") == search_event, search_text()).alias("query"),
                         "net_revenue"))


def search_attributed_revenue(events: DataFrame) -> DataFrame:
    """Searches, purchases and revenue per query, from :func:`searches_and_purchases`.

    A purchase counts for the latest search of its user and session at or before it; of
    searches at one instant, for the smallest query, NULL last. Purchases without such a
    search form the row with ``searched`` false.
    """
    bought = ~F.col("is_search")
    instants = (events.groupBy("user_id", "session_id", "event_ts")
                      .agg(F.max("is_search").alias("_searched"), F.min("query").alias("query"),
                           F.count_if(bought).alias("purchases"),
                           F.sum(F.when(bought, F.col("net_revenue"))).alias("revenue")))
    so_far = Window.partitionBy("user_id", "session_id").orderBy("event_ts")
    latest = F.last(F.when(F.col("_searched"), F.struct("query")), ignorenulls=True).over(so_far)
    credited = (instants.withColumn("_search", latest).where("purchases > 0")
                        .select(F.col("_search").isNotNull().alias("searched"), F.col("_search.query").alias("query"),
                                F.lit(0).cast("bigint").alias("searches"), "purchases", "revenue"))
    searches = (events.where("is_search").groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
                      .select(F.lit(True).alias("searched"), "query", "searches",
                              F.lit(0).cast("bigint").alias("purchases"), F.lit(None).cast("double").alias("revenue")))
    return (credited.unionByName(searches).groupBy("searched", "query")
                    .agg(F.sum("searches").alias("searches"), F.sum("purchases").alias("purchases"),
                         F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
