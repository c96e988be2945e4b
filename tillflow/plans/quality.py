"""Data-quality reports over the sale archive.

The archive holds records as delivered: a sale resent by its client appears
again at a new offset, a record delivered twice appears as an exact copy
(same partition and offset), events can arrive late or before their event
time, and store ids may be written inconsistently.  These jobs measure that
instead of hiding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz
from tillflow.operators.ranking import exact_percentiles
from tillflow.operators.sequences import consecutive_pairs, prefix_max_before
from tillflow.plans.revenue import EVENT_TIME_DUCKDB, TIMED_SALES_DUCKDB
from tillflow.sources.tables import read_table

ARCHIVE_COLUMNS = [
    "transaction_id",
    "user_id",
    "store_id",
    "timestamp",
    "total_amount",
    "items",
    "schema_id",
    "channel",
    "partition",
    "offset",
    "ingest_time",
]


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_events")


def distinct_records(purchases: DataFrame) -> DataFrame:
    """One row per delivered record: ``(partition, offset)`` copies agree
    everywhere, so any one of them stands for the record."""
    return purchases.dropDuplicates(["partition", "offset"])


# --- repeated transactions ---------------------------------------------------

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS n_rows,
       count(DISTINCT ("partition", "offset")) AS records,
       count(DISTINCT (user_id, store_id, "timestamp", total_amount, items)) AS payloads,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM purchase_events GROUP BY transaction_id HAVING count(*) > 1
"""


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids seen more than once, split into redeliveries and resends.

    ``records`` counts distinct ``(partition, offset)``: more rows than
    records means redelivered copies.  ``payloads`` counts distinct sale
    contents: more records than payloads means the client resent the sale.
    """
    p = _purchases(spark, root)
    return (
        p.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("partition", "offset")).alias("records"),
            F.count_distinct(
                F.struct("user_id", "store_id", "timestamp", "total_amount", "items")
            ).alias("payloads"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("n_rows") > 1)
    )


DEDUP_PURCHASES_SQL = """
SELECT transaction_id, user_id, store_id, "timestamp", total_amount, items, schema_id,
       channel, "partition", "offset", ingest_time
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY ingest_time, "partition", "offset") AS rn
      FROM purchase_events) WHERE rn = 1
"""


def _pick_by_order(purchases: DataFrame, pick, cols: list[str]) -> DataFrame:
    order = F.struct("ingest_time", "partition", "offset")
    row = F.struct(*[c for c in cols if c != "transaction_id"])
    return (
        purchases.groupBy("transaction_id")
        .agg(pick(row, order).alias("r"))
        .select("transaction_id", "r.*")
    )


def first_delivered(purchases: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest by (ingest_time, partition, offset).

    ``min_by`` is an ordinary aggregate, so each task reduces its share of a
    hot transaction id before the shuffle instead of ranking all of its rows
    in one window partition.
    """
    return _pick_by_order(purchases, F.min_by, ARCHIVE_COLUMNS)


def dedup_purchases(spark: SparkSession, root: str) -> DataFrame:
    """One archived row per transaction id: the first delivered."""
    return first_delivered(_purchases(spark, root))


# --- arrival: late rows, delays and offset holes -----------------------------

LATE_ROW_REPORT_SQL = f"""
WITH t AS (SELECT "partition", "offset", store_id, ingest_time,
                  {EVENT_TIME_DUCKDB} AS event_time FROM purchase_events),
r AS (SELECT DISTINCT "partition", "offset", store_id, ingest_time, event_time
      FROM t WHERE event_time IS NOT NULL),
f AS (SELECT *, max(event_time) OVER (ORDER BY ingest_time, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM r)
SELECT t."partition", t."offset", t.store_id, t.event_time, f.frontier,
       CAST(epoch(f.frontier) - epoch(t.event_time) AS BIGINT) AS lag_seconds
FROM t JOIN f USING ("partition", "offset")
WHERE f.frontier IS NOT NULL AND t.event_time < f.frontier - INTERVAL 5 SECOND
"""


def records_with_frontier(purchases: DataFrame, *columns: str, bucket: str = "1 minute") -> DataFrame:
    """Each record with an event time, its ``_copies`` and its ``frontier``.

    The frontier is the largest event time among rows delivered strictly
    before the record (by ingest time, partition, offset): what a watermark
    would have seen.  Copies of one record share their place in that order,
    so the scan runs over distinct records.  The running maximum is computed
    per ingest-time bucket and stitched across buckets (see
    ``prefix_max_before``).
    """
    timed = purchases.select(
        "partition", "offset", "ingest_time", *columns,
        event_time_ntz("timestamp").alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    records = timed.groupBy(*timed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return prefix_max_before(
        records,
        ["ingest_time", "partition", "offset"],
        "event_time",
        F.window("ingest_time", bucket).start,
    )


def late_rows(
    purchases: DataFrame, delay_seconds: int = 5, bucket: str = "1 minute"
) -> DataFrame:
    """Rows more than ``delay_seconds`` behind the event-time frontier."""
    late = records_with_frontier(purchases, "store_id", bucket=bucket).where(
        F.col("frontier").isNotNull()
        & (F.col("event_time") < F.col("frontier") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    )
    return late.select(
        "partition", "offset", "store_id", "event_time", "frontier",
        F.timestamp_diff("SECOND", F.col("event_time"), F.col("frontier")).alias("lag_seconds"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Archived sales more than 5 s behind the event-time frontier of earlier deliveries."""
    return late_rows(_purchases(spark, root))


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH t AS (SELECT "partition", "offset", ingest_time, event_time, store_id,
                  CAST(total_amount AS DOUBLE) AS amount,
                  date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
           FROM {TIMED_SALES_DUCKDB}),
r AS (SELECT DISTINCT "partition", "offset", ingest_time, event_time FROM t),
f AS (SELECT "partition", "offset",
             max(event_time) OVER (ORDER BY ingest_time, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM r),
m AS (SELECT store_id, window_end, amount,
             coalesce(window_end <= frontier - INTERVAL 5 SECOND, false) AS missed
      FROM t JOIN f USING ("partition", "offset"))
SELECT store_id, window_end, count(*) FILTER (WHERE missed) AS missed_sales,
       sum(amount) FILTER (WHERE missed) AS missed_revenue,
       sum(amount) FILTER (WHERE NOT missed) AS streamed_revenue
FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE missed) > 0
"""


def late_window_corrections(spark: SparkSession, root: str, delay_seconds: int = 5) -> DataFrame:
    """Per store and minute, the revenue of sales that came after their window
    had closed, beside the revenue that a stream with a watermark of
    ``delay_seconds`` would have published.

    A late sale whose window was still open is not missed.  Only windows that
    missed a sale are listed.
    """
    records = records_with_frontier(_purchases(spark, root), "store_id", "total_amount")
    window_end = F.date_trunc("minute", "event_time").cast("timestamp_ntz") + F.expr("INTERVAL 1 MINUTE")
    closed = F.col("window_end") <= F.col("frontier") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    amount = F.col("total_amount").cast("double") * F.col("_copies")
    missed = F.coalesce(closed, F.lit(False))
    return (
        records.withColumn("window_end", window_end)
        .groupBy("store_id", "window_end")
        .agg(
            F.sum(F.when(missed, F.col("_copies"))).alias("missed_sales"),
            F.sum(F.when(missed, amount)).alias("missed_revenue"),
            F.sum(F.when(~missed, amount)).alias("streamed_revenue"),
        )
        .where("missed_sales > 0")
    )


INGEST_DELAY_STATS_SQL = f"""
WITH d AS (SELECT "partition",
                  timezone('UTC', date_trunc('hour', timezone('UTC', ingest_time))) AS hour_start,
                  (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay
           FROM {TIMED_SALES_DUCKDB}),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition", hour_start ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY "partition", hour_start) AS n FROM d)
SELECT "partition", hour_start, max(n) AS n_rows,
       min(CASE WHEN rn >= ceil(0.5 * n) THEN delay END) AS p50,
       min(CASE WHEN rn >= ceil(0.95 * n) THEN delay END) AS p95,
       max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 10) AS over_10s,
       count(*) FILTER (WHERE delay < 0) AS negative
FROM r GROUP BY 1, 2
"""


def ingest_delays(purchases: DataFrame) -> DataFrame:
    """Event-to-broker delay per partition and ingest hour, with exact
    nearest-rank percentiles.

    A topic may have few partitions, so one (partition, hour) group can be
    large.  Counts, maxima and thresholds are plain aggregates; the
    percentiles come from ``exact_percentiles``, which sorts only the rows
    of the histogram bins that hold the wanted ranks.
    """
    delays = purchases.select(
        "partition",
        F.date_trunc("hour", "ingest_time").alias("hour_start"),
        (
            (F.unix_micros("ingest_time") - F.unix_micros(event_time_ntz("timestamp").cast("timestamp")))
            / F.lit(1_000_000.0)
        ).alias("delay"),
    ).where(F.col("delay").isNotNull())
    groups = ["partition", "hour_start"]
    summary = delays.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > 10, 1)).alias("over_10s"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative"),
    )
    ranks = exact_percentiles(delays, groups, "delay", {"p50": 0.5, "p95": 0.95})
    return ranks.join(summary, groups).select(
        *groups, "n_rows", "p50", "p95", "max_delay", "over_10s", "negative"
    )


def ingest_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Event-to-broker delay statistics per topic partition and ingest hour."""
    return ingest_delays(_purchases(spark, root))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM purchase_events),
p AS (SELECT "partition", "offset",
             lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def offset_gaps_of(records: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Holes between consecutive offsets of each topic partition.

    A partition can hold a large share of all records, so offsets are cut
    into ranges of ``2**bucket_bits`` and scanned range by range.
    """
    offsets = records.select("partition", "offset").distinct()
    pairs = consecutive_pairs(
        offsets, ["partition"], "offset", F.shiftright("offset", bucket_bits)
    )
    return pairs.where(F.col("cur") - F.col("prev") > 1).select(
        "partition",
        (F.col("prev") + 1).alias("gap_from"),
        (F.col("cur") - 1).alias("gap_to"),
        (F.col("cur") - F.col("prev") - 1).alias("missing"),
    )


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes between consecutive offsets of each partition in the archive."""
    return offset_gaps_of(_purchases(spark, root))


# --- store ids ----------------------------------------------------------------

STORE_ID_VARIANTS_SQL = r"""
WITH s AS (SELECT store_id, count(*) AS n_rows,
                  replace(lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')), '-', '_') AS canonical
           FROM purchase_events GROUP BY store_id)
SELECT store_id, canonical, n_rows FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
"""


def canonical_store_id(col: str = "store_id"):
    """Trimmed of white space, lower-cased letter by letter, with ``-`` turned
    into ``_``.

    ``lower`` treats two letters by context or as a pair: the last sigma of a
    word and the dotted capital i.  They are mapped on their own first.
    """
    trimmed = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, "-Σİ", "_σi"))


def store_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Store ids that differ from another only by case, blanks or separator."""
    ids = (
        _purchases(spark, root)
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("canonical", canonical_store_id())
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        ids.withColumn("_variants", shared)
        .where(F.col("_variants") > 1)
        .select("store_id", "canonical", "n_rows")
    )


STORE_IDLE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT store_id, event_time FROM {TIMED_SALES_DUCKDB}),
p AS (SELECT store_id, event_time,
             lag(event_time) OVER (PARTITION BY store_id ORDER BY event_time) AS prev FROM t)
SELECT store_id, prev AS gap_start, event_time AS gap_end,
       CAST(epoch(event_time) - epoch(prev) AS BIGINT) AS gap_seconds
FROM p WHERE event_time - prev > INTERVAL 15 MINUTE
"""


def store_idle_gaps(spark: SparkSession, root: str, idle_minutes: int = 15) -> DataFrame:
    """Stretches of more than ``idle_minutes`` between a store's consecutive sales.

    Only distinct event times matter, and the scan runs one store-day at a
    time, so a busy store is split into its days.
    """
    times = (
        _purchases(spark, root)
        .select("store_id", event_time_ntz("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .distinct()
    )
    pairs = consecutive_pairs(times, ["store_id"], "event_time", F.to_date("event_time"))
    gap = F.timestamp_diff("SECOND", F.col("prev"), F.col("cur"))
    return pairs.where(gap > idle_minutes * 60).select(
        "store_id",
        F.col("prev").alias("gap_start"),
        F.col("cur").alias("gap_end"),
        gap.alias("gap_seconds"),
    )
