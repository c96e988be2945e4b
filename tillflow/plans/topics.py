"""Jobs over the topic tables: string topics and the revenue topic.

Topic values are bytes.  String topics are read as UTF-8 with ill-formed
sequences replaced (never failing the job); revenue messages are JSON
objects ``{"store_id", "window_end", "total_revenue"}`` that may be repeated
after a producer restart, incomplete, or not JSON at all.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.functions.json_fields import (
    is_absent,
    is_integral_literal,
    is_number,
    is_object,
    is_string,
    json_type,
    strict_json,
)
from tillflow.functions.event_time import event_time_ntz
from tillflow.functions.text import upper_text, utf8_text
from tillflow.plans.revenue import STORE_REVENUE_SQL, revenue_message_value, store_revenue
from tillflow.schemas import LANDING_TABLES
from tillflow.sources.tables import read_table
from tillflow.sources.topics import read_string_topics


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_messages")


# --- string topics ----------------------------------------------------------------


def scan_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every string-topic record's value as UTF-8 text, keys ignored."""
    return read_string_topics(_texts(spark, root))


def uppercase_values(records: DataFrame) -> DataFrame:
    """Upper-case each whole value (JSON keys included) with full case mapping."""
    return read_string_topics(records).withColumn("value", upper_text("value"))


def uppercase_relay(spark: SparkSession, root: str) -> DataFrame:
    """The relay's transformation applied to every record of every string topic."""
    return uppercase_values(_texts(spark, root))


def python_upper(text: str | None) -> str | None:
    """The relay's own per-message function: Python's full upper case."""
    return None if text is None else text.upper()


def map_string_values(
    records: DataFrame, fn: Callable[[str | None], str | None]
) -> DataFrame:
    """Apply a stateless user function ``str -> str`` to each value.

    The function runs in Arrow batches on the executors; nulls are passed
    through to it and its result is kept.  Built-in transforms (such as
    ``uppercase_values``) should stay on the JVM instead.
    """

    @F.pandas_udf("string")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([fn(None if v is None else v) for v in values], dtype=object)

    return read_string_topics(records).withColumn("value", apply("value"))


def map_values(spark: SparkSession, root: str, fn=python_upper) -> DataFrame:
    """A user-given text function (by default Python's upper case) applied to every string record."""
    return map_string_values(_texts(spark, root), fn)


def landing_rows(records: DataFrame, tables: dict[str, str] | None = None) -> DataFrame:
    """Records of the mapped topics with their landing table, payload unparsed."""
    tables = tables or LANDING_TABLES
    mapping = F.create_map(*[F.lit(x) for kv in tables.items() for x in kv])
    return records.where(F.col("topic").isin(list(tables))).select(
        F.try_element_at(mapping, F.col("topic")).alias("target_table"),
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("record_key"),
        utf8_text("value").alias("record_content"),
    )


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       max("timestamp") AS last_append
FROM (SELECT * FROM purchase_records UNION ALL SELECT * FROM text_messages
      UNION ALL SELECT * FROM revenue_messages)
GROUP BY 1, 2
"""


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, record count, null values and last append per topic partition."""
    tables = [read_table(spark, root, t) for t in ("purchase_records", "text_messages", "revenue_messages")]
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    union = tables[0].select(*cols)
    for t in tables[1:]:
        union = union.unionByName(t.select(*cols))
    return union.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.max("timestamp").alias("last_append"),
    )


# --- revenue topic -----------------------------------------------------------------


def _revenue_doc(records: DataFrame) -> DataFrame:
    text = utf8_text("value")
    doc = strict_json(text)
    return _with_field_types(records.select(
        "topic", "partition", "offset", "timestamp", F.col("value").alias("_raw"),
        doc.alias("_doc"),
    ))


def _with_field_types(docs: DataFrame) -> DataFrame:
    """Add the JSON type names of the document and its three fields."""
    return docs.select(
        "*",
        F.schema_of_variant("_doc").alias("_t"),
        json_type(F.col("_doc"), "$.store_id").alias("_ts"),
        json_type(F.col("_doc"), "$.window_end").alias("_tw"),
        json_type(F.col("_doc"), "$.total_revenue").alias("_tr"),
    )


def decode_revenue_messages(records: DataFrame) -> DataFrame:
    """Typed revenue rows; ``corrupt`` marks values that are not a usable object.

    A value is corrupt when it is null, empty, not JSON, JSON other than an
    object, or holds a present non-null field of the wrong type (ids and
    window ends must be strings, revenue a number).  Corrupt rows keep their
    place with null fields, so nothing is silently lost.
    """
    d = _revenue_doc(records)
    ok_type = (
        (is_absent(F.col("_ts")) | is_string(F.col("_ts")))
        & (is_absent(F.col("_tw")) | is_string(F.col("_tw")))
        & (is_absent(F.col("_tr")) | is_number(F.col("_tr")))
    )
    good = F.col("_doc").isNotNull() & F.coalesce(is_object(F.col("_t")), F.lit(False)) & ok_type
    return d.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.when(good, F.try_variant_get("_doc", "$.store_id", "string")).alias("store_id"),
        F.when(good, F.try_variant_get("_doc", "$.window_end", "string")).alias("window_end"),
        F.when(good, F.try_variant_get("_doc", "$.total_revenue", "double")).alias("total_revenue"),
        (~good).alias("corrupt"),
    )


def decode_revenue_json(spark: SparkSession, root: str) -> DataFrame:
    """Revenue messages as typed rows, with undecodable ones marked corrupt."""
    rows = decode_revenue_messages(read_table(spark, root, "revenue_messages"))
    return rows.select("partition", "offset", "store_id", "window_end", "total_revenue", "corrupt")


@F.pandas_udf(StringType())
def _float_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back to the same double (``repr``)."""
    return pd.Series([None if v is None or pd.isna(v) else repr(float(v)) for v in values], dtype=object)


# Whole numbers beyond 64 bits parse as decimals without a fraction.
_LONG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def _is_minus_zero(doc: Column, path: str) -> Column:
    """Whether a number is a negative zero, whose sign only the text keeps."""
    zero = F.try_variant_get(doc, path, "double") == 0
    return zero & F.get_json_object(F.col("_raw").cast("string"), path).startswith("-")


def _alert_field(doc: Column, path: str, type_name: Column) -> Column:
    """A JSON field as the alert shows it: text as is, numbers as written
    (whole numbers without a point stay integers), missing or null as None."""
    return (
        F.when(is_absent(type_name), F.lit("None"))
        .when(is_string(type_name), F.try_variant_get(doc, path, "string"))
        .when(is_integral_literal(type_name), F.try_variant_get(doc, path, "string"))
        .when(type_name.rlike(_LONG_INTEGER), F.try_variant_get(doc, path, "string"))
        .when(_is_minus_zero(doc, path), F.lit("-0.0"))
        .when(is_number(type_name), _float_text(F.try_variant_get(doc, path, "double")))
        .when(type_name == "BOOLEAN",
              F.when(F.try_variant_get(doc, path, "boolean"), "True").otherwise("False"))
        .otherwise(F.to_json(F.variant_get(doc, path, "variant")))
    )


def _alert_text() -> Column:
    """Three lines: store, window end and dollar revenue, as the consumer prints."""
    return F.concat(
        F.lit("Store ID:   "), _alert_field(F.col("_doc"), "$.store_id", F.col("_ts")),
        F.lit("\nTime Window: "), _alert_field(F.col("_doc"), "$.window_end", F.col("_tw")),
        F.lit("\nRevenue:     $"), _alert_field(F.col("_doc"), "$.total_revenue", F.col("_tr")),
    )


def render_alerts(records: DataFrame) -> DataFrame:
    """One readable alert per decodable revenue message; no threshold.

    The message's fields follow, null where they have another type.

    Undecodable values (null, empty, ill-formed UTF-8, invalid JSON,
    non-objects) give no alert; ``revenue_alert_rejects`` reports them.
    """
    d = _revenue_doc(records).where(
        F.is_valid_utf8(F.col("_raw").cast("string"))
        & F.coalesce(is_object(F.col("_t")), F.lit(False))
    )
    types = {"store_id": "string", "window_end": "string", "total_revenue": "double"}
    fields = [F.try_variant_get("_doc", f"$.{name}", kind).alias(name) for name, kind in types.items()]
    return d.select("partition", "offset", _alert_text().alias("alert"), *fields)


def revenue_alert_rejects(records: DataFrame) -> DataFrame:
    """Revenue messages that cannot be rendered, with the reason."""
    d = _revenue_doc(records)
    reason = (
        F.when(F.col("_raw").isNull(), "null_value")
        .when(F.length("_raw") == 0, "empty_value")
        .when(~F.is_valid_utf8(F.col("_raw").cast("string")), "invalid_utf8")
        .when(F.col("_doc").isNull(), "invalid_json")
        .when(~is_object(F.col("_t")), "not_an_object")
    )
    return d.select("topic", "partition", "offset", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def revenue_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """One readable alert per decodable revenue message, as a batch job."""
    return render_alerts(read_table(spark, root, "revenue_messages")).select("partition", "offset", "alert")


# DuckDB: revenue messages that decode to an object with string ids and a
# numeric total, as a CTE named ``ok``.
USABLE_REVENUE_DUCKDB = """
WITH p AS (SELECT "partition", "offset", "timestamp", try(json(try(decode(value)))) AS j
           FROM revenue_messages),
t AS (SELECT *, json_type(j) AS jt, json_type(j, 'store_id') AS ts, json_type(j, 'window_end') AS tw,
             json_type(j, 'total_revenue') AS tr FROM p),
ok AS (SELECT "partition", "offset", "timestamp", j ->> 'store_id' AS store_id,
              j ->> 'window_end' AS window_end, CAST(j ->> 'total_revenue' AS DOUBLE) AS total_revenue
       FROM t WHERE jt = 'OBJECT' AND ts = 'VARCHAR' AND tw = 'VARCHAR'
         AND tr IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
"""

REVENUE_TOPIC_LATEST_SQL = USABLE_REVENUE_DUCKDB + """
SELECT store_id, window_end,
       arg_max(total_revenue, ("timestamp", "partition", "offset")) AS total_revenue,
       count(*) AS versions, max("timestamp") AS published_at
FROM ok GROUP BY 1, 2
"""


def usable_revenue_messages(records: DataFrame) -> DataFrame:
    """Decoded, non-corrupt revenue messages with all three fields present."""
    return decode_revenue_messages(records).where(
        ~F.col("corrupt")
        & F.col("store_id").isNotNull()
        & F.col("window_end").isNotNull()
        & F.col("total_revenue").isNotNull()
    )


def latest_revenue(records: DataFrame) -> DataFrame:
    """The latest published total per (store, window end text).

    A producer restarted from the beginning republishes windows, sometimes
    with another total; the last publication (by append time, partition,
    offset) wins.  ``max_by`` reduces map-side, so a window republished many
    times costs no more than one published once.
    """
    msgs = usable_revenue_messages(records)
    order = F.struct("timestamp", "partition", "offset")
    return msgs.groupBy("store_id", "window_end").agg(
        F.max_by(F.struct("total_revenue", "timestamp"), order).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "store_id",
        "window_end",
        F.col("_last.total_revenue").alias("total_revenue"),
        "versions",
        F.col("_last.timestamp").alias("published_at"),
    )


def revenue_topic_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest published total of each store and window on the revenue topic."""
    return latest_revenue(read_table(spark, root, "revenue_messages"))


REVENUE_TOPIC_CONFLICTS_SQL = USABLE_REVENUE_DUCKDB + """
SELECT store_id, window_end, count(DISTINCT total_revenue) AS distinct_totals,
       min(total_revenue) AS min_total, max(total_revenue) AS max_total
FROM ok GROUP BY 1, 2 HAVING count(DISTINCT total_revenue) > 1
"""


def revenue_topic_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Store windows published more than once with different totals."""
    msgs = usable_revenue_messages(read_table(spark, root, "revenue_messages"))
    return (
        msgs.groupBy("store_id", "window_end")
        .agg(
            F.count_distinct("total_revenue").alias("distinct_totals"),
            F.min("total_revenue").alias("min_total"),
            F.max("total_revenue").alias("max_total"),
        )
        .where(F.col("distinct_totals") > 1)
    )


REVENUE_RECONCILIATION_SQL = USABLE_REVENUE_DUCKDB + """,
latest AS (SELECT store_id, window_end,
                  arg_max(total_revenue, ("timestamp", "partition", "offset")) AS total_revenue
           FROM ok GROUP BY 1, 2),
published AS (SELECT store_id, CAST(window_end AS TIMESTAMP) AS window_end, total_revenue AS published
              FROM latest
              WHERE regexp_full_match(window_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND TRY_CAST(window_end AS TIMESTAMP) IS NOT NULL),
computed AS (SELECT store_id, window_end, CAST(total_revenue AS DOUBLE) AS computed
             FROM (""" + STORE_REVENUE_SQL + """))
SELECT coalesce(c.store_id, p.store_id) AS store_id, coalesce(c.window_end, p.window_end) AS window_end,
       c.computed, p.published,
       CASE WHEN p.published IS NULL THEN 'missing_published'
            WHEN c.computed IS NULL THEN 'missing_computed'
            WHEN abs(c.computed - p.published) <= 0.005 THEN 'match' ELSE 'differs' END AS status
FROM computed AS c FULL OUTER JOIN published AS p
  ON c.store_id = p.store_id AND c.window_end = p.window_end
"""


def revenue_reconciliation(
    spark: SparkSession, root: str, tolerance: float = 0.005
) -> DataFrame:
    """Recomputed minute revenue against the latest published totals.

    Both sides are keyed by (store, window end) and joined full outer; a
    published window end that is not exact ``yyyy-MM-dd HH:mm:ss`` text has
    no key and is left out.
    """
    computed = store_revenue(spark, root).select(
        "store_id", "window_end", F.col("total_revenue").cast("double").alias("computed")
    )
    published = (
        revenue_topic_latest(spark, root)
        .select(
            "store_id",
            event_time_ntz("window_end").alias("window_end"),
            F.col("total_revenue").alias("published"),
        )
        .where(F.col("window_end").isNotNull())
    )
    both = computed.join(published, ["store_id", "window_end"], "full_outer")
    status = (
        F.when(F.col("published").isNull(), "missing_published")
        .when(F.col("computed").isNull(), "missing_computed")
        .when(F.abs(F.col("computed") - F.col("published")) <= tolerance, "match")
        .otherwise("differs")
    )
    return both.select("store_id", "window_end", "computed", "published", status.alias("status"))


def scan_multi_topic(spark: SparkSession, root: str, topics=tuple(LANDING_TABLES)) -> DataFrame:
    """Several string topics read as one table, keys and values as text."""
    return read_string_topics(_texts(spark, root), topics, with_key=True)


def revenue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for every minute revenue row computed from the sale archive.

    Each row is rendered as its revenue JSON message and formatted from
    that message, so the text is what a consumer of the revenue topic
    prints for it.
    """
    rows = store_revenue(spark, root).select(
        "store_id", "window_end", revenue_message_value().alias("_raw")
    ).withColumn("_doc", F.try_parse_json("_raw"))
    return _with_field_types(rows).select("store_id", "window_end", _alert_text().alias("alert"))
