"""The sales endpoint's data work as jobs over raw request bodies.

Each request gets exactly one outcome:

* ``accepted``: a valid sale whose quantities fit the wire's 32-bit int;
  it becomes a wire-shaped purchase and a framed Avro record on the sale
  topic;
* ``malformed``: not a valid sale (bad JSON, wrong or missing fields, no
  items, fractional quantities);
* ``rejected``: valid, but a quantity outside the 32-bit signed range, so
  it cannot be encoded.

Nothing is deduplicated: a body resent by its client is judged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import sale_json
from tillflow.functions.event_time import event_time_ntz
from tillflow.operators.avro_frames import SubjectSchemas, decode_frames, encode_frames
from tillflow.operators.partitioning import spread_for_cpu
from tillflow.operators.sequences import consecutive_pairs
from tillflow.operators.windows import windowed_sum
from tillflow.plans.avro import sale_schemas
from tillflow.schemas import MALFORMED_TOPIC, REJECTED_TOPIC, SALE_TOPIC
from tillflow.session import checkpointed, work_dir
from tillflow.sources.tables import read_table

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_requests")


def judged_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``valid``, ``errors``, ``status`` and the conformed
    purchase (meaningful for accepted requests only)."""
    doc = sale_json.parse_body(F.col("body"))
    facts = spread_for_cpu(requests).select(
        "request_id", "received_at", "body", sale_json.sale_facts(doc).alias("_f")
    )
    f = F.col("_f")
    judged = facts.withColumn("errors", sale_json.validation_errors(f)).withColumn(
        "valid", F.size("errors") == 0
    )
    judged = judged.withColumn("_items", F.when(F.col("valid"), sale_json.wire_items(f)))
    fits = F.forall(
        "_items", lambda x: (x["quantity"] >= INT32_MIN) & (x["quantity"] <= INT32_MAX)
    )
    status = F.when(~F.col("valid"), "malformed").when(fits, "accepted").otherwise("rejected")
    purchase = F.struct(
        f["user_id"].alias("user_id"),
        f["transaction_id"].alias("transaction_id"),
        f["store_id"].alias("store_id"),
        f["timestamp"].alias("timestamp"),
        sale_json.total_amount(f).cast("float").alias("total_amount"),
        F.transform(
            "_items",
            lambda x: F.struct(
                x["item_id"].alias("item_id"),
                x["price"].alias("price"),
                # Accepted quantities fit 32 bits; others become null here.
                x["quantity"].try_cast("int").alias("quantity"),
            ),
        ).alias("items"),
    )
    # ``purchase`` is a plain struct, read only for accepted rows.  Wrapping
    # it in ``when(accepted, ...)`` would make every field extraction repeat
    # the whole acceptance test, since the optimizer pushes field access
    # into the branches.
    return judged.withColumn("status", status).select(
        "request_id",
        "received_at",
        "body",
        "valid",
        "errors",
        "status",
        purchase.alias("purchase"),
    )


def validate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request body is a valid sale, with one message per failure."""
    return judged_requests(_requests(spark, root)).select("request_id", "valid", "errors")


def conformed_purchases(judged: DataFrame, *keep: str) -> DataFrame:
    """Accepted requests in wire shape: fields in wire order, numbers narrowed.

    ``judged`` is a stored table or a stream of one.  Otherwise the optimizer
    pushes the acceptance filter below the projection that walks each body
    once, and the predicate, rewritten in terms of the raw body, parses it
    again for every field it tests.
    """
    return judged.where(F.col("status") == "accepted").select("request_id", *keep, "purchase.*")


def conform_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests as wire-shaped purchases: names dropped, numbers narrowed."""
    judged = judged_requests(_requests(spark, root)).select("request_id", "status", "purchase")
    return conformed_purchases(checkpointed(judged))


def require_items(spark: SparkSession, root: str) -> DataFrame:
    """Each request's number of items and whether it has the one a sale needs.

    ``items`` is null when the body has no items array at all.
    """
    doc = sale_json.parse_body(F.col("body"))
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    return _requests(spark, root).select(
        "request_id", F.size(items).alias("items"), F.coalesce(F.size(items) >= 1, F.lit(False)).alias("has_items")
    ).withColumn("items", F.when(F.col("items") >= 0, F.col("items")))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per request with its errors, without publishing anything."""
    judged = judged_requests(_requests(spark, root))
    return ingest_outcomes(judged).select("request_id", "status", "transaction_id", "errors")


def ingest_outcomes(judged: DataFrame) -> DataFrame:
    """Each request's status and, when accepted, its transaction id (errors kept)."""
    return judged.select(
        "request_id",
        "status",
        F.when(F.col("status") == "accepted", F.col("purchase.transaction_id")).alias("transaction_id"),
        "errors",
    )


def ingest_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, malformed and rejected requests per UTC day of receipt."""
    judged = judged_requests(_requests(spark, root))
    return judged.groupBy(F.to_date("received_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def topic_rows(rows: DataFrame, topic: Column, value: Column) -> DataFrame:
    """Records of a topic, appended when their requests were received."""
    return rows.select(
        topic.alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
    )


def publish_ingest(
    judged: DataFrame, schemas: SubjectSchemas, out_dir: str
) -> dict[str, str]:
    """Write every outcome, then route bodies to their topics.

    Outcomes are written once and read back, so validation runs a single
    time however many outputs follow.  Accepted sales are encoded with the
    subject's latest schema (``latest_id`` fails before any write when the
    subject has none) and appended to the sale topic; malformed and
    rejected bodies go, unparsed, to their own topics.  Topics are folders
    of envelope rows; a file sink assigns no partition or offset.
    """
    latest = schemas.latest_id
    paths = {
        "outcomes": f"{out_dir}/outcomes",
        SALE_TOPIC: f"{out_dir}/topics/{SALE_TOPIC}",
        MALFORMED_TOPIC: f"{out_dir}/topics/{MALFORMED_TOPIC}",
        REJECTED_TOPIC: f"{out_dir}/topics/{REJECTED_TOPIC}",
    }
    judged.write.mode("overwrite").parquet(paths["outcomes"])
    stored = judged.sparkSession.read.parquet(paths["outcomes"])
    accepted = conformed_purchases(stored, "received_at")
    encoded = encode_frames(accepted, schemas.texts[latest], latest, keep=("request_id", "received_at"))
    topic_rows(encoded, F.lit(SALE_TOPIC), F.col("value")).write.mode("append").parquet(paths[SALE_TOPIC])
    for status, topic in (("malformed", MALFORMED_TOPIC), ("rejected", REJECTED_TOPIC)):
        bodies = stored.where(F.col("status") == status)
        topic_rows(bodies, F.lit(topic), F.encode("body", "UTF-8")).write.mode("append").parquet(paths[topic])
    return paths


def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    """Validate, route and publish every request; return each one's outcome."""
    judged = judged_requests(_requests(spark, root))
    paths = publish_ingest(judged, sale_schemas(spark, root), work_dir(spark, "ingest"))
    return ingest_outcomes(spark.read.parquet(paths["outcomes"])).drop("errors")


def wire_round_trip(purchases: DataFrame, schemas: SubjectSchemas) -> DataFrame:
    """Encode purchases as framed Avro and decode them again, as the sale
    topic would carry them."""
    latest = schemas.latest_id
    encoded = encode_frames(
        purchases.withColumn("partition", F.lit(None).cast("int")).withColumnRenamed("request_id", "offset"),
        schemas.texts[latest],
        latest,
    )
    envelope = encoded.select(F.lit(SALE_TOPIC).alias("topic"), "partition", "offset", "value")
    return decode_frames(envelope, schemas).withColumnRenamed("offset", "request_id")


def requests_to_revenue_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(revenue per store and minute, accepted sales without an event time)."""
    decoded = wire_round_trip(conform_purchases(spark, root), sale_schemas(spark, root))
    timed = checkpointed(
        decoded.select("request_id", "store_id", "total_amount", event_time_ntz("timestamp").alias("event_time"))
    )
    dead = timed.where(F.col("event_time").isNull()).select(
        "request_id", F.lit("event_time").alias("stage"), F.lit("bad_timestamp").alias("reason")
    )
    revenue = windowed_sum(timed.where(F.col("event_time").isNotNull()), "event_time", "1 minute")
    return revenue, dead


def requests_to_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Whole flow in batch: accepted requests to minute revenue per store.

    Accepted sales whose timestamp gives no event time are written to a
    dead-letter table before the revenue is returned.
    """
    revenue, dead = requests_to_revenue_parts(spark, root)
    dead.write.mode("overwrite").parquet(f"{work_dir(spark, 'requests-revenue')}/dead_letters")
    return revenue


RESENT_REQUESTS_SQL = """
WITH o AS (SELECT request_id, received_at, body,
                  lag(received_at) OVER w AS prev_at,
                  first_value(request_id) OVER w AS first_request_id
           FROM sale_requests WINDOW w AS (PARTITION BY body ORDER BY received_at, request_id))
SELECT request_id, first_request_id,
       (epoch_us(received_at) - epoch_us(prev_at)) / 1e6 AS seconds_after
FROM o WHERE prev_at IS NOT NULL AND received_at - prev_at <= INTERVAL 60 SECOND
"""


def resent_requests(spark: SparkSession, root: str, within_seconds: int = 60) -> DataFrame:
    """Requests repeating an earlier body (exact text) within ``within_seconds``.

    Each body's requests are ordered by (received_at, request_id) and
    scanned minute by minute with the bucket edges stitched (see
    ``consecutive_pairs``), so a body sent very often is never one task.
    The body's first request comes from a ``min`` aggregate.
    """
    reqs = _requests(spark, root).select(
        "body", F.struct("received_at", "request_id").alias("o")
    )
    pairs = consecutive_pairs(reqs, ["body"], "o", F.date_trunc("minute", "o.received_at"))
    delta = (F.unix_micros("cur.received_at") - F.unix_micros("prev.received_at")) / F.lit(1e6)
    repeats = pairs.select(
        "body", F.col("cur.request_id").alias("request_id"), delta.alias("seconds_after")
    ).where(F.col("seconds_after") <= within_seconds)
    firsts = reqs.groupBy("body").agg(F.min("o").request_id.alias("first_request_id"))
    return repeats.join(firsts, "body").select("request_id", "first_request_id", "seconds_after")


def publish_sale_topic(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest and return the records it appended to the sale topic."""
    judged = judged_requests(_requests(spark, root))
    paths = publish_ingest(judged, sale_schemas(spark, root), work_dir(spark, "sale-topic"))
    return spark.read.parquet(paths[SALE_TOPIC])
