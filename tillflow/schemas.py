"""Fixed schemas and names of the sale-event data.

Schemas are declared, never inferred: a streaming reader needs them up
front, and inference over a large table costs a full scan.
"""

from __future__ import annotations

# Item lines of a purchase on the wire and in the archive.
ITEM_DDL = "struct<item_id:string,price:float,quantity:int>"

# The archive of decoded sale events, one row per delivered record.
PURCHASE_EVENTS_DDL = (
    "transaction_id string, user_id string, store_id string, timestamp string, "
    f"total_amount float, items array<{ITEM_DDL}>, schema_id int, channel string, "
    "partition int, offset bigint, ingest_time timestamp"
)

# Raw bodies posted to the sales endpoint.
SALE_REQUESTS_DDL = "request_id bigint, received_at timestamp, body string"

# One record of a topic: the column layout of Spark's Kafka source.
TOPIC_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "key binary, value binary"
)

# One record of the dead-letter topic; headers tell where it came from.
DEAD_LETTER_DDL = "topic string, key binary, value binary, headers array<struct<key:string,value:binary>>"

# Schema registry content.
SCHEMA_VERSIONS_DDL = (
    "schema_id int, subject string, version int, schema_text string, "
    "registered_at timestamp"
)

TABLE_DDL = {
    "purchase_events": PURCHASE_EVENTS_DDL,
    "sale_requests": SALE_REQUESTS_DDL,
    "purchase_records": TOPIC_DDL,
    "text_messages": TOPIC_DDL,
    "revenue_messages": TOPIC_DDL,
    "schema_versions": SCHEMA_VERSIONS_DDL,
}

# Topic and subject names used by the pipeline.
SALE_TOPIC = "raw_sale_events_topic"
SALE_SUBJECT = "raw_sale_events_topic-value"
REVENUE_TOPIC = "store_revenue_output"
RAW_STRING_TOPIC = "poc_raw_sale_events"
MALFORMED_TOPIC = "poc_malformed_sale_events"
REJECTED_TOPIC = "poc_rejected_sale_events"
TRANSFORMED_TOPIC = "poc_transformed_sale_events"
LANDING_DEAD_LETTER_TOPIC = "snowflake-sink-dlq"

# Landing tables of the string topics: topic name -> warehouse table.
LANDING_TABLES = {
    "poc_raw_sale_events": "KAFKA_POC_RAW_SALES",
    "poc_malformed_sale_events": "KAFKA_POC_RAW_SALES_MALFORMED",
    "poc_rejected_sale_events": "KAFKA_POC_RAW_SALES_REJECTED",
}
