"""tillflow: retail sale-event analytics as PySpark DataFrame jobs.

The package turns raw sale requests, Avro sale topics, string topics and the
archive of decoded purchases into validated, encoded, aggregated and landed
tables. Every public job is a function from DataFrames (or a table folder) to
a DataFrame, so the same code runs as a batch backfill or inside a Structured
Streaming query.

Subpackages:

* ``sources``   readers for the archive, request and topic tables, plus the
  string-topic and start-position logic of stream readers.
* ``functions`` column expressions: event time, UTF-8 text, sale-JSON
  validation and the Avro binary codec used inside Arrow batches.
* ``operators`` reusable DataFrame operators: windowed revenue, ranking,
  latest-per-key, sketches, basket mining and Avro frame encode/decode.
* ``plans``     the named batch jobs over a folder of tables.
* ``streaming`` the streaming jobs: revenue with a watermark, the upper-case
  relay, landing with dead letters, deduplication and restart handling.
"""

from tillflow.session import build_session, ensure_conventions, work_dir

__all__ = ["build_session", "ensure_conventions", "work_dir"]
