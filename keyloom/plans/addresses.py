"""Customer and address jobs: the address table from its changelog, and
customer records re-keyed by address id and enriched with the address as it
stood when each customer record arrived.

Field text follows one rule everywhere: a JSON string as is (untrimmed), a
number or boolean as its JSON text (7 and "7" both give "7"), an object or
array as compact JSON, and JSON null or a missing field as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.json import field_text, to_json_text, with_object
from keyloom.operators.joins import asof_join, lookup_join
from keyloom.operators.scan import DEFAULT_PIECE_ROWS, last_before
from keyloom.operators.tables import compact_changelog, group_counts, latest_records, snapshot_as_of, table_snapshot
from keyloom.plans.sqltext import field_text_sql, objects_sql
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

CUSTOMERS = "customer_records"
ADDRESSES = "address_changes"

ENRICHED_COLUMNS = ["seq", "key", "address_name", "address_id", "customer_name", "customer_id"]


def decoded_customers(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object, with the object as ``obj``."""
    parsed = with_object(records.where(F.col("value").isNotNull()))
    return parsed.where(F.col("obj").isNotNull())


def customer_rejects(records: DataFrame) -> DataFrame:
    parsed = with_object(records.where(F.col("value").isNotNull()))
    return (parsed.where(F.col("obj").isNull())
            .select("seq", "key", "value", F.lit("value is not a JSON object").alias("reason")))


def customer_fields(records: DataFrame) -> DataFrame:
    obj = F.col("obj")
    return decoded_customers(records).select(
        "seq",
        field_text(obj, "customer_id", F.col("value")).alias("customer_id"),
        field_text(obj, "customer_name", F.col("value")).alias("customer_name"),
        field_text(obj, "address_id", F.col("value")).alias("address_id"),
    )


def address_fields(changelog: DataFrame) -> DataFrame:
    """The changelog with ``address``: the parsed fields, null for a tombstone
    (a value that is not a JSON object gives a struct of nulls)."""
    obj = F.col("obj")
    fields = F.struct(field_text(obj, "address_id", F.col("value")).alias("address_id"),
                      field_text(obj, "address_name", F.col("value")).alias("address_name"))
    return with_object(changelog).select("seq", "key", F.when(F.col("value").isNotNull(), fields).alias("address"))


def enrich_customers(customers: DataFrame, addresses: DataFrame,
                     piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Customer records keyed by address id, each with the address it had just
    before the record's seq. The customer log's own keys are ignored."""
    stream = (customer_fields(customers).withColumnRenamed("address_id", "key")
              .where(F.col("key").isNotNull()))
    joined = asof_join(stream, address_fields(addresses), key="key", seq="seq",
                       table_value="address", out="address", piece_rows=piece_rows)
    return joined.select("seq", "key", F.col("address")["address_name"].alias("address_name"),
                         F.col("address")["address_id"].alias("address_id"),
                         "customer_name", "customer_id")


def enriched_json(enriched: DataFrame) -> DataFrame:
    """(seq, key, value) with the four enriched fields as JSON, nulls written."""
    value = to_json_text(F.struct("address_name", "address_id", "customer_name", "customer_id"))
    return enriched.select("seq", "key", value.alias("value"))


def customer_address_enrich(spark: SparkSession, source_dir: str,
                            piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    return enrich_customers(read_table(spark, source_dir, CUSTOMERS),
                            read_table(spark, source_dir, ADDRESSES), piece_rows)


def customer_address_enrich_json(spark: SparkSession, source_dir: str,
                                 piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    return enriched_json(customer_address_enrich(spark, source_dir, piece_rows))


def decode_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_fields(read_table(spark, source_dir, CUSTOMERS))


def decode_customer_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rejects(read_table(spark, source_dir, CUSTOMERS))


def address_table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live addresses: (key, value, seq) of each key's latest record."""
    return table_snapshot(read_table(spark, source_dir, ADDRESSES)).select("key", "value", "seq")


def middle_seq(log: DataFrame) -> int:
    """The midpoint of a log's seq range (a two-value aggregate)."""
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    return 0 if lo is None else (lo + hi) // 2


def address_snapshot_as_of(spark: SparkSession, source_dir: str,
                           upto_seq: int | None = None) -> DataFrame:
    """The address table once every change with seq <= ``upto_seq`` was applied
    (default: the middle of the changelog's seq range)."""
    log = read_table(spark, source_dir, ADDRESSES)
    point = middle_seq(log) if upto_seq is None else upto_seq
    return snapshot_as_of(log, point).select("key", "value", "seq")


def compact_address_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key's last change, tombstones kept, columns unchanged."""
    return compact_changelog(read_table(spark, source_dir, ADDRESSES))


def customers_per_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per current address id; addresses emptied by moves stay at 0."""
    fields = customer_fields(read_table(spark, source_dir, CUSTOMERS))
    people = fields.where(F.col("customer_id").isNotNull())
    return group_counts(people, "customer_id", "address_id").withColumnRenamed("address_id", "key")


def customer_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's latest name and address id, with the address name as it
    reads now: (customer_id, customer_name, address_id, address_name)."""
    people = latest_records(customer_fields(read_table(spark, source_dir, CUSTOMERS)), "customer_id")
    table = with_object(table_snapshot(read_table(spark, source_dir, ADDRESSES)).select("key", "value"))
    names = table.select(F.col("key").alias("address_id"), field_text(F.col("obj"), "address_name", F.col("value")).alias("address_name"))
    return (lookup_join(people, names, "address_id", "left")
            .select("customer_id", "customer_name", "address_id", "address_name"))


def repairs_ahead(addresses: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """The address changelog with ``repair`` in place of the value: after a change that left
    no readable address, the next readable one (null after a readable change).

    Each key gets an extra row before its first change, as it had no address then."""
    obj = F.col("obj")
    readable = F.struct(F.col("seq").alias("address_seq"), field_text(obj, "address_id", F.col("value")).alias("address_id"),
                        field_text(obj, "address_name", F.col("value")).alias("address_name"))
    changes = with_object(addresses.where(F.col("key").isNotNull())).select(
        "seq", "key", F.when(obj.isNotNull(), readable).alias("readable"))
    # Arrival numbers aren't negative, so -1 comes before all records.
    unset = addresses.where(F.col("key").isNotNull()).select("key").distinct().select(
        F.lit(-1).cast("bigint").alias("seq"), "key", F.lit(None).cast(changes.schema["readable"].dataType).alias("readable"))
    # In falling order of seq, the last readable change before a row is the next one in time.
    both = changes.unionByName(unset).withColumn("back", -F.col("seq"))
    ahead = last_before(both, "key", ["back"], "readable", "next", piece_rows)
    return ahead.select("seq", "key", F.when(F.col("readable").isNull(), F.col("next")).alias("repair"))


def late_address_repair(spark: SparkSession, source_dir: str, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Customer records that had no readable address when they arrived, completed
    with the first one that their address id got afterwards."""
    customers = customer_fields(read_table(spark, source_dir, CUSTOMERS)).withColumnRenamed("address_id", "key")
    joined = asof_join(customers, repairs_ahead(read_table(spark, source_dir, ADDRESSES), piece_rows),
                       table_value="repair", out="repair", piece_rows=piece_rows)
    return joined.where(F.col("repair").isNotNull()).select(
        "seq", "key", "repair.address_name", "repair.address_id", "customer_name", "customer_id", "repair.address_seq")


def stale_address_refresh(spark: SparkSession, source_dir: str, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Customers whose last enriched record shows an address that reads differently now, with the record to send again
    and the address name that was sent."""
    changes = read_table(spark, source_dir, ADDRESSES)
    people = (latest_records(customer_fields(read_table(spark, source_dir, CUSTOMERS)), "customer_id")
              .where(F.col("address_id").isNotNull()).withColumnRenamed("address_id", "key"))
    sent = asof_join(people, address_fields(changes), table_value="address", out="sent", piece_rows=piece_rows)
    both = lookup_join(sent, address_fields(table_snapshot(changes)).select("key", "address"), "key", "left")
    same = [F.col(f"sent.{c}").eqNullSafe(F.col(f"address.{c}")) for c in ("address_name", "address_id")]
    return both.where(~(same[0] & same[1])).select(
        "seq", "key", "address.address_name", "address.address_id", "customer_name", "customer_id",
        F.col("sent.address_name").alias("sent_address_name"))


def run_stale_address_refresh(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write the records to send again to an output of their own."""
    path = os.path.join(output_dir, "stale_address_refresh")
    write_table(stale_address_refresh(spark, source_dir), path)
    return path


def run_customer_directory(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "customer_directory")
    write_table(customer_directory(spark, source_dir), path)
    return path


def run_late_address_repair(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "late_address_repair")
    write_table(late_address_repair(spark, source_dir), path)
    return path


def run_customer_address_enrich(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write the enriched records keyed by address id, as columns and as keyed JSON."""
    out = {"customer_address_enrich": os.path.join(output_dir, "customer_address_enrich"),
           "customer_address_enrich_json": os.path.join(output_dir, "customer_address_enrich_json")}
    enriched = customer_address_enrich(spark, source_dir)
    write_table(enriched, out["customer_address_enrich"])
    write_table(enriched_json(spark.read.parquet(out["customer_address_enrich"])),
                out["customer_address_enrich_json"])
    return out


def run_address_table_snapshot(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "address_table_snapshot")
    write_table(address_table_snapshot(spark, source_dir), path)
    return path


def run_compact_address_changes(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write the compacted changelog to a new location; the input is not touched."""
    path = os.path.join(output_dir, "address_changes_compacted")
    write_table(compact_address_changes(spark, source_dir), path)
    return path


def run_decode_customer_records(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    out = {"customers": os.path.join(output_dir, "customers"),
           "customer_rejects": os.path.join(output_dir, "customer_rejects")}
    write_table(decode_customer_records(spark, source_dir), out["customers"])
    write_table(decode_customer_rejects(spark, source_dir), out["customer_rejects"])
    return out


# Reference result of address_table_snapshot in DuckDB.
ADDRESS_TABLE_SNAPSHOT_SQL = """
SELECT key, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM address_changes WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

# Reference result of address_snapshot_as_of in DuckDB, at the middle of the seq range.
ADDRESS_SNAPSHOT_AS_OF_SQL = """
SELECT key, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM address_changes WHERE key IS NOT NULL
    AND seq <= (SELECT (min(seq) + max(seq)) // 2 FROM address_changes))
WHERE rn = 1 AND value IS NOT NULL
"""

# Reference result of compact_address_changes in DuckDB.
COMPACT_ADDRESS_CHANGES_SQL = """
SELECT seq, key, value, timezone('UTC', log_time) AS log_time FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM address_changes WHERE key IS NOT NULL)
WHERE rn = 1
"""

_CUSTOMERS_SQL = f"""
SELECT seq, {field_text_sql('v', 'customer_id')} AS customer_id,
       {field_text_sql('v', 'customer_name')} AS customer_name,
       {field_text_sql('v', 'address_id')} AS address_id
FROM {objects_sql('customer_records')}
"""

# Reference result of decode_customer_records in DuckDB.
DECODE_CUSTOMER_RECORDS_SQL = _CUSTOMERS_SQL

# Reference result of customer_address_enrich in DuckDB, with an ASOF join.
CUSTOMER_ADDRESS_ENRICH_SQL = f"""
WITH c AS (SELECT seq, address_id AS key, customer_name, customer_id FROM ({_CUSTOMERS_SQL})
           WHERE address_id IS NOT NULL),
a AS (SELECT seq AS aseq, key AS akey, value AS avalue FROM address_changes WHERE key IS NOT NULL),
j AS (SELECT c.*, a.avalue FROM c ASOF LEFT JOIN a ON c.key = a.akey AND c.seq > a.aseq),
p AS (SELECT j.*, CASE WHEN avalue IS NOT NULL AND json_valid(avalue) THEN CAST(avalue AS JSON) END AS av FROM j),
o AS (SELECT p.*, CASE WHEN json_type(av) = 'OBJECT' THEN av END AS obj FROM p)
SELECT seq, key, {field_text_sql('obj', 'address_name')} AS address_name,
       {field_text_sql('obj', 'address_id')} AS address_id, customer_name, customer_id
FROM o
"""

# Reference result of customers_per_address in DuckDB: signed moves summed.
CUSTOMERS_PER_ADDRESS_SQL = f"""
WITH c AS (SELECT seq, customer_id, address_id FROM ({_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
l AS (SELECT *, lag(address_id) OVER (PARTITION BY customer_id ORDER BY seq) AS prev,
             row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS n FROM c),
d AS (SELECT address_id AS key, 1 AS delta FROM l WHERE address_id IS NOT NULL
      UNION ALL SELECT prev, -1 FROM l WHERE prev IS NOT NULL AND n > 1)
SELECT key, sum(delta)::BIGINT AS count FROM d GROUP BY key
"""

# Reference result of customer_address_enrich_json in DuckDB.
CUSTOMER_ADDRESS_ENRICH_JSON_SQL = f"""
SELECT seq, key, json_object('address_name', address_name, 'address_id', address_id,
                             'customer_name', customer_name, 'customer_id', customer_id)::VARCHAR AS value
FROM ({CUSTOMER_ADDRESS_ENRICH_SQL})
"""

# Reference result of customer_directory in DuckDB.
CUSTOMER_DIRECTORY_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn
           FROM ({_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
a AS (SELECT key, {field_text_sql('v', 'address_name')} AS address_name
      FROM (SELECT key, CAST(value AS JSON) AS v FROM ({ADDRESS_TABLE_SNAPSHOT_SQL}) WHERE json_valid(value))
      WHERE json_type(v) = 'OBJECT')
SELECT customer_id, customer_name, address_id, a.address_name
FROM c LEFT JOIN a ON c.address_id = a.key WHERE rn = 1
"""

# Reference result of late_address_repair in DuckDB: one ASOF join back, one ahead.
LATE_ADDRESS_REPAIR_SQL = f"""
WITH c AS (SELECT seq, address_id AS key, customer_name, customer_id FROM ({_CUSTOMERS_SQL})
           WHERE address_id IS NOT NULL),
r AS (SELECT seq AS rseq, key AS rkey, {field_text_sql('v', 'address_name')} AS address_name,
             {field_text_sql('v', 'address_id')} AS address_id
      FROM {objects_sql('address_changes')} AND key IS NOT NULL),
a AS (SELECT seq AS aseq, key AS akey, rseq IS NOT NULL AS readable
      FROM address_changes LEFT JOIN r ON seq = rseq WHERE key IS NOT NULL),
b AS (SELECT c.* FROM c ASOF LEFT JOIN a ON c.key = a.akey AND c.seq > a.aseq WHERE readable IS NOT TRUE)
SELECT seq, key, r.address_name, r.address_id, customer_name, customer_id, rseq AS address_seq
FROM b ASOF JOIN r ON b.key = r.rkey AND b.seq < r.rseq
"""

# Reference result of stale_address_refresh in DuckDB.
STALE_ADDRESS_REFRESH_SQL = f"""
WITH p AS (SELECT seq, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn
           FROM ({_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
a AS (SELECT key AS now_key, {field_text_sql('v', 'address_name')} AS now_name, {field_text_sql('v', 'address_id')} AS now_id
      FROM (SELECT key, CAST(value AS JSON) AS v FROM ({ADDRESS_TABLE_SNAPSHOT_SQL}) WHERE json_valid(value)) WHERE json_type(v) = 'OBJECT')
SELECT e.seq, e.key, now_name AS address_name, now_id AS address_id, customer_name, customer_id, e.address_name AS sent_address_name
FROM ({CUSTOMER_ADDRESS_ENRICH_SQL}) e JOIN p ON p.seq = e.seq AND rn = 1 LEFT JOIN a ON now_key = e.key
WHERE e.address_name IS DISTINCT FROM now_name OR e.address_id IS DISTINCT FROM now_id
"""
