"""Jobs over the stores changelog.

The changelog keys each record by store id; a later record replaces the
store, a null value deletes it, and an invalid payload changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonstrict as J
from ..operators.tables import latest_per_key, version_intervals
from ..sources.logs import STORE_LOG, distinct_records, read_log

STORE_FIELDS = ("locationId", "address", "contactNum")
ADDRESS_FIELDS = ("addressLine1", "addressLine2", "city", "state", "zip")
#: Output names of the store attributes, in order.
STORE_COLUMNS = ("address_line1", "address_line2", "city", "state", "zip", "contact_num")


def decode_stores(log: DataFrame) -> DataFrame:
    """Decode store payloads of keyed records.

    Adds ``reason`` (null when valid), ``is_delete`` and the store columns.  A
    valid payload is one JSON object with only ``locationId``, ``address`` and
    ``contactNum``; ``address`` is absent or an object with only the five
    address fields; every field is a string or absent.  Text is kept exactly.
    """
    obj = J.as_object(J.parse(F.col("value")))
    df = log.withColumn("_obj", obj)
    o = F.col("_obj")
    loc, addr, contact = J.field(o, "locationId"), J.field(o, "address"), J.field(o, "contactNum")
    addr_obj = J.as_object(addr)
    addr_fields = [J.field(addr_obj, f) for f in ADDRESS_FIELDS]
    address_ok = J.is_absent(addr) | (addr_obj.isNotNull() & J.only_keys(addr_obj, ADDRESS_FIELDS)
                                      & _all([J.optional_string(a) for a in addr_fields]))
    reason = F.when(F.col("value").isNull(), F.lit(None)).otherwise(J.first_failure([
        ("empty", F.col("value") != F.lit("")),
        ("not_json", J.parse(F.col("value")).isNotNull()),
        ("not_object", o.isNotNull()),
        ("unknown_field", J.only_keys(o, STORE_FIELDS)),
        ("bad_location_id", J.optional_string(loc)),
        ("bad_address", address_ok),
        ("bad_contact_num", J.optional_string(contact)),
    ]))
    is_delete = F.col("value").isNull()

    def text(v: Column) -> Column:
        return F.when(~is_delete, F.try_variant_get(v, "$", "string"))

    return (df.withColumn("reason", reason)
            .withColumn("is_delete", is_delete)
            .withColumn("location_id", text(loc))
            .withColumn("address_line1", text(addr_fields[0]))
            .withColumn("address_line2", text(addr_fields[1]))
            .withColumn("city", text(addr_fields[2]))
            .withColumn("state", text(addr_fields[3]))
            .withColumn("zip", text(addr_fields[4]))
            .withColumn("contact_num", text(contact))
            .drop("_obj")
            # Metrics, and a barrier that keeps filters on ``reason`` from
            # re-parsing the payload below this projection.
            .observe("store_decode", F.count(F.lit(1)).alias("decoded"),
                     F.count(F.col("reason")).alias("rejected")))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


DECODED_COLUMNS = ("key", "partition", "offset", "timestamp", "is_delete", "location_id", *STORE_COLUMNS)


def store_versions(log: DataFrame) -> DataFrame:
    """Valid store versions and deletes of keyed records (copies not removed)."""
    return decode_stores(log.where(F.col("key").isNotNull())).where(F.col("reason").isNull())


def store_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store versions and deletes, one row per distinct keyed record."""
    log = distinct_records(read_log(spark, data_dir, STORE_LOG))
    return store_versions(log).select(*DECODED_COLUMNS)


def store_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed store records whose non-null payload is not a valid store."""
    log = distinct_records(read_log(spark, data_dir, STORE_LOG))
    keyed = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return (decode_stores(keyed).where(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "timestamp", "reason"))


def snapshot_from_versions(versions: DataFrame) -> DataFrame:
    """Current stores: the highest-offset version per key, deletes applied."""
    latest = latest_per_key(versions, ["key"], ["offset"],
                            ["timestamp", "is_delete", *STORE_COLUMNS])
    return (latest.where(~F.col("is_delete"))
            .select(F.col("key").alias("location_id"), *STORE_COLUMNS,
                    F.col("timestamp").alias("updated_at")))


def store_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current store table from the changelog."""
    return snapshot_from_versions(store_versions(read_log(spark, data_dir, STORE_LOG)))


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every store version."""
    versions = store_versions(distinct_records(read_log(spark, data_dir, STORE_LOG)))
    hist = version_intervals(versions, "key", "timestamp", "offset")
    return (hist.where(~F.col("is_delete"))
            .select(F.col("key").alias("location_id"), "partition", "offset",
                    "valid_from", "valid_to", *STORE_COLUMNS))


def store_payload(versions: DataFrame) -> DataFrame:
    """Versions with the store attributes packed as ``store`` for as-of joins."""
    return versions.withColumn("store", F.struct(F.col("is_delete"), *[F.col(c) for c in STORE_COLUMNS]))
