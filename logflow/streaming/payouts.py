"""Order-dependent folds over the orders stream, and the payouts of stores as one of them.

The state of every store is a row of a keyed table, written with each batch.  A
batch that is repeated starts from the state before it, so nothing is paid twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.folds import Fold, fold_by_key
from ..plans import orders as O
from ..sources.logs import read_batched_log_stream
from .keyed import KeyedTable
from .runner import start
from .tables import read_append_table, write_batch

#: Unpaid revenue at which a store is paid.
PAYOUT_THRESHOLD = Decimal("100.00")
ORDER = ["batch", "timestamp", "partition", "offset"]
SENDS = T.StructType([T.StructField("send", T.StringType()), T.StructField("since", T.LongType())])


def payouts(threshold: Decimal = PAYOUT_THRESHOLD) -> Fold:
    """Add up a store's orders and pay all of it out whenever it reaches ``threshold``."""
    def step(state: tuple, order: tuple) -> tuple[tuple, tuple | None]:
        number, count, balance = state
        batch, amount = order
        count, balance = count + 1, balance + amount
        if balance < threshold:
            return (number, count, balance), None
        return (number + 1, 0, Decimal(0)), (number, batch, count, balance)

    return Fold((1, 0, Decimal(0)), step, "struct<payout_no: bigint, order_count: bigint, amount: decimal(28,2)>",
                "struct<payout_no: bigint, batch: bigint, order_count: bigint, amount: decimal(28,2)>")


def _states(spark: SparkSession, out_dir: str, fold: Fold, buckets: int) -> KeyedTable:
    schema = T.StructType([T.StructField("location_id", T.StringType()), T.StructField("state", spark.range(0).select(F.lit(None).cast(fold.state).alias("s")).schema["s"].dataType)])
    return KeyedTable(spark, f"{out_dir}/states", schema, ["location_id"], buckets=buckets)


def start_store_fold(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, fold: Fold, columns: tuple[str, ...] = ("batch", "final_amount"),
                     max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Fold the orders of each store in order of batch, time, partition and offset.

    Records with equal keys and payloads are sends of one order, of which the first counts;
    a digest of each is kept in ``out_dir/sends``.
    """
    states = _states(spark, out_dir, fold, buckets)
    sends = KeyedTable(spark, f"{out_dir}/sends", SENDS, ["send"], buckets=buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        digest = F.sha2(F.concat(F.coalesce(F.concat(F.length("key").cast("string"), F.lit(":"), "key"), F.lit("-")), "value"), 256)
        decoded = O.decode_orders(batch.where("value is not null")).where("reason is null and location_id is not null").withColumn("send", digest)
        first = decoded.groupBy("send").agg(F.min_by(F.struct("location_id", *ORDER, *[c for c in columns if c not in ORDER]), F.struct(*ORDER)).alias("o"))
        new = first.join(sends.read(batch_id, of=first), "send", "left_anti").persist()
        sends.write(new.select("send", F.lit(batch_id).cast("long").alias("since")), batch_id)
        orders = new.select("o.*")
        known = states.read(batch_id, of=orders).join(orders.select("location_id").distinct(), "location_id", "left_semi")
        folded = fold_by_key(orders, "location_id", ORDER, columns, fold, known).persist()
        write_batch(folded.where("emitted is not null").select("location_id", "emitted.*"), f"{out_dir}/emitted", batch_id)
        states.write(folded.where("state is not null").select("location_id", "state"), batch_id)
        folded.unpersist()
        new.unpersist()

    return start(read_batched_log_stream(spark, source_dir, max_files_per_trigger), on_batch, checkpoint_dir, "store_fold", available_now=available_now)


def read_store_fold(spark: SparkSession, out_dir: str, fold: Fold, buckets: int = 16) -> tuple[DataFrame, DataFrame]:
    """What the fold has emitted, and the state of every store."""
    kind = spark.range(0).select(F.lit(None).cast(fold.emitted).alias("e")).schema["e"].dataType
    emitted = read_append_table(spark, f"{out_dir}/emitted", T.StructType([T.StructField("location_id", T.StringType()), *kind.fields]))
    return emitted.drop("batch_id"), _states(spark, out_dir, fold, buckets).read()


def read_store_payouts(spark: SparkSession, out_dir: str, buckets: int = 16) -> DataFrame:
    """Every payout, and what each store has earned since as its next payout, without a batch."""
    paid, states = read_store_fold(spark, out_dir, payouts(), buckets)
    unpaid = states.select("location_id", "state.*").where("order_count > 0").withColumn("batch", F.lit(None).cast("long"))
    return paid.unionByName(unpaid)
