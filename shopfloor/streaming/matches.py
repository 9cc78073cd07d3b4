"""New sales with their claims, matched while both feeds arrive.

One stream reads both feeds. Each micro-batch loads its sale lines first, then its claims
together with all that still wait for their sale, so a match shows as soon as the later of
the two is accepted. Sales and claims are kept in the tables they are loaded into and not in
the stream's state: no watermark ends the wait of a claim, and a restart finds what is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.plans.loads import (
    APPEND_CLAIMS_CHECKED_SQL,
    INGEST_SALE_FEED_SQL,
    LoadTarget,
    claim_target,
    load_claim_lines,
    load_sale_lines,
    parent_sales,
    sale_target,
)
from shopfloor.sources.feeds import stream_feed
from shopfloor.sources.tables import RetailTables, read_retail_tables
from shopfloor.storage import checkpoint_root, run_id
from shopfloor.streaming.ingest import close_claim_feed, epoch_prefix, feed_landing


def start_joint_ingest(
    spark: SparkSession,
    tables: RetailTables,
    sale_landing: str,
    claim_landing: str,
    sales: LoadTarget,
    claims: LoadTarget,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start one stream that loads both feeds; either may run ahead of the other."""
    sales.index_keys(spark, tables.sales)
    claims.index_keys(spark, tables.claims)

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        epoch = epoch_prefix(spark, checkpoint, epoch_id)
        if not sales.has_committed(spark, epoch):
            lines = batch.where("sale IS NOT NULL").select("sale.*")
            if not lines.isEmpty():
                load_sale_lines(spark, tables, lines, sales, load=epoch + run_id(), skip_loaded_batches=False)
        if not claims.has_committed(spark, epoch):
            lines = batch.where("claim IS NOT NULL").select("claim.*").unionByName(claims.pending(spark))
            if not lines.isEmpty():
                load_claim_lines(
                    spark, tables, lines, claims, parent_sales(spark, tables, sales), load=epoch + run_id(),
                    skip_loaded_batches=False, wait_for_sales=True,
                )

    sale_lines = stream_feed(spark, sale_landing, "sale_feed", files_per_trigger).select(F.struct("*").alias("sale"))
    claim_lines = stream_feed(spark, claim_landing, "claim_feed", files_per_trigger).select(F.struct("*").alias("claim"))
    both = sale_lines.unionByName(claim_lines, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(load_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_with_claims(spark: SparkSession, sales: LoadTarget, claims: LoadTarget) -> DataFrame:
    """Every sale loaded so far with each of its claims; one row without a claim where it has none."""
    return (
        sales.rows(spark)
        .join(claims.rows(spark), "sale_id", "left")
        .select(
            "sale_id", "sale_date", "store_id", "product_id", "quantity", "claim_id", "claim_date", "repair_status",
            F.datediff("claim_date", "sale_date").alias("days_to_claim"),
        )
    )


def stream_sales_with_claims(spark: SparkSession, source: str) -> DataFrame:
    """Stream both feeds side by side until they are drained; return new sales with their claims."""
    tables = read_retail_tables(spark, source)
    sales, claims = sale_target(spark), claim_target(spark)
    checkpoint = f"{checkpoint_root(spark)}/shopfloor/sales_with_claims/{run_id()}"
    feeds = (feed_landing(source, name) for name in ("sale_feed", "claim_feed"))
    start_joint_ingest(spark, tables, *feeds, sales, claims, checkpoint).awaitTermination()
    close_claim_feed(spark, tables, claims, sales)
    return sales_with_claims(spark, sales, claims)


STREAM_SALES_WITH_CLAIMS_SQL = f"""
SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity, c.claim_id, c.claim_date, c.repair_status,
       CAST(c.claim_date - s.sale_date AS INTEGER) AS days_to_claim
FROM ({INGEST_SALE_FEED_SQL}) s LEFT JOIN ({APPEND_CLAIMS_CHECKED_SQL}) c ON c.sale_id = s.sale_id
"""
