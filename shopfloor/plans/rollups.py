"""Stored roll-ups of sales by place and period, brought up to date load by load.

Counts, units and revenue of a load are added to what is stored. Distinct products don't add
up, so each product has a small number of its own, and a roll-up row keeps the set of its
products as bitmaps, which merge exactly. The rows of one month, one year or all time lie in
a folder of their own: a load rewrites the periods that its sales fall into and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import revenue
from shopfloor.plans.loads import INGEST_SALE_FEED_SQL, LoadTarget, load_sale_lines, sale_target
from shopfloor.sources.feeds import read_sale_feed
from shopfloor.sources.tables import RetailTables, read_retail_tables
from shopfloor.storage import new_location, run_id
from shopfloor.versions import VersionLog

PLACE_LEVELS = ("store", "country", "all")
PERIOD_LEVELS = ("month", "year", "all")
KEYS = ["place_level", "place", "period_level", "period"]
_STORED = (
    "place_level string, place string, period_level string, period date, bucket long, "
    "n_sales long, units long, revenue double, n_products long, products binary, part string"
)
# Products are numbered within this many groups at a time, so that no task orders all of them.
NUMBER_GROUPS = 64


def _level(level: str, name: str, value: Column) -> Column:
    return F.struct(F.lit(level).alias(f"{name}_level"), value.alias(name))


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.expr("bitmap_or_agg(products)").alias("products"),
    )


@dataclass(frozen=True)
class SalesRollups:
    """Roll-ups under one folder; each version names the files of every period and the loads they hold.

    Countries and prices are those of the tables at the time of a load. Build the roll-ups
    anew after either has changed for earlier sales.
    """

    root: str

    def _home(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def log(self) -> VersionLog:
        return VersionLog(self._home("versions"))

    def _numbers(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        schema = "product_id string, number long"
        if not runs:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self._home('numbers')}/{run}" for run in runs))

    def _number_products(self, spark: SparkSession, products: DataFrame, runs: list[str]) -> list[str]:
        """Give products without a number the next free ones; returns the runs that hold all numbers."""
        known = self._numbers(spark, runs)
        group = F.pmod(F.xxhash64("product_id"), F.lit(NUMBER_GROUPS))
        new = products.select("product_id").join(known, "product_id", "left_anti").withColumn("group", group)
        if new.isEmpty():
            return runs
        used = known.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("used"))  # NUMBER_GROUPS rows at most
        place = F.row_number().over(Window.partitionBy("group").orderBy("product_id")) - 1
        placed = new.join(F.broadcast(used), "group", "left").withColumn("place", place + F.coalesce("used", F.lit(0)))
        run = run_id()
        numbered = placed.select("product_id", (1 + F.col("place") * NUMBER_GROUPS + F.col("group")).alias("number"))
        numbered.write.mode("errorifexists").parquet(f"{self._home('numbers')}/{run}")
        return [*runs, run]

    def _rolled_up(self, t: RetailTables, sales: DataFrame, numbers: DataFrame) -> DataFrame:
        """``sales`` at all levels, each row with the folder (``part``) of its period."""
        month = F.trunc("sale_date", "month").alias("month")
        sold = sales.where("sale_date IS NOT NULL").groupBy("store_id", "product_id", month).agg(
            F.count(F.lit(1)).alias("n_sales"), F.sum(F.col("quantity").cast("long")).alias("units")
        )
        priced = sold.join(t.dim("products").select("product_id", "price"), "product_id").join(numbers, "product_id")
        per_store = priced.groupBy("store_id", "month", F.expr("bitmap_bucket_number(number)").alias("bucket")).agg(
            F.sum("n_sales").alias("n_sales"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.coalesce(F.sum(revenue(F.col("units"), F.col("price"))), F.lit(0.0)).alias("revenue"),
            F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("products"),
        )
        places = F.array(
            _level("store", "place", F.col("store_id")),
            _level("country", "place", F.col("country")),
            _level("all", "place", F.lit(None).cast("string")),
        )
        periods = F.array(
            _level("month", "period", F.col("month")),
            _level("year", "period", F.trunc("month", "year")),
            _level("all", "period", F.lit(None).cast("date")),
        )
        measures = ["bucket", "n_sales", "units", "revenue", "products"]
        levels = (
            per_store.join(t.dim("stores").select("store_id", "country"), "store_id")
            .select(*measures, "month", F.inline(places))
            .select(*measures, "place_level", "place", F.inline(periods))
        )
        part = F.concat_ws("-", "period_level", F.col("period").cast("string"))
        return _merged(levels, [*KEYS, "bucket"]).withColumn("part", part)

    def _stored(self, spark: SparkSession, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], _STORED)
        home = self._home("periods")
        paths = [f"{home}/{run}/part={part}" for part, run in parts.items()]
        return spark.read.schema(_STORED.rsplit(",", 1)[0]).parquet(*paths)

    def _add(self, spark: SparkSession, t: RetailTables, sales: DataFrame, state: dict, loads: list[str]) -> dict:
        """The state after ``sales`` of ``loads`` are added to the periods that they fall into."""
        numbers = self._number_products(spark, t.products, state.get("numbers", []))
        run, parts = run_id(), state.get("parts", {})
        new = f"{self._home('added')}/{run}"
        self._rolled_up(t, sales, self._numbers(spark, numbers)).write.mode("errorifexists").parquet(new)
        added = spark.read.parquet(new)
        touched = {row.part for row in added.select("part").distinct().collect()}  # one row for each period
        if touched:
            old = self._stored(spark, {part: parts[part] for part in touched if part in parts})
            old = old.withColumn("part", F.concat_ws("-", "period_level", F.col("period").cast("string")))
            merged = _merged(added.unionByName(old.select(*added.columns)), [*KEYS, "bucket", "part"])
            counted = merged.withColumn("n_products", F.expr("bitmap_count(products)"))
            counted.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(
                f"{self._home('periods')}/{run}"
            )
        return {"numbers": numbers, "parts": parts | dict.fromkeys(touched, run), "loads": [*state.get("loads", []), *loads]}

    def build(self, spark: SparkSession, t: RetailTables) -> None:
        """Roll up the whole sales table anew; loads are added by the next ``refresh``."""
        version, _ = self.log.latest(spark)
        self.log.commit(spark, version + 1, self._add(spark, t, t.sales, {}, []))

    def refresh(self, spark: SparkSession, t: RetailTables, target: LoadTarget) -> int:
        """Add the loads of ``target`` that the roll-ups lack; returns how many there were."""
        version, state = self.log.latest(spark)
        held = set(state["loads"])
        new = [load for load in target.loads(spark) if load not in held]
        if new:
            self.log.commit(spark, version + 1, self._add(spark, t, target.rows(spark, new), state, new))
        return len(new)

    def read(
        self, spark: SparkSession, place_level: str | None = None, period_level: str | None = None
    ) -> DataFrame:
        """The roll-ups, or those of one level, with running revenue; only files of that level are opened."""
        parts = self.log.latest(spark)[1].get("parts", {})
        wanted = {part: run for part, run in parts.items() if period_level in (None, part.split("-")[0])}
        rows = self._stored(spark, wanted)
        if place_level:
            rows = rows.where(F.col("place_level") == place_level)
        measures = ("n_sales", "units", "revenue", "n_products")
        totals = rows.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in measures))
        so_far = Window.partitionBy("place_level", "place", "period_level").orderBy("period")
        return totals.withColumn("running_revenue", F.sum("revenue").over(so_far))


def refresh_sales_rollups(
    spark: SparkSession, source: str, rollups: SalesRollups | None = None, target: LoadTarget | None = None
) -> DataFrame:
    """Load new sale lines and add them to the stored roll-ups; returns all levels of place and period.

    Only sales with a date and a known store and product count. ``rollups`` and ``target``
    hold the state from run to run; roll-ups that don't exist yet are made from the sales
    export first. A run without new lines changes nothing.
    """
    t = read_retail_tables(spark, source)
    rollups = rollups or SalesRollups(new_location(spark, "sales_rollups"))
    target = target or sale_target(spark)
    if not rollups.log.latest(spark)[0]:
        rollups.build(spark, t)
    load_sale_lines(spark, t, read_sale_feed(spark, source), target)
    rollups.refresh(spark, t, target)
    return rollups.read(spark)


# A full recount over the exported sales and those that the feed adds.
REFRESH_SALES_ROLLUPS_SQL = f"""
WITH sold AS (
  SELECT s.store_id, st.country, s.product_id, s.sale_date, s.quantity, s.quantity * p.price AS revenue
  FROM (SELECT sale_id, sale_date, store_id, product_id, quantity FROM store_sales
        UNION ALL SELECT sale_id, sale_date, store_id, product_id, quantity FROM ({INGEST_SALE_FEED_SQL})) s
  JOIN stores st USING (store_id) JOIN products p USING (product_id)
  WHERE s.sale_date IS NOT NULL
), leveled AS (
  SELECT place_level, period_level, product_id, quantity, revenue,
         CASE place_level WHEN 'store' THEN store_id WHEN 'country' THEN country END AS place,
         CASE period_level WHEN 'month' THEN CAST(date_trunc('month', sale_date) AS DATE)
                           WHEN 'year' THEN CAST(date_trunc('year', sale_date) AS DATE) END AS period
  FROM sold, (VALUES ('store'), ('country'), ('all')) a(place_level), (VALUES ('month'), ('year'), ('all')) b(period_level)
), counted AS (
  SELECT place_level, place, period_level, period, CAST(COUNT(*) AS BIGINT) AS n_sales,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units, COALESCE(SUM(revenue), 0) AS revenue,
         CAST(COUNT(DISTINCT product_id) AS BIGINT) AS n_products
  FROM leveled GROUP BY ALL
)
SELECT *, SUM(revenue) OVER (PARTITION BY place_level, place, period_level ORDER BY period) AS running_revenue FROM counted
"""
