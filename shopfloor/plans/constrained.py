"""Load the retail tables as a database with enforced constraints would."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.dedupe import first_per_key
from shopfloor.operators.joins import broadcast_if_bounded
from shopfloor.schema import RETAIL_TABLES, TableSpec
from shopfloor.sources.tables import DEFAULT_BROADCAST_MAX_ROWS, RetailTables, as_tables, fits_broadcast
from shopfloor.storage import new_location, replace_table

REPEATED = "repeated_key"


def check_rows(rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """All rows with the ``reason`` why they can't be loaded, or NULL."""
    reason = F.when(F.col(spec.key).isNull(), f"missing_{spec.key}")
    for name, limit in spec.limits().items():
        reason = reason.when(F.char_length(name) > limit, f"{name}_too_long")
    for name, parent, parent_key in spec.foreign_keys:
        parents = loaded[parent].select(F.col(parent_key).alias(name), F.lit(True).alias(f"has_{name}"))
        rows = rows.join(broadcast_if_bounded(parents), name, "left")
        reason = reason.when(F.col(name).isNotNull() & F.col(f"has_{name}").isNull(), f"unknown_{name}")
    return rows.select(*spec.column_names, reason.alias("reason"))


def split_rivals(rows: DataFrame, key: str, location: str) -> tuple[DataFrame, DataFrame]:
    """Those ``rows`` whose key no other row has, and those that may share theirs.

    Only hashes of the keys are shuffled to tell them apart, so counting copies and choosing
    among rows that share a key hold and move few whole rows. Keys with equal hashes count as
    shared, which does no harm.
    """
    place = F.xxhash64(key).alias("place")
    places = f"{location}/places"
    rows.groupBy(place).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("place").write.mode("errorifexists").parquet(places)
    shared = rows.sparkSession.read.schema("place long").parquet(places)
    same = F.xxhash64(rows[key]) == shared["place"]
    if fits_broadcast(shared, DEFAULT_BROADCAST_MAX_ROWS):
        return rows.join(F.broadcast(shared), same, "left_anti"), rows.join(F.broadcast(shared), same, "left_semi")
    # Each use of a shuffled join would move all rows again, so its outcome is stored.
    marked = f"{location}/marked"
    rows.join(shared, same, "left").write.mode("errorifexists").parquet(marked)
    stored = rows.sparkSession.read.parquet(marked)
    return stored.where("place IS NULL").drop("place"), stored.where("place IS NOT NULL").drop("place")


def load_constrained_tables(spark: SparkSession, source: "str | RetailTables", namespace: str = "constrained") -> DataFrame:
    """Write the five tables with only rows that satisfy every key, reference and length limit.

    Parents are loaded first, so a rejected product also rejects its sales, and those their
    claims. Of rows that share a key, the one with the least other values is loaded. The rest
    goes to ``<namespace>.<table>_quarantine`` with a reason and its number of copies. Returns
    the outcome of all rows, per table.
    """
    t = as_tables(spark, source)
    base = new_location(spark, f"{namespace}_tables")
    loaded: dict[str, DataFrame] = {}
    outcomes = []
    for spec in RETAIL_TABLES:
        staged = f"{base}/_checked/{spec.name}"
        check_rows(t.table(spec.name), spec, loaded).write.mode("errorifexists").parquet(staged)
        checked = spark.read.parquet(staged)
        single, rivals = split_rivals(checked, spec.key, f"{base}/_shared/{spec.name}")
        counted = f"{base}/_rivals/{spec.name}"
        rivals.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("copies")).write.mode("errorifexists").parquet(counted)
        rivals = spark.read.parquet(counted)
        passes = F.col("reason").isNull()
        passing = rivals.where(passes)
        others = [name for name in spec.column_names if name != spec.key]
        winners = first_per_key(passing, spec.key, others).select(*spec.column_names)
        kept = single.where(passes).select(*spec.column_names).unionByName(winners)
        table = replace_table(spark, kept, f"{namespace}.{spec.name}", f"{base}/{spec.name}")
        loaded[spec.name] = table

        winner = winners.select(F.col(spec.key), F.struct(*others).alias("winner"))
        won = F.col("winner").eqNullSafe(F.struct(*others)).cast("int")
        repeats = passing.join(winner, spec.key).withColumn("copies", F.col("copies") - won).drop("winner")
        rejected = single.withColumn("copies", F.lit(1).cast("long")).unionByName(rivals).where(~passes)
        left = rejected.unionByName(repeats.withColumn("reason", F.lit(REPEATED)))
        quarantine = replace_table(
            spark, left.where("copies > 0"), f"{namespace}.{spec.name}_quarantine", f"{base}/{spec.name}_quarantine"
        )
        repeated = F.col("reason") == REPEATED
        parts = (
            checked.select(F.lit("n_read").alias("outcome"), F.lit(1).cast("long").alias("n")),
            quarantine.select(F.when(repeated, "n_repeated").otherwise("n_rejected").alias("outcome"), F.col("copies").alias("n")),
            table.select(F.lit("n_loaded").alias("outcome"), F.lit(1).cast("long").alias("n")),
        )
        names = ("n_read", "n_rejected", "n_repeated", "n_loaded")
        counts = [F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0)).alias(name) for name in names]
        outcomes.append(reduce(DataFrame.unionByName, parts).agg(*counts).select(F.lit(spec.name).alias("table_name"), *names))
    return reduce(DataFrame.unionByName, outcomes)
