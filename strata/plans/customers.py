"""The history of customers: every past state with the days it was valid, for reports by the status of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import drop_null_keys
from strata.plans.silver import customer_values
from strata.settings import read_source
from strata.sources.store import Warehouse

VALUES = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]


def customer_versions(extracts: DataFrame) -> DataFrame:
    """One row per version of each customer, from all extracts that ever arrived, in any order and however often.

    Values hold from the row's create date on; a missing date comes before all others.  If rows of one day
    differ, the greatest counts.  Days that change nothing belong to the version before.  Rows are first reduced to one
    per customer and day, before the shuffle, so no customer has more rows to sort than there are days.
    """
    rows = drop_null_keys(extracts, ["cst_id"]).select(F.col("cst_id").cast("long").alias("cst_id"), *customer_values(), F.col("cst_create_date").alias("valid_from"))
    days = rows.groupBy("cst_id", "valid_from").agg(F.max(F.struct(*VALUES)).alias("now"))
    by_day = Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = days.withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    following = F.lead(F.struct("valid_from")).over(by_day)
    return (
        changed.withColumn("version_no", F.row_number().over(by_day))
        .withColumn("next", following)
        .select("cst_id", "version_no", "now.*", "valid_from", F.date_sub("next.valid_from", 1).alias("valid_to"), F.col("next").isNull().alias("is_current"))
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer history of both extracts as the table ``gold.customer_history`` and return it."""
    extracts = read_source(spark, source_dir, "crm_cust_info").unionByName(read_source(spark, source_dir, "crm_cust_info_next"))
    warehouse = Warehouse(spark)
    return spark.read.parquet(warehouse.publish("gold", "customer_history", customer_versions(extracts)))
