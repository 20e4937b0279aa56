"""Creating the warehouse layers and their empty typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.plans.silver import build_silver
from strata.plans.tables import BRONZE_SCHEMAS
from strata.sources.store import Warehouse

# Gold table schemas, as DDL.
GOLD_SCHEMAS = {
    "dim_customers": (
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, last_name STRING, "
        "full_name STRING, country STRING, marital_status STRING, gender STRING, birth_date DATE, create_date DATE"
    ),
    "dim_products": (
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, category_id STRING, "
        "category STRING, subcategory STRING, maintenance STRING, cost BIGINT, product_line STRING, start_date DATE"
    ),
    "fact_sales": (
        "sales_key BIGINT, order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}


def layer_schemas(spark: SparkSession) -> dict[str, dict[str, StructType]]:
    """Schemas of every table per layer; silver schemas come from analysing the silver transforms."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in BRONZE_SCHEMAS.items()}
    silver = {name: frame.schema for name, frame in build_silver(empty).items()}
    gold = {name: StructType.fromDDL(ddl) for name, ddl in GOLD_SCHEMAS.items()}
    return {"bronze": dict(BRONZE_SCHEMAS), "silver": silver, "gold": gold}


def create_layers(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    """Create the bronze, silver and gold namespaces and any missing empty typed tables; safe to repeat."""
    return Warehouse(spark).create_layers(layer_schemas(spark))
