"""Table definitions of the warehouse: raw (bronze) schemas, landing file names and silver contracts."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.operators.contract import TableContract


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DateType(), TimestampNTZType()

# Raw tables in load order: CRM first, then ERP.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_material_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", L), ("prd_line", S),
        ("prd_start_dt", T), ("prd_end_dt", T),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

BRONZE_ORDER = list(BRONZE_SCHEMAS)

# Landed CSV file names (last path part) and the raw table each one loads.
LANDING_FILES = {
    "cust_info.csv": "crm_cust_info",
    "prd_info.csv": "crm_prd_info",
    "sales_details.csv": "crm_sales_details",
    "CUST_AZ12.csv": "erp_cust_az12",
    "LOC_A101.csv": "erp_loc_a101",
    "PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Longest string a raw field may hold.
MAX_RAW_STRING = 50

_AUDIT = ["dwh_load_date", "dwh_source"]

# Contracts of the silver tables, keyed by the raw table they are built from.
SILVER_CONTRACTS: dict[str, TableContract] = {
    "crm_cust_info": TableContract(
        "crm_cust_info",
        key=["cst_id"],
        not_null=["cst_key", "cst_material_status", "cst_gndr", *_AUDIT],
        max_length={"cst_key": 50, "cst_firstname": 50, "cst_lastname": 50, "cst_material_status": 10,
                    "cst_gndr": 10, "dwh_source": 50},
    ),
    "crm_prd_info": TableContract(
        "crm_prd_info",
        key=["prd_id"],
        not_null=["dwh_start_date", "dwh_end_date", "dwh_is_current"],
        max_length={"cat_id": 50, "prd_key": 50, "prd_nm": 100, "prd_line": 50},
    ),
    "crm_sales_details": TableContract(
        "crm_sales_details", not_null=list(_AUDIT), max_length={"dwh_source": 50}
    ),
    "erp_cust_az12": TableContract(
        "erp_cust_az12",
        key=["cid"],
        not_null=["gen", *_AUDIT],
        max_length={"cid": 20, "gen": 10, "dwh_source": 50},
    ),
    "erp_loc_a101": TableContract(
        "erp_loc_a101",
        key=["cid"],
        not_null=["cntry", *_AUDIT],
        max_length={"cid": 20, "cntry": 50, "dwh_source": 50},
    ),
    "erp_px_cat_g1v2": TableContract(
        "erp_px_cat_g1v2",
        key=["id"],
        not_null=["cat", "subcat", "maintenance", *_AUDIT],
        max_length={"id": 10, "cat": 50, "subcat": 50, "maintenance": 3, "dwh_source": 50},
    ),
}

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
