"""CSV files on disk: numbered lines over many blocks, and deliveries that replace earlier ones."""

import datetime as dt

from strata.plans import deliveries
from strata.sources.csv import read_csv_lines
from strata.sources.store import Warehouse

# Made-up extract lines for the test.
CATEGORIES = {
    ("1", "PX_CAT_G1V2.csv"): ["any header", "A_B,Bikes,Road,Yes", "A_B,Bikes,Road,Yes", "short", ""],
    ("1", "more/PX_CAT_G1V2.csv"): ["ID,CAT,SUBCAT,MAINTENANCE", "C_D,Parts,Cogs,No"],
    ("1", "LOC_A101.csv"): ["A_1,Norway", "A_2,Chad\r", "A_3,"],
    ("2", "PX_CAT_G1V2.csv"): ["any header", "E_F,Gear,Caps,No"],
    ("3", "more/PX_CAT_G1V2.csv"): ["only a header"],
    ("1", "unknown.csv"): ["x", "y"],
}


def deliver(folder, days: str) -> str:
    for (day, name), lines in CATEGORIES.items():
        if day in days:
            path = folder / f"delivered_at=2025-01-0{day} 01%3A00%3A00" / f"file_name={name.replace('/', '%2F')}"
            path.mkdir(parents=True)
            (path / "part.txt").write_bytes("".join(line + "\n" for line in lines).encode())
    return str(folder)


def contents(wh: Warehouse) -> dict[str, list]:
    tables = ("erp_px_cat_g1v2", "erp_loc_a101", "crm_cust_info", "quarantine")
    return {name: sorted(map(str, wh.read("bronze", name).drop("delivered_at").collect())) for name in tables}


def test_line_numbers_continue_over_blocks(spark, tmp_path):
    for name, count in (("a", 5000), ("b", 1), ("c", 700)):
        (tmp_path / f"{name}.csv").write_text("".join(f"{i}\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 5701
    assert all(row["line"] == str(row["line_no"]) for row in lines)


def test_later_deliveries_replace_earlier_ones(spark, tmp_path):
    once = Warehouse(spark, str(tmp_path / "once"))
    report = deliveries.load_deliveries(spark, deliver(tmp_path / "all", "123"), once).collect()
    day = lambda n: dt.datetime(2025, 1, n, 1)
    assert sorted(map(tuple, report)) == [
        ("LOC_A101.csv", "erp_loc_a101", 1, day(1), 1, 1),
        ("PX_CAT_G1V2.csv", "erp_px_cat_g1v2", 2, day(2), 1, 0),
        ("more/PX_CAT_G1V2.csv", "erp_px_cat_g1v2", 2, day(3), 0, 0),
    ]
    assert [tuple(r)[:4] for r in once.read("bronze", "erp_px_cat_g1v2").collect()] == [("E_F", "Gear", "Caps", "No")]

    steps = Warehouse(spark, str(tmp_path / "steps"))
    first = deliver(tmp_path / "first", "1")
    deliveries.load_deliveries(spark, first, steps)
    assert steps.read("bronze", "erp_px_cat_g1v2").count() == 3
    assert steps.read("bronze", "quarantine").count() == 3
    again = deliveries.load_deliveries(spark, deliver(tmp_path / "later", "23"), steps)
    assert sorted(again.collect()) == sorted(report)
    assert contents(steps) == contents(once)
    assert sorted(deliveries.load_deliveries(spark, first, steps).collect()) == sorted(report)
    assert contents(steps) == contents(once)
