"""Golden rows for the column rules."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    full_name,
    int_date_out_of_range,
    map_codes,
    normalize_flag,
    null_after,
    parse_int_date,
    prefer_source,
    remove_chars,
    repaired_measures,
    row_hash,
    sentence_case,
    split_category_id,
    split_product_number,
    standardize_country,
    strip_prefix,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_measure_repair_golden_rows(spark):
    cases = [
        ((20, 2, 10), (20, 2, 10)),
        ((None, 2, 10), (20, 2, 10)),
        ((0, 2, 10), (20, 2, 10)),
        ((25, 2, 10), (20, 2, 10)),
        ((25, 2, None), (25, 2, 12)),
        ((20, 2, -10), (20, 2, 10)),
        ((50, 2, -10), (20, 2, 25)),
        ((None, 2, -10), (20, 2, None)),
        ((20, 2, 0), (0, 2, 10)),
        ((20, -2, 10), (-20, 2, 10)),
        ((7, -2, None), (7, 2, -3)),
        ((20, 0, None), (20, 0, None)),
        ((-5, 2, None), (None, 2, -2)),
        ((20, None, 10), (20, None, 10)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "a int, q int, p int")
    m = repaired_measures("a", "q", "p")
    got = [tuple(r) for r in df.select(m["a"], m["q"], m["p"]).collect()]
    assert got == [c[1] for c in cases]


def test_code_decoders(spark):
    assert one_col(spark, [" s ", "M", "D", None], lambda c: map_codes(c, MARITAL_STATUS, "n/a")) == [
        "Single", "Married", "n/a", "n/a"]
    assert one_col(spark, ["f", "Male"], lambda c: map_codes(c, CRM_GENDER, "n/a")) == ["Female", "n/a"]
    assert one_col(spark, [" male ", "F", ""], lambda c: map_codes(c, ERP_GENDER, "n/a")) == ["Male", "Female", "n/a"]
    assert one_col(spark, ["R ", "s", None], lambda c: map_codes(c, PRODUCT_LINE, "Unknown")) == [
        "Road", "Sport", "Unknown"]
    assert one_col(spark, ["de", "USA ", " ", None, " France", "Österreich"],
                   lambda c: standardize_country(c, COUNTRY_NAMES)) == [
        "Germany", "United States", "n/a", "n/a", "France", "Österreich"]
    assert one_col(spark, ["yes", "1", "maybe", None, " y"], normalize_flag) == ["Yes", "Yes", "No", "No", "Yes"]


def test_text_rules(spark):
    assert one_col(spark, [" bike RACKS ", "", None], sentence_case) == ["Bike racks", "", None]
    assert one_col(spark, ["AB-CD-P-01", " AB-CD-P-01"], split_category_id) == ["AB_CD", "AB_CD"]
    assert one_col(spark, ["AB-CD-P-01", " AB-CD-P-01", "AB", None], split_product_number) == [
        "P-01", "-P-01", "", None]
    assert one_col(spark, ["NASAW01", "nasAW01", "AWNAS1", None], lambda c: strip_prefix(c, "NAS")) == [
        "AW01", "AW01", "AWNAS1", None]
    assert one_col(spark, ["AW-0-1"], lambda c: remove_chars(c, "-")) == ["AW01"]
    # a tab and a no-break space are not spaces to trim
    assert one_col(spark, ["\tx ", "x "], F.trim) == ["\tx", "x "]


def test_dates(spark):
    got = one_col(spark, [20240229, 20600101, 20230230, 0, 32154, -2023011, None], parse_int_date, "int")
    assert got == [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None]
    got = one_col(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 2)], lambda c: null_after(c, dt.datetime(2026, 1, 1)), "date")
    assert got == [dt.date(2026, 1, 1), None]
    got = one_col(spark, [20500101, 20230230, None, 20500102, 0, 1234567], int_date_out_of_range, "int")
    assert got == [False, False, False, True, True, True]


def test_hash_and_names(spark):
    df = spark.createDataFrame([(1, "a", None, "b")], "i int, x string, y string, z string")
    utf8 = df.select(row_hash(["i", "x", "y", "z"])).first()[0]
    utf16 = df.select(row_hash(["i", "x", "y", "z"], encoding="utf-16le")).first()[0]
    assert utf8 == "a6e6d4691c76417914cf843610e981c69dcbc27e4f2ef46ca093dda1deb66b7f"
    assert utf16 == "636f2fe5160db5eca0169824019d659eed6d5b720ed99295e663eaa744fe32ce"
    pairs = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in pairs.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]
    names = spark.createDataFrame([(" Ana", "Roe"), ("Ana", None), (None, None)], "a string, b string")
    assert [r[0] for r in names.select(full_name("a", "b")).collect()] == ["Ana Roe", "Ana ", " "]
