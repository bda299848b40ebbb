from pyspark.sql import functions as F

from retail_analytics.functions.identity import canonical_address, comparable_address, is_address, is_email
from retail_analytics.functions.numbers import parse_whole_number, variant_to_long
from retail_analytics.functions.text import strip_space


def test_variant_to_long(spark):
    cases = {
        "1": 1, "-3": -3, "1.9": 1, "-1.5": -1, "1e2": 100, "true": 1, "false": 0,
        '"7"': 7, '" 7 "': 7, '"+7"': 7, '"1.9"': None, '"x"': None, "null": None,
        "[1]": None, '{"a": 1}': None, "99999999999999999999": None, '"\\t7"': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "j string")
    got = {r.j: r.v for r in df.select("j", variant_to_long(F.parse_json("j")).alias("v")).collect()}
    assert got == cases


def test_whole_numbers(spark):
    cases = {"12": 12, " 12": 12, "+12": 12, "-1": -1, "12.0": None, "x": None, "": None,
             "10000000000": 10000000000, "99999999999999999999": None, "\t12": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_whole_number(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_addresses_and_emails(spark):
    hexes = "aB" * 20
    df = spark.createDataFrame([(f"0x{hexes}",), (hexes,), (f"0X{hexes}",), ("0x123",), (f" 0x{hexes}",)], "a string")
    rows = df.select("a", is_address(F.col("a")).alias("ok"), canonical_address(F.col("a")).alias("c"),
                     comparable_address(F.col("a")).alias("k")).collect()
    assert [r.ok for r in rows] == [True, True, True, False, False]
    assert rows[0].c == rows[1].c == rows[2].c == "0x" + "ab" * 20
    assert rows[1].k == "0x" + "ab" * 20
    # Made-up addresses for the format check.
    emails = {"a@b.cd": True, "a.b@mail.example.com": True, "ñandú@correo.es": True, "a@b.c": False,
              "a@b": False, "ab.cd": False, "a@@b.cd": False, "a b@c.de": False, "a@b.cd.": False,
              "a@b.c1": False, "@b.cd": False}
    df = spark.createDataFrame([(k,) for k in emails], "e string")
    got = {r.e: r.ok for r in df.select("e", is_email(F.col("e")).alias("ok")).collect()}
    assert got == emails


def test_strip_space(spark):
    df = spark.createDataFrame([(" \tGarden Care  ",), ("　Kitchen",), ("x y",)], "s string")
    assert [r.v for r in df.select(strip_space(F.col("s")).alias("v")).collect()] == ["Garden Care", "Kitchen", "x y"]


def test_checks_reject_a_trailing_newline_and_tiny_negative_prices(spark):
    from retail_analytics.functions.identity import is_address, is_email
    from retail_analytics.functions.numbers import WHOLE_NUMBER_PATTERN, parse_price

    # Made-up values.
    row = spark.createDataFrame(
        [("0x" + "a" * 40 + "\n", "a@b.cd\n", "12\n", "-1e-400", "-0.0")], "address string, email string, id string, below string, zero string"
    ).select(
        is_address(F.col("address")), is_email(F.col("email")), F.col("id").rlike(WHOLE_NUMBER_PATTERN),
        parse_price(F.col("below")).isNull(), parse_price(F.col("zero")).isNull(),
    ).first()
    assert tuple(row) == (False, False, False, True, False)
