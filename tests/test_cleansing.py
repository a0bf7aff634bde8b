"""Value-level cleansing rules on hand-made edge cases (expected values come from the rules)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.draws import draw_digest, drawn, lane
from starmart.functions.parse import parse_decimal, parse_integer, parse_iso_date
from starmart.functions.text import _PLAIN_WORDS, alternating_case, label_or_default, letter_title_case, title_case
from starmart.operators.cleanse import clean_rows, repair_measures
from starmart.rules import AliasRules, canonicalize, match_rules
from starmart import schemas as S
from tests.rows import RULES, raw_df


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    got = one_column(spark, [" 2024-02-29 ", "2023-1-5", "05/01/2023", "", None, "2024-01-01\n", "\t2024-01-01"], parse_iso_date)
    fallback = dt.date(2000, 1, 1)
    assert got == [dt.date(2024, 2, 29)] + [fallback] * 6


@pytest.mark.parametrize("bad", ["2023-02-30", "0000-01-01", "2023-13-01"])
def test_impossible_iso_dates_fail_the_job(spark, bad):
    with pytest.raises(Exception, match="not a calendar date"):
        one_column(spark, [bad], parse_iso_date)


def test_integers(spark):
    got = one_column(spark, [" 12 ", "-5", "+5", "12.0", "abc", "12\n", "1,204", None, ""], parse_integer)
    assert got == [12, -5, 0, 0, 0, 0, 0, 0, 0]
    with pytest.raises(Exception, match="integer out of range"):
        one_column(spark, ["99999999999"], parse_integer)


def test_decimals(spark):
    q = S.QUALITY_TYPE
    got = one_column(spark, ["12,5", "1.23445", "150.0", "-3.2", "1,234.5", ".5", "5.", "1e3", "", None], lambda c: parse_decimal(c, q))
    assert got == [Decimal("12.5"), Decimal("1.2345"), Decimal("150"), Decimal("-3.2")] + [Decimal(0)] * 6
    assert one_column(spark, ["1,234", "25,015"], lambda c: parse_decimal(c, S.RESOURCE_TYPE)) == [Decimal("1.234"), Decimal("25.015")]
    with pytest.raises(Exception, match="decimal out of range"):
        one_column(spark, ["1000000"], lambda c: parse_decimal(c, q))


def test_title_case(spark):
    got = one_column(spark, ["mid-west", "nonna's", "ÖSTMARK", "NEW-town", "o'fallon", "  x  ", None], title_case)
    assert got == ["Mid-West", "Nonna'S", "Östmark", "New-Town", "O'Fallon", "  X  ", None]
    assert one_column(spark, ["  ", None], lambda c: label_or_default(c, "Unknown City")) == ["Unknown City"] * 2


def test_case_forms(spark):
    assert one_column(spark, ["l4x mid-west"], letter_title_case) == ["L4X Mid-West"]
    assert one_column(spark, ["abcde", "ÄbC"], alternating_case) == ["AbCdE", "ÄbC"]


def test_alias_rules(spark):
    cases = {
        "plant_name": [("SEEBERG site", "Plant Seeberg"), ("seeberg-nordhafen", "Plant Nordhafen"), ("plant graz", "Plant Graz"), (None, "Unknown Plant")],
        "country": [("ÖSTMARK", "Ostmark"), ("n.l.r", "Neuland"), ("n.l.r.", "N.L.R."), ("france", "France")],
        "region": [("SouthVale", "South Vale"), ("Südtal", "South Vale"), ("mid-vale", "Midvale"), ("MIDDLE EAST", "Middle East"), ("Bavaria ", "Bavaria")],
        "continent": [("Northern Europe", "North Isles"), ("western europe", "Europe"), ("ASIA", "Asia"), ("", "Unknown Continent")],
    }
    for column, pairs in cases.items():
        df = spark.createDataFrame([(k, p[0]) for k, p in enumerate(pairs)], f"k int, {column} string")
        got = [r[column] for r in canonicalize(df, (column,), RULES).orderBy("k").collect()]
        assert got == [p[1] for p in pairs], column


def test_repairs(spark):
    df = spark.createDataFrame(
        [(100, 150, Decimal("150.0"), Decimal("-1")), (-100, 5, Decimal("-3.2"), Decimal("2")), (100, -5, Decimal("42"), Decimal("0"))],
        "units_produced int, units_rejected int, quality_test_score decimal(10,4), carbon_emissions_kg_co2e decimal(18,6)",
    )
    for c in ("waste_kg", "energy_kwh", "water_liters"):
        df = df.withColumn(c, F.lit(1).cast(S.RESOURCE_TYPE))
    got = [tuple(r)[:4] for r in repair_measures(df).collect()]
    assert got == [(100, 100, Decimal("100"), Decimal("0")), (0, 0, Decimal("0"), Decimal("2")), (100, 0, Decimal("42"), Decimal("0"))]
    assert repair_measures(df).schema["quality_test_score"].dataType == S.QUALITY_TYPE


def test_clean_rows_have_no_nulls_and_declared_types(spark):
    # Made-up delivery lines with blanks and nulls everywhere.
    blank = {c: "" for c in S.RAW_COLUMNS}
    none = {c: None for c in S.RAW_COLUMNS}
    out = clean_rows(raw_df(spark, [blank, none, {}]), RULES)
    assert out.schema.simpleString() == S.CLEAN_SCHEMA.simpleString()
    rows = out.collect()
    assert all(v is not None for r in rows for v in r)
    assert rows[0]["batch_number"] == "B-UNKNOWN" and rows[0]["production_date"] == dt.date(2000, 1, 1)
    assert rows[0]["date_id"] == 20000101


def test_title_case_of_plain_words_equals_that_of_others(spark):
    """Plain words take a shorter way, which a hyphen or an accent rules out."""
    values = ["", " ", "dark CHOCOLATE  bar 4L", "4l", "mid-west", "ÖSTMARK süd", "a\tb", "plain words\n", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["", " ", "Dark Chocolate  Bar 4l", "4l", "Mid-West", "Östmark Süd", "A\tB", "Plain Words\n", None]


def test_the_match_key_is_formed_once_for_all_rules(spark):
    rules = AliasRules.from_rows([("plant_name", "contains", p, p.upper(), k) for k, p in enumerate("abc")])
    df = canonicalize(spark.createDataFrame([(" xB ",), ("d",)], "plant_name string"), ("plant_name",), rules)
    assert [r[0] for r in df.collect()] == ["B", "D"]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("lower(trim(plant_name") == 1


def test_many_contains_rules_match_like_few_without_being_tried_on_every_row(spark):
    # Made-up rules: some overlap, one has an accent, and an empty pattern matches all that is left.
    telling = [("ort", "Ort", 7), ("port", "Port", 3), ("süd", "Süd", 5), ("", "Elsewhere", 900), ("never", "Never", 901)]
    filler = [(f"zz{k}zz", f"Filler {k}", 10 + k) for k in range(500)]
    values = ["Newport", " ort ", "SÜDPORT", "süd-ort", "a", "", "zz7zz zz3zz", "never", None]
    df = spark.createDataFrame(list(enumerate(values)), "k int, plant_name string")
    for dropped in ((), ("",)):
        given = [("plant_name", "contains", *r) for r in telling if r[0] not in dropped]
        few = match_rules(df, ("plant_name",), AliasRules.from_rows(given + [("plant_name", "contains", *r) for r in filler if r[0] in ("zz7zz", "zz3zz")]))
        many = match_rules(df, ("plant_name",), AliasRules.from_rows(given + [("plant_name", "contains", *r) for r in filler]))
        got = [r.plant_name_match for r in many.orderBy("k").collect()]
        assert got == [r.plant_name_match for r in few.orderBy("k").collect()]
        rest = None if dropped else "Elsewhere"
        assert got == ["Port", "Ort", "Port", "Süd", rest, rest, "Filler 3", "Never" if dropped else rest, rest]
        assert "instr(" not in many._jdf.queryExecution().optimizedPlan().toString()
        assert "instr(" in few._jdf.queryExecution().optimizedPlan().toString()


def test_a_value_is_parsed_in_one_place(spark):
    """What a condition holds twice is evaluated twice, and parsing takes most of the time of cleansing."""
    raw = spark.createDataFrame([("1",)], "v string")
    for parsed in (parse_decimal("v", S.QUALITY_TYPE), parse_integer("v"), parse_iso_date("v")):
        plan = raw.select(parsed.alias("parsed"))._jdf.queryExecution().analyzed().toString()
        assert len(re.findall(r"try_cast\(|gettimestamp\(|to_date\(", plan.lower())) == 1, plan


def test_usual_separators_and_accents_count_as_plain_words(spark):
    """The few labels with other characters are cut into runs, which takes many times as long."""
    values = ["OAT-apple", "nonna's crème BRÛLÉE", "-a 'b", "4x l4X", "a- b", "a_ b", "straße"]
    assert one_column(spark, values, title_case) == ["Oat-Apple", "Nonna'S Crème Brûlée", "-A 'B", "4x L4x", "A- B", "A_ B", "Straße"]
    plain = spark.createDataFrame([(v,) for v in values], "v string").where(F.col("v").rlike(_PLAIN_WORDS))
    assert plain.count() == 5


def test_draws_at_a_rate_compare_digits_without_converting_them(spark):
    rows = spark.range(20_000).select(draw_digest(42, "shift", F.col("id").cast("string")).alias("d"))
    edge = rows.select(F.lit("0ccccccd" + "0ccccccc" + "ffffffff" + "00000000").alias("d")).limit(1)
    for p in (0.0, 0.01, 0.05, 0.5, 1 - 2**-40, 1.0):
        for k in range(4):
            assert rows.union(edge).where(drawn(F.col("d"), k, p) != (lane(F.col("d"), k) < p)).count() == 0
    assert "conv(" not in rows.select(drawn(F.col("d"), 0, 0.05))._jdf.queryExecution().analyzed().toString()
