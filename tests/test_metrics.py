from decimal import Decimal

from pyspark.sql import functions as F

from bedflow.functions.metrics import (
    mortality_rate,
    percent,
    percent_deviation,
    rate_change,
    ratio,
    round_double,
    rounded_units,
)


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    assert _one(spark, percent(F.lit(23), F.lit(160))) == Decimal("14.38")
    assert _one(spark, ratio(F.lit(201), F.lit(200))) == Decimal("1.01")
    assert _one(spark, ratio(F.lit(1), F.lit(201))) == Decimal("0.00")
    assert _one(spark, ratio(F.lit(-1), F.lit(200))) == Decimal("-0.01")
    assert _one(spark, ratio(F.lit(1), F.lit(-8))) == Decimal("-0.13")
    assert _one(spark, ratio(F.lit(-1), F.lit(1000))) == Decimal("0.00")


def test_zero_or_null_denominator_gives_null(spark):
    assert _one(spark, ratio(F.lit(5), F.lit(0))) is None
    assert _one(spark, ratio(F.lit(5), F.lit(None).cast("bigint"))) is None
    assert _one(spark, ratio(F.lit(None).cast("bigint"), F.lit(3))) is None
    assert _one(spark, mortality_rate(F.lit(0), F.lit(0))) is None


def test_ratio_matches_exact_fractions_on_many_pairs(spark):
    from fractions import Fraction

    pairs = [(n, d) for n in range(-60, 61, 7) for d in (-9, -4, 1, 3, 7, 8, 16, 160, 201, 999)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", rounded_units(F.col("n"), F.col("d")).alias("u")).collect()
    for row in got:
        exact = Fraction(100 * row["n"], row["d"])
        mag = (abs(exact) * 2 + 1) // 2
        expected = mag if exact >= 0 else -mag
        assert int(row["u"]) == expected, (row, expected)


def test_large_values_do_not_overflow(spark):
    big = 10**17
    assert _one(spark, ratio(F.lit(big), F.lit(3))) == Decimal("33333333333333333.33")


def test_percent_deviation_from_rounded_mean(spark):
    # total 2, mean 1.33 -> 100 * (2 - 1.33) / 1.33 = 50.38
    assert _one(spark, percent_deviation(F.lit(2), F.lit(133))) == Decimal("50.38")
    assert _one(spark, percent_deviation(F.lit(0), F.lit(0))) is None


def test_rate_change_uses_unrounded_rates(spark):
    # 1/3 then 2/3 -> 33.33 points, not 66.67 - 33.33 = 33.34
    assert _one(spark, rate_change(F.lit(2), F.lit(3), F.lit(1), F.lit(3))) == Decimal("33.33")
    assert _one(spark, rate_change(F.lit(2), F.lit(3), F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))) is None
    assert _one(spark, rate_change(F.lit(2), F.lit(0), F.lit(1), F.lit(3))) is None


def test_round_double_half_up(spark):
    assert float(_one(spark, round_double(F.lit(0.125)))) == 0.13
    assert float(_one(spark, round_double(F.lit(-0.125)))) == -0.13
