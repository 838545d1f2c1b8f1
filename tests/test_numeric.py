from fractions import Fraction

from pyspark.sql import functions as F

from shelfcast.functions.numeric import div_round, money_cents, sample_std_from_sums, to_cents


def _half_away(fr: Fraction, digits: int) -> float:
    scaled = fr * 10 ** digits
    q = abs(scaled.numerator) * 2 + scaled.denominator
    n = q // (2 * scaled.denominator)
    return float((n if scaled >= 0 else -n)) / 10 ** digits


def test_div_round_matches_exact_rational_rounding(spark):
    pairs = [(1, 8), (1, 80), (-1, 8), (5, 2), (-5, 2), (123456789, 1000), (7, 3), (2, -3), (0, 5), (1, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for digits in (0, 1, 2, 3, 4):
        got = [r[0] for r in df.select(div_round(F.col("n"), F.col("d"), digits)).collect()]
        want = [None if d == 0 else _half_away(Fraction(n, d), digits) for n, d in pairs]
        assert got == want


def test_sample_std_from_integer_sums(spark):
    xs = [3, 0, 0, 7, -1, 12]
    n, s1, s2 = len(xs), sum(xs), sum(x * x for x in xs)
    mean = s1 / n
    want = (sum((x - mean) ** 2 for x in xs) / (n - 1)) ** 0.5
    df = spark.createDataFrame([(n, s1, s2), (1, 4, 16)], "n long, s1 long, s2 long")
    got = [r[0] for r in df.select(sample_std_from_sums(F.col("n"), F.col("s1"), F.col("s2"))).collect()]
    assert abs(got[0] - want) < 1e-12 and got[1] is None


def test_money_is_rounded_half_away_from_zero(spark):
    df = spark.createDataFrame([(3, 0.125), (-3, 0.125), (1, 0.005), (2, 8.26), (0, 1.0), (1, None)], "n int, p double")
    assert [r[0] for r in df.select(money_cents(F.col("n"), F.col("p"))).collect()] == [38, -38, 1, 1652, 0, None]
    amounts = spark.createDataFrame([(0.29,), (-0.29,), (1.125,), (-1.125,), (0.0,), (None,)], "x double")
    assert [r[0] for r in amounts.select(to_cents(F.col("x"))).collect()] == [29, -29, 113, -113, 0, None]
