"""Column expression tests with hand-computed expected values."""

import csv
import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, lit, transform

from tests.support import assert_near_expectation, make_df, collect_rows
from tillworks.functions import amounts, fields, labels, times
from tillworks.functions.draws import RandomColumns, draw_scalar


def evaluate(spark, schema: str, inputs: list, expression) -> list:
    """Evaluate the expression for each input and return the results in input order."""
    rows = [
        (i, *(row if isinstance(row, tuple) else (row,)))
        for i, row in enumerate(inputs)
    ]
    result = make_df(spark, f"at int, {schema}", rows).select(
        "at", expression.alias("value")
    )
    return [value for _, value in collect_rows(result)]


def test_discounted_price_rounds_half_cents_up(spark):
    cases = [("0.25", 50), ("10.15", 10), ("9.99", 0), ("9.99", 100), ("9.99", None)]
    price = amounts.discounted_price("base", "points")
    prices = evaluate(spark, "base decimal(12,2), points decimal(5,2)", cases, price)
    assert prices == [0.13, 9.14, 9.99, 0.0, None]


def test_divide_to_cents_rounds_only_once(spark):
    cases = [(1, 8), (-1, 8), (12_499_999_999, 100_000_000_000), (2, 3)]
    quotient = amounts.divide_to_cents(col("a"), col("b"))
    assert evaluate(spark, "a decimal(38,6), b decimal(38,6)", cases, quotient) == [
        0.13,
        -0.13,
        0.12,
        0.67,
    ]


def test_clamp_preserves_null_and_can_truncate(spark):
    clamped = amounts.clamp("x", 0, 12, truncate=True)
    assert evaluate(spark, "x double", [-3, 4.9, 99, None], clamped) == [0, 4, 12, None]


def test_is_ratio_at_least_is_exact_and_handles_negative_values(spark):
    cases = [("0.30", 3), ("0.29", 3), ("-0.30", -3), ("0.30", -3), (1, 0), (None, 1)]
    results = evaluate(
        spark,
        "a decimal(9,2), b decimal(9,2)",
        cases,
        amounts.is_ratio_at_least("a", "b", 0.1),
    )
    assert results == [True, False, True, False, False, False]


def test_format_amount_rounds_halves_away_from_zero(spark):
    texts = evaluate(
        spark,
        "x decimal(12,3)",
        ["-1234.505", "0.125", "-0.001", None],
        amounts.format_amount("x"),
    )
    assert texts == ["-1,234.51", "0.13", "0.00", None]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2025-03-09 02:30:00", "0001-01-01 00:00:00"]
    # Malformed values written by the fault injector, then near misses specific to this test.
    invalid = [
        "not_a_time",
        "2024-13-45",
        "2023/99/99",
        "",
        None,
        "2025-02-29 00:00:00",
        "2025-01-01 00:00:0Z",
    ]
    assert evaluate(
        spark, "t string", valid + invalid, times.parse_time("t")
    ) == valid + [None] * len(invalid)


def test_parse_and_format_time_support_custom_patterns(spark):
    parsed = times.parse_time("t", [times.ISO_DATE, "dd.MM.yyyy HH:mm"])
    texts = ["2025-03-09", "09.03.2025 02:30", "09x03x2025 02:30"]
    assert evaluate(
        spark, "t string", texts, times.format_time(parsed, "HH:mm dd/MM/yyyy")
    ) == [
        "00:00 09/03/2025",
        "02:30 09/03/2025",
        None,
    ]
    with pytest.raises(ValueError, match="yyyy"):
        times.parse_time("t", ["HH:mm"])


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst_gap = ["2025-03-09 01:50:30"]
    shifted = times.shift_time("t", lit(45), "MINUTE")
    assert evaluate(spark, "t timestamp_ntz", before_dst_gap, shifted) == [
        "2025-03-09 02:35:30"
    ]
    assert evaluate(
        spark, "t timestamp_ntz", before_dst_gap, times.to_hour(shifted)
    ) == ["2025-03-09 02:00:00"]
    elapsed_minutes = times.minutes_between(
        "t", lit("2025-03-09 04:00:00").cast("timestamp_ntz")
    )
    assert evaluate(spark, "t timestamp_ntz", before_dst_gap, elapsed_minutes) == [129]


def test_date_spine_is_inclusive_and_empty_for_reversed_ranges(spark):
    periods = make_df(
        spark,
        "a date, b date",
        [("2025-02-28", "2025-03-01"), ("2025-05-02", "2025-05-01")],
    )
    assert collect_rows(periods.select(times.date_spine("a", "b"))) == [
        ("2025-02-28",),
        ("2025-03-01",),
    ]


def test_ids_are_padded_but_never_truncated(spark):
    assert evaluate(spark, "n long", [1, 12345], labels.format_id("P", 4, "n")) == [
        "P0001",
        "P12345",
    ]


def test_payment_status_ignores_only_case_and_surrounding_spaces(spark):
    statuses = evaluate(
        spark,
        "s string",
        [" PAID ", "failed", "Refunded", "Paid\t", None],
        labels.payment_status("s"),
    )
    assert statuses == ["Paid", "Failed", "Refunded", "Unknown", "Unknown"]


def test_field_parsing_round_trips_csv_writer_output(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(1000)]
    records = [rng.sample(texts, rng.randint(2, 5)) for _ in range(300)]
    with open(tmp_path / "records.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(records)
    lines = (tmp_path / "records.csv").read_text(encoding="utf-8").splitlines()
    assert (
        evaluate(
            spark,
            "line string",
            lines,
            transform(fields.split_fields("line"), fields.unquote),
        )
        == records
    )


def test_random_columns_are_independent_and_follow_their_distributions(spark):
    n = 40_000
    rng = RandomColumns(["id"], seed=5)
    columns = [
        rng.uniform("a", 2, 4),
        rng.uniform("b"),
        rng.normal("c", 10, 3),
        rng.integer("d", -2, 2),
        rng.poisson("e", 2.2, 4),
    ]
    uniform, unit_uniform, normal, integers, poisson = zip(
        *spark.range(n).select(*columns).collect()
    )
    assert 2 < min(uniform) and max(uniform) < 4
    assert abs(statistics.correlation(uniform, unit_uniform)) < 4 / math.sqrt(n)
    assert abs(
        statistics.correlation(unit_uniform[:-1], unit_uniform[1:])
    ) < 4 / math.sqrt(n)
    assert (statistics.mean(normal), statistics.stdev(normal)) == pytest.approx(
        (10, 3), abs=0.06
    )
    assert set(integers) == {-2, -1, 0, 1, 2}
    assert max(poisson) == 4
    assert_near_expectation(poisson.count(1), n, 2.2 * math.exp(-2.2))


def test_draw_scalar_depends_on_seed_and_tag():
    values = {draw_scalar(seed, tag, 0.01, 0.02) for seed in range(20) for tag in "ab"}
    assert len(values) == 40 and all(0.01 <= value < 0.02 for value in values)
