"""Unit tests for column functions. All inputs, including the malformed strings, are synthetic."""

import csv
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.functions import cells, csv_text, draws, formats, pixels, scores, stats
from tabkit.runtime import create_small_df
from tests.made_up import INF, NAN


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values of a given Spark data type."""

    def apply_function(column_fn, dtype: str, values) -> list:
        df = create_small_df(spark, enumerate(values), f"at int, v {dtype}")
        return [
            row[1]
            for row in df.select("at", column_fn(F.col("v"))).orderBy("at").collect()
        ]

    return apply_function


def test_null_markers_require_an_exact_match(evaluate):
    texts = ["", "NA", "null", "NULL", None, "na", " NA", "Null"]
    assert evaluate(cells.text_or_null, "string", texts) == [None] * 5 + texts[5:]


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {
        " 135": 135,
        "90 ": 90,
        "1.2e2": 120,
        "-1": -1,
        "+.5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    invalid = [
        "1,250",
        "140k",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "",
        ".",
        "1e",
        "7\n",
        "\t7",
        "２",
    ]
    assert evaluate(cells.parse_number, "string", valid) == list(valid.values())
    assert evaluate(cells.parse_number, "string", invalid) == [None] * len(invalid)


def test_bins_include_their_lower_edge(evaluate):
    values = [0.0, 179.9, 180.0, 359.0, 360.0, INF, -0.1, NAN, None]
    actual = evaluate(
        lambda v: cells.bin_index(v, (0, 180, 300, 360)), "double", values
    )
    assert actual == [0, 0, 1, 2, 3, 3, None, None, None]
    with pytest.raises(ValueError, match="rise"):
        cells.bin_index(F.lit(1.0), (0, 5, 5))


def test_random_csv_fields_round_trip(evaluate):
    alphabet, rng, rows, lines = "a ,\"\\#;\t'é\r\n", random.Random(1), [], []
    for _ in range(3000):
        rows.append(["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "abc"])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(rows[-1])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert all(evaluate(lambda v: csv_text.has_fields(v, 3), "string", lines))
    parsed = evaluate(csv_text.split_fields, "string", lines)
    assert parsed == rows


def test_rejects_malformed_csv_lines(evaluate):
    malformed = [
        "",
        "a,b",
        "a,b,c,d",
        'a,b,"c',
        'a,b"b,c',
        'a,"b" ,c',
        'a, "b",c',
        "a;b;c",
    ]
    assert not any(evaluate(lambda v: csv_text.has_fields(v, 3), "string", malformed))


def test_parses_very_long_quoted_field(evaluate):
    line = 'a,"' + 'x"",' * 200_000 + '",c'
    assert evaluate(lambda v: csv_text.has_fields(v, 3), "string", [line]) == [True]
    (fields,) = evaluate(csv_text.split_fields, "string", [line])
    assert fields == ["a", 'x",' * 200_000, "c"]


def test_parses_line_with_many_fields(evaluate):
    line = '"a",b,' * 50_000
    assert evaluate(csv_text.has_fields, "string", [line, line + '"']) == [True, False]
    assert evaluate(csv_text.split_fields, "string", [line]) == [
        ["a", "b"] * 50_000 + [""]
    ]


def test_bernoulli_draws_are_unbiased_and_independent_across_salts_and_seeds(spark):
    draw_cols = [
        draws.bernoulli_draw(salt, seed, 0.5, "id") for salt, seed in ("a1", "b1", "a2")
    ]
    counts = [
        row["count"]
        for row in spark.range(40_000).groupBy(*draw_cols).count().collect()
    ]
    assert counts == pytest.approx([5000] * 8, abs=300)


def test_argmax_returns_first_index_on_ties(evaluate):
    assert evaluate(scores.argmax, "array<float>", [[1, 3, 3], [2, 2, 2], None]) == [
        1,
        0,
        None,
    ]


def test_cross_entropy_is_invariant_to_large_logit_shifts(evaluate):
    shifted = [[shift, shift + 1, shift + 2] for shift in (0.0, 5000.0, -5000.0)]
    losses = evaluate(
        lambda v: scores.cross_entropy(v, F.lit(1)), "array<float>", shifted
    )
    assert losses == pytest.approx(
        [math.log(1 + math.e + math.e**2) - 1] * 3, rel=1e-14
    )


def test_horizontal_flip_reverses_each_row_and_is_its_own_inverse(evaluate):
    image = [[1, 2, 3], [4, 5, 6]]
    dtype = "array<array<smallint>>"
    assert evaluate(pixels.mirrored, dtype, [image]) == [[[3, 2, 1], [6, 5, 4]]]
    assert evaluate(lambda v: pixels.mirrored(pixels.mirrored(v)), dtype, [image]) == [
        image
    ]


def test_spark_pixel_scaling_matches_numpy(evaluate):
    (scaled,) = evaluate(
        pixels.normalized, "array<array<smallint>>", [[list(range(256))]]
    )
    assert scaled == pixels.scale_pixel(np.arange(256)).tolist()
    assert (scaled[0], scaled[-1]) == (-1, 1)


def test_fixed_point_rounds_half_away_from_zero(evaluate):
    cases = {
        0.0078125: "0.007813",
        -0.0078125: "-0.007813",
        1234567.0: "1234567.000000",
        1e-9: "0.000000",
        None: "n/a",
        NAN: "nan",
        INF: "inf",
        -INF: "-inf",
    }
    assert evaluate(
        lambda v: formats.format_fixed_point(v, 6), "double", cases
    ) == list(cases.values())


def test_percent_rounds_half_up_exactly(evaluate):
    fractions = [
        [13, 16],
        [1, 3],
        [1, 1],
        [0, 9],
        [57, 80_000],
        [10**15 - 1, 10**15],
        [0, 0],
    ]
    actual = evaluate(lambda v: formats.percent(v[0], v[1]), "array<bigint>", fractions)
    assert actual == [
        "81.2500%",
        "33.3333%",
        "100.0000%",
        "0.0000%",
        "0.0713%",
        "100.0000%",
        "n/a",
    ]


def test_chi_square_p_value_matches_closed_forms(evaluate):
    cases = [[3.84, 1.0], [5.0, 2.0], [0.0, 3.0], [0.0, 0.0], [1e12, 1e6]]
    p_values = evaluate(
        lambda v: stats.chi_square_p_value(v[0], v[1]), "array<double>", cases
    )
    assert p_values == pytest.approx(
        [math.erfc(math.sqrt(1.92)), math.exp(-2.5), 1, 1, 0]
    )
