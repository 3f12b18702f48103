"""Small synthetic input tables for tests. Many rows are deliberately malformed."""

import math
import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabkit.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
NON_FINITE_VALUES = [None, NAN, INF, -INF]
MISSING_VALUES = [None, "", "NA", "null", "NULL"]
HEADER = ",".join(TABLE_SCHEMAS["loan_applications"])
START = datetime(2025, 3, 9, 1, 30)


def write_tables(output_dir: Path, template_dir: str, **tables: list[tuple]) -> str:
    """Write the given tables using their schemas in `template_dir`, and copy the other tables."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        source = Path(template_dir) / f"{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name in tables:
            schema = pq.read_schema(source)
            records = [
                dict(zip(schema.names, row, strict=True)) for row in tables[name]
            ]
            pq.write_table(pa.Table.from_pylist(records, schema), target)
        else:
            shutil.copyfile(source, target)
    return str(output_dir)


def awkward(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "loan_applications": _make_applications(rng),
        "loan_csv_lines": _make_csv_lines(rng),
        "loan_predictions": _make_predictions(rng),
        "price_bars": _make_bars(rng),
        "price_forecasts": _make_forecasts(rng),
        "garment_images": _make_images(rng),
        "image_logits": _make_logits(rng),
        "training_runs": _make_runs(rng),
        "epoch_log": _make_epochs(rng),
        "batch_log": _make_batches(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_bar(
    ticker: str, day: date, close: float | None, fetch_offset_hours: float = 18
) -> tuple:
    fetched_at = datetime(day.year, day.month, day.day) + timedelta(
        hours=fetch_offset_hours
    )
    return ticker, day, None, None, None, close, None, fetched_at


def _choose_value(
    rng: random.Random, typical: list, edge_cases: list, edge_case_rate: float = 0.15
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _make_application(rng: random.Random, loan_id: str | None) -> tuple:
    malformed = [
        "1,250",
        "140k",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "１２",
        "\t7",
        "1_0",
        ".",
    ]
    parseable = [" 135", "90 ", "1.2e2", "+100", "5.", ".5", "-1", "-0", "0" * 19]
    credit = _choose_value(
        rng, ["1", "1", "0"], [*MISSING_VALUES, "1.0", "yes", "-1", "0.5"]
    )
    return (
        loan_id,
        _choose_value(
            rng, ["Male", "Female"], [*MISSING_VALUES, "male", "Male ", "na", "it's"]
        ),
        _choose_value(
            rng, ["Yes", "No"], [*MISSING_VALUES, " NA", "\\", 'a\\"b', '"', '""', "#"]
        ),
        _choose_value(rng, ["0", "1", "3+"], [*MISSING_VALUES, "２", "\U0001f600"]),
        _choose_value(
            rng,
            ["Graduate", "Not Graduate"],
            [*MISSING_VALUES, 'Graduate, "evening"', " ", ","],
        ),
        _choose_value(rng, ["No"], MISSING_VALUES),
        _choose_value(
            rng, [0, 2999, 3000, 4500, 6000, 9999, 10000], [None, -5, 10**15]
        ),
        _choose_value(
            rng, [0.0, 0.0, 1500.5, 3000.0], [*NON_FINITE_VALUES, -0.0, -9e5, 1e30]
        ),
        _choose_value(
            rng,
            ["99", "100", "150", "200", "350"],
            [*MISSING_VALUES, *malformed, *parseable],
            0.4,
        ),
        _choose_value(
            rng, ["360"], [*MISSING_VALUES, "180", "300", "360.0", "480", "0"]
        ),
        credit,
        _choose_value(
            rng,
            ["Urban", "Rural"],
            [*MISSING_VALUES, "x" * 3000, f"note {rng.random()}"],
            0.3,
        ),
        _choose_value(
            rng,
            ["N" if credit == "0" else "Y"],
            [*MISSING_VALUES, "y", "N", "Y", "N"],
            0.3,
        ),
    )


def _make_applications(rng: random.Random) -> list[tuple]:
    rows = [
        _make_application(rng, loan_id)
        for loan_id in [*map("L{}".format, range(300)), "", "NA"]
    ]
    return _add_duplicates(rng, rows) + rows[:1] * 40


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        quoted = rng.random() < 0.2 or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if quoted else text

    def make_line() -> str:
        loan_id = _choose_value(
            rng, [f"L{rng.randrange(250, 400)}"], MISSING_VALUES, 0.1
        )
        valid = ",".join(map(format_field, _make_application(rng, loan_id)))
        malformed = [
            "",
            " ",
            valid[:30],
            valid + ",more",
            valid.replace(",", ";"),
            f'"{valid}',
            "," * 12,
        ]
        return _choose_value(
            rng, [valid], [*malformed, f'a"b{valid}', HEADER, f"a\rb{',1' * 12}"], 0.25
        )

    row_counts = {
        "b.csv": 120,
        "B.csv": 40,
        "é 100%+=/x.csv": 30,
        "_one.csv": 1,
        "": 3,
        "bare.csv": 0,
    }
    return [
        (file_name, line_no, make_line() if line_no > 1 else HEADER)
        for file_name, n_rows in row_counts.items()
        for line_no in range(1, n_rows + 2)
    ]


def _make_predictions(rng: random.Random) -> list[tuple]:
    predictions = {
        f"L{n}": _choose_value(rng, ["Y", "N"], [None, "y", ""])
        for n in range(0, 320, 2)
    }
    rows = [
        (loan, model, status)
        for loan, status in predictions.items()
        for model in ("twin", "Twin")
    ]
    rows += [(loan, "never", "N") for loan in predictions] + [("gone", "unjudged", "Y")]
    return _add_duplicates(rng, rows)


def _date_range(start: date, count: int, step_days: int) -> list[date]:
    return [start + timedelta(days=step_days * n) for n in range(count)]


_EVALUATED_DAYS = _date_range(date(2021, 12, 1), 90, 10)


def _make_bars(rng: random.Random) -> list[tuple]:
    boundary_days = [
        day
        for year in (2014, 2021, 2023)
        for day in _date_range(date(year, 12, 31), 2, 1)
    ]
    days_by_ticker = {
        "LONG": [
            *_date_range(date(2014, 9, 1), 70, 35),
            *boundary_days,
            *_EVALUATED_DAYS,
        ],
        "long": [*_date_range(date(2021, 1, 1), 30, 1), *_EVALUATED_DAYS[4:]],
        "FEW": _EVALUATED_DAYS,
        "NOVAL": [
            *_date_range(date(2020, 1, 1), 45, 3),
            *_date_range(date(2024, 5, 1), 8, 1),
        ],
        "LATE": _date_range(date(2022, 6, 1), 70, 9),
        "THIRTY": _date_range(date(2019, 1, 1), 30, 1),
        "OLD": _date_range(date(2014, 1, 1), 40, 1),
    }
    rows = [
        make_bar("FLAT", day, 12.5)
        for day in [*_date_range(date(2020, 1, 1), 40, 2), *_EVALUATED_DAYS]
    ]
    rows += [
        make_bar("VOID", day, rng.choice(NON_FINITE_VALUES))
        for day in _EVALUATED_DAYS[:5]
    ]
    for ticker, days in days_by_ticker.items():
        close = 100.0
        for day in sorted(days):
            close += rng.randint(-300, 320) / 100
            rows.append(make_bar(ticker, day, close))
            while rng.random() < 0.3:
                restated = rng.choice([close, close + 1, close - 1, *NON_FINITE_VALUES])
                rows.append(
                    make_bar(ticker, day, restated, rng.choice([10, 18, 40, 9000]))
                )
    return _add_duplicates(rng, rows)


def _make_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker in ("LONG", "FLAT", "FEW", "LATE", "NONE"):
        for day in [*_EVALUATED_DAYS, date(2023, 12, 30)]:
            shared_forecast, other_forecast = (
                _choose_value(rng, [rng.uniform(-0.5, 1.5)], NON_FINITE_VALUES)
                for _ in range(2)
            )
            rows += [
                (ticker, day, model, shared_forecast) for model in ("twin", "Twin")
            ]
            rows.append(
                (ticker, day, "early" if day.year < 2024 else "late", other_forecast)
            )
    return _add_duplicates(rng, rows)


def make_pixels(rng: random.Random, bright_row: int = 0) -> list[list[int]]:
    return [
        [255 if r // 2 == bright_row else rng.randrange(60) for _ in range(28)]
        for r in range(28)
    ]


def _make_images(rng: random.Random) -> list[tuple]:
    row, other_rows = [0] * 28, [[0] * 28] * 27
    edge_cases = [
        None,
        [],
        other_rows,
        [*other_rows, row, row],
        [*other_rows, None],
        [*other_rows[1:], row[1:], [*row, 0]],
        *([*other_rows, [*row[1:], pixel]] for pixel in (None, -1, 256, 0)),
        [*other_rows, [None] * 28],
    ]
    rows = [
        (-1 - n, ("train", "test")[n % 2], n, pixels)
        for n, pixels in enumerate(edge_cases)
    ]
    for n in range(170):
        image_set = _choose_value(
            rng, ["train", "train", "train", "test"], ["Train", "", "é/x"], 0.1
        )
        label = _choose_value(rng, [n % 9], [None, -1, 10, 2**40], 0.08)
        rows.append((n * n, image_set, label, make_pixels(rng, n % 9)))
    return rows


def _make_logits(rng: random.Random) -> list[tuple]:
    def make_scores() -> list | None:
        valid = [rng.randint(-12, 12) / 4 for _ in range(10)]
        malformed = [
            None,
            [],
            valid[1:],
            [*valid, 1.0],
            *([*valid[1:], value] for value in NON_FINITE_VALUES),
        ]
        return _choose_value(
            rng, [valid, [1000 * score for score in valid], [1.0] * 10], malformed, 0.25
        )

    image_ids = [*(n * n for n in range(120)), -1, -2, 2]
    rows = [
        (run, image_id, make_scores())
        for run in (1, 2, 7, 500)
        for image_id in image_ids
    ]
    return _add_duplicates(rng, [*rows, (3, 2, [0.0] * 10), (4, 1, None)])


def _make_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run,
            rng.choice(["mlp_wide", "lstm"]),
            rng.choice([[64], [64, 64], []]),
            0.001,
            rng.choice([None, 0.2]),
            None,
            64,
            rng.choice([5, 200]),
            START,
            None,
        )
        for run in range(2, 30)
    ]


def _make_epochs(rng: random.Random) -> list[tuple]:
    loss_curves = {
        1: [1.0] * 40,
        2: [NAN] * 15 + [0.5],
        3: [NAN, INF, 0.0078125, -INF, -INF],
        4: [1.0] + [2.0] * 14 + [None] * 3 + [0.9] + [0.9] * 15,
        5: [None] * 25,
        6: [1.0] + [1.5] * 14,
    }
    for run in range(7, 27):
        typical = [n / 128 for n in range(40, 200)]
        loss_curves[run] = [
            _choose_value(rng, typical, [None, NAN, INF, 1234567.5])
            for _ in range(3 * run)
        ]
    rows = []
    for run, losses in loss_curves.items():
        for epoch, loss in enumerate(losses, start=1):
            train_loss = (
                NAN
                if run == 2
                else _choose_value(
                    rng, [1 / 128, -3 / 128, 1e-9, 0.25], NON_FINITE_VALUES
                )
            )
            accuracy = _choose_value(rng, [81.125, 50.0], NON_FINITE_VALUES)
            if run < 7 or rng.random() < 0.9:
                rows.append((run, epoch, train_loss, loss, accuracy, START))
            if run >= 7 and rng.random() < 0.15:
                logged_at = START + timedelta(minutes=rng.choice([-5, 45, 100]))
                rows.append(
                    (run, epoch, 0.5, rng.choice([None, 0.25, 3.0]), 10.0, logged_at)
                )
    rows += [
        (28, 1, 1.0, 1.0, None, START),
        (28, 1, 1.0, None, None, START + timedelta(days=1)),
    ]
    return _add_duplicates(rng, rows)


def _make_batches(rng: random.Random) -> list[tuple]:
    rows = [
        (9, 1, "val", 0, 0, 1.0, 0, START),
        (9, 2, "train", 0, 64, NAN, None, START),
    ]
    for run, epoch, phase in (
        (r, e, p) for r in (1, 2) for e in (1, 2) for p in ("train", "val")
    ):
        for batch_no in range(12):
            batch_size = rng.choice([64, 64, 7, 0])
            loss = _choose_value(rng, [rng.random()], NON_FINITE_VALUES)
            n_correct = _choose_value(rng, [rng.randint(0, batch_size)], [None])
            phase_name = _choose_value(rng, [phase], [phase.title()])
            rows.append(
                (run, epoch, phase_name, batch_no, batch_size, loss, n_correct, START)
            )
    return _add_duplicates(rng, rows)
