"""Small synthetic input tables covering the edge cases that the declared schemas allow.

They include nulls in nullable columns, duplicate rows, ties, boundary values, orphaned foreign keys and IDs that
exceed 32 bits. Most tables are skewed, with one hot key holding a third of the rows.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.plans.inputs import SCHEMAS
from tests.support.deliveries import generate_edge_case_deliveries

LARGE_ID = 2**40
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NAMES = [
    "Sänger",
    "Schulz",
    "sander",
    "Stein",
    'O"Neil',
    "a,b",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "",
    "Zoë",
    "𝒳",
    "#1",
]
CATEGORIES = ["Insurance", "Pension", "Investment", "Mortgage", "insurance", "Leasing"]
STATUSES = (
    ["Active"] * 4 + ["Cancelled"] * 3 + ["Completed", "cancelled", "Active ", ""]
)
VALID_DATE_KEYS = [
    20200101,
    20200229,
    20201231,
    20210102,
    20210103,
    20240615,
    20250310,
    20251231,
    20260101,
    20261231,
]
INVALID_DATE_KEYS = [20191231, 20270101, 20210229, 20251301, 0, -20250101]


def write_tables(directory: Path, tables: dict[str, list[tuple]], files: int) -> str:
    """Write each input table in random row order across `files` Parquet files. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        Random(name).shuffle(rows)
        (directory / f"{name}.parquet").mkdir()
        for part in range(files):
            pq.write_table(
                pa.Table.from_pylist(rows[part::files], schema),
                directory / f"{name}.parquet/{part}.parquet",
            )
    return str(directory)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "dim_adviser": _generate_advisers(rng),
        "dim_client": _generate_clients(rng),
        "dim_product": _generate_products(rng),
        "fact_contracts": _generate_contracts(rng),
        "staging_lines": generate_edge_case_deliveries(),
        "contract_intake": _add_duplicates(rng, _generate_messages(rng)),
        "screening_tests": _add_duplicates(rng, _generate_screening_tests(rng)),
        "application_outcomes": _add_duplicates(rng, _generate_applications(rng)),
        "sample_draws": _generate_draws(rng),
        "wealth_panel": _generate_wealth_panel(rng),
        "bet_ledger": _add_duplicates(rng, _generate_bets(rng)),
        "batting_lines": _add_duplicates(rng, _generate_batting(rng)),
        "lineitem": _generate_supplies(rng),
        "player_pairs": _generate_pairs(rng),
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _random_skewed_key(rng: Random, num_keys: int) -> int:
    return LARGE_ID if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.05 else value


def _random_amount(rng: Random) -> Decimal:
    boundaries = [
        0,
        -1,
        1,
        500_000,
        15_000_000,
        15_000_001,
        -2_500_050,
        10_000_000,
        100_000_000,
        1_050,
    ]
    return Decimal(
        rng.choice(boundaries) if rng.random() < 0.5 else rng.randrange(90_000_000)
    ).scaleb(-2)


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2026, 10, 1, 23) + timedelta(hours=rng.randrange(6) * 13)


def _generate_advisers(rng: Random) -> list[tuple]:
    regions = ["Köln", "Köln", "köln", "Ulm", "Ulm "]
    levels = ["Junior", "Mid", "Senior", "Trainee"]
    hire_dates = [date(2020, 2, 29), date(2019, 12, 31), date(2024, 6, 30)]
    return [
        (
            key,
            f"A{key}",
            rng.choice(NAMES),
            rng.choice(NAMES),
            rng.choice(regions),
            rng.choice(levels),
            rng.choice(hire_dates),
            key % 3 > 0,
        )
        for key in [*range(30), LARGE_ID]
    ]


def _generate_clients(rng: Random) -> list[tuple]:
    birth_dates = [date(year, 12, 31) for year in (2030, 1997, 1996, 1982, 1981, 1967)]
    rows = [
        (
            key,
            f"K{key}",
            rng.choice(NAMES),
            rng.choice(NAMES),
            rng.choice(birth_dates),
            rng.choice([None, "", "Female"]),
            rng.choice(NAMES),
            "Germany",
            rng.choice(["Web", "web", "Event"]),
        )
        for key in [*range(38), LARGE_ID]
    ]
    return rows + [
        (
            99,
            "K99",
            "No",
            "Contracts",
            date(1900, 1, 1),
            None,
            "Ulm",
            "Germany",
            "Partner",
        )
    ]


def _generate_products(rng: Random) -> list[tuple]:
    return [
        (
            key,
            f"P{key}",
            rng.choice(["Plan", "plan", "Ärger"]),
            CATEGORIES[key % 6],
            rng.choice("XYZ"),
            rng.choice(["Low", "High"]),
        )
        for key in [*range(11), 50, LARGE_ID]
    ]


def _generate_contracts(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        value, months = _random_amount(rng), rng.choice([0, -12, 1, 7, 120, 360])
        commission = round(
            value * rng.choice([Decimal("0.04"), Decimal("0.048"), Decimal("0.01")]), 2
        )
        premium = round(value / (months or 1), 2) + rng.choice(
            [0, 0, Decimal("0.01"), Decimal("0.02")]
        )
        foreign_keys = (
            _random_skewed_key(rng, 14) - rng.choice([0] * 30 + [100]),
            _random_skewed_key(rng, 40),
            _random_skewed_key(rng, 12),
        )
        date_key = rng.choice(VALID_DATE_KEYS * 4 + INVALID_DATE_KEYS)
        rows.append(
            (
                *foreign_keys,
                date_key,
                value,
                commission,
                rng.choice([premium, None]),
                months,
                rng.choice(STATUSES),
            )
        )
    tied_commission = Decimal("9000000.00")
    rows += [
        (adviser, 1, 1, 20220101, Decimal("0.00"), tied_commission, None, 12, "Active")
        for adviser in range(15, 28)
    ]
    rows += [
        (1, 1, 1, date_key, Decimal(value), Decimal("0.00"), None, 1, "Active")
        for date_key, value in ((20220401, "0.01"), (20220701, "1.01"))
    ]
    return [(LARGE_ID + 3 * i, f"C{i}", *row) for i, row in enumerate(rows)]


def _generate_messages(rng: Random) -> list[tuple]:
    dates = [date(2020, 1, 1), date(2026, 12, 31)] * 4 + [
        date(2019, 12, 31),
        date(2071, 1, 1),
    ]
    factors = [None, Decimal("1.005"), Decimal("9.999"), Decimal("-0.500")]

    def random_payload() -> tuple:
        contract_id = rng.choice(
            [
                f"C{rng.randrange(470, 560)}",
                f"C{rng.randrange(470, 560)}",
                "C1",
                "c1",
                "X" * 31,
            ]
        )
        foreign_keys = (rng.randrange(33), rng.randrange(41), rng.randrange(12))
        terms = (
            rng.choice(dates),
            _random_amount(rng),
            rng.choice(factors),
            rng.choice([0, -1, 4, 8, 12, 100, 32767]),
        )
        return (contract_id, *foreign_keys, *terms, rng.choice([*STATUSES, "S" * 21]))

    return [
        (
            LARGE_ID + i,
            *[_maybe_null(rng, value) for value in random_payload()],
            _random_timestamp(rng),
        )
        for i in range(500)
    ]


def _generate_screening_tests(rng: Random) -> list[tuple]:
    def random_result() -> tuple:
        group = rng.choice(["general", "general", "risk", "Risk"])
        lab = rng.choice(["North", "north", "South"])
        return (
            group,
            lab,
            rng.randrange(4),
            _random_timestamp(rng),
            rng.random() < 0.3,
            rng.random() < 0.5,
        )

    rows = [
        (
            _random_skewed_key(rng, 150),
            *[_maybe_null(rng, value) for value in random_result()],
        )
        for _ in range(400)
    ]
    rows += [(200, "risk", "Always", 1, _random_timestamp(rng), True, True)] * 400
    rows += [
        (201, "general", "Never", 1, _random_timestamp(rng), i % 2 == 0, False)
        for i in range(300)
    ]
    rows += [
        (202, "risk", "Perfect", 1, None, infected, infected)
        for infected in (True, False)
    ]
    return [(LARGE_ID + i, *row) for i, row in enumerate(rows)]


def _generate_applications(rng: Random) -> list[tuple]:
    outcomes = ["rejection"] * 5 + ["interview", "offer", "Rejection", "", None]
    rows = [
        (
            _random_skewed_key(rng, 25),
            rng.choice(["A", "B", "C", "a", None]),
            rng.choice(outcomes),
            _random_timestamp(rng),
        )
        for _ in range(300)
    ]
    rows += [(30, "B", None, _random_timestamp(rng))]
    rows += [
        (31, "A", outcome, datetime(2026, 1, 1))
        for outcome in ["interview"] * 450 + ["rejection"] * 1510
    ]
    return [(LARGE_ID + i, *row) for i, row in enumerate(rows)]


def _generate_draws(rng: Random) -> list[tuple]:
    bin_edges = [0.0, 0.2, 0.4, 0.6, 0.6000000000000001, 0.8, 1.0]
    rows = [
        (
            "uniform",
            batch,
            rng.choice(bin_edges) if rng.random() < 0.2 else rng.random(),
            rng.random(),
        )
        for batch, size in enumerate(
            [100, 100, 100, 100, 99, 101, 100, 100, 100, 100, 100]
        )
        for _ in range(size)
    ]
    rows += [
        ("uniform", batch, x, 0.5)
        for batch in (0, 20)
        for x in [*NULL_AND_NON_FINITE_VALUES, -1.0, 1.5]
    ]
    rows += [("uniform", 21, 0.5, y) for y in NULL_AND_NON_FINITE_VALUES]
    samples_by_series = {
        "resonance": [math.tan(math.pi * (rng.random() - 0.5)) for _ in range(230)]
        + [-20.0, 20.0, 0.0, -0.0, 1e6],
        "normal": [round(rng.gauss(0, 1), 1) for _ in range(210)] + [0.0, 50.0, -50.0],
        "exponential": [rng.expovariate(0.5) for _ in range(60)] + [-1.0, 0.0, 900.0],
        "beta": [rng.betavariate(2, 5) for _ in range(60)]
        + [-1.0, 0.0, 1.0, 2.0, 1e-12],
        "stuck": [0.1] * 250,
        "almost stuck": [0.3, 0.1 + 0.2] * 3,
        "single": [4.0],
        "void": [],
        None: [float(rng.randrange(5)) for _ in range(40)],
    }
    rows += [
        (series, LARGE_ID, x, None)
        for series, samples in samples_by_series.items()
        for x in samples + NULL_AND_NON_FINITE_VALUES
    ]
    rng.shuffle(rows)
    return [(i * i * 10_000 - 50, *row) for i, row in enumerate(rows)]


def _generate_wealth_panel(rng: Random) -> list[tuple]:
    wealth_by_period = [
        [10.0] * 100,
        [0.0] * 12,
        [7.5],
        [-3.0, -1.0],
        [],
        [1.0, 2.0, 3.0, 4.0],
        [0.5] * 16 + [1.0, 2.0, 4.0, 8.0],
        [1.0] * 17 + [9.0] * 3,
        [0.0, -0.0] * 10 + [5.0],
        [5.0] * 110
        + [round(5 * rng.paretovariate(1.2), 2) for _ in range(191)]
        + [-20.0],
        [float(rng.randrange(12)) for _ in range(101)],
    ]
    biases = [0.1, -0.1, 0.11, -0.11, 0.0, 0.3, -0.25] * 3 + NULL_AND_NON_FINITE_VALUES
    return [
        (LARGE_ID + household, period, wealth, rng.choice(biases))
        for period, wealth_values in enumerate(wealth_by_period)
        for household, wealth in enumerate(wealth_values + NULL_AND_NON_FINITE_VALUES)
    ]


def _generate_bets(rng: Random) -> list[tuple]:
    rows = []
    for step in rng.sample(range(-50, LARGE_ID), 600):
        stake = Decimal(rng.choice(["0.10", "100.00", "250.00", "500.00", "1000.00"]))
        balance_change, outcome = stake * rng.choice([-1, -1, 0, 1, 1]), rng.choice(
            ["heads", "tails", "tails", "Heads"]
        )
        strategy = rng.choice(["classic", "classic", "modified", "Classic"])
        rows.append(
            (
                _random_skewed_key(rng, 25),
                step,
                strategy,
                *[
                    _maybe_null(rng, value)
                    for value in (stake, balance_change, outcome)
                ],
            )
        )
    rows += [
        (40, step, "patient", Decimal("0.10"), Decimal("-0.10"), "tails")
        for step in range(1100)
    ]
    rows += [(41, 1, "rash", Decimal("1000.01"), Decimal("1000.01"), "heads")]
    return rows + [(42, 1, "on credit", None, Decimal("-2000.00"), None)]


def _generate_batting(rng: Random) -> list[tuple]:
    rows = [
        (
            player,
            _random_skewed_key(rng, 3),
            season,
            week,
            _maybe_null(rng, rng.randrange(-1, 5)),
            _maybe_null(rng, rng.randrange(-1, 9)),
        )
        for player in range(16)
        for season in rng.sample(range(2021, 2027), rng.randrange(1, 6))
        for week in range(4)
    ]
    int32_max = 2**31 - 1
    rows += [
        (player, 8, season, week, int32_max - player, int32_max - player + 20)
        for player in (20, 21)
        for season in (1, 2)
        for week in range(3)
    ]
    careers = {
        30: [(12, 48), (183, 582), (190, 654)],
        31: [(104, 411), (45, 140), (163, 495)],
    }
    return rows + [
        (player, 9, season, 1, *stats)
        for player, season_stats in careers.items()
        for season, stats in enumerate(season_stats)
    ]


def _generate_supplies(rng: Random) -> list[tuple]:
    return [
        (rng.choice([None, 0, 1, 1, LARGE_ID]), rng.choice(["R", "N", "r", None]))
        for _ in range(60)
    ] + [(9, "N")]


def _generate_pairs(rng: Random) -> list[tuple]:
    requests = [
        [
            _maybe_null(rng, value)
            for value in (_random_skewed_key(rng, 3), *rng.choices(range(18), k=2))
        ]
        for _ in range(120)
    ]
    requests += [(9, 30, 31)] * 60 + [(9, 31, 30), (8, 21, 20), (8, 20, 30)]
    return [(LARGE_ID + i, *request) for i, request in enumerate(requests)]
