"""A small synthetic loan portfolio for tests, covering the edge cases that the table schemas allow.

The data is skewed: one borrower holds a third of the loans and one loan gets a third of the servicing messages.
Feeds are shuffled, contain duplicates and are split across several files.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from lossbook.sources import schemas
from tests.support import write_parquet

FEED_FILES = 3

EDGE_CASE_CODES = [
    "",
    " ",
    " B7",
    "B7 ",
    "b7",
    'B"7',
    "B,7",
    "B\n7",
    "B\r\n7",
    "B\\",
    "#B7",
    "null",
]
EDGE_CASE_CODES += ["Bé", "Bé", "😀" * 20]
BORROWER_CODES = [f"B{number}" for number in range(285)] + EDGE_CASE_CODES
NEW_BORROWER_CODES = [f"N{number}" for number in range(30)] + ["n1", "N1 "]
LOAN_CODES = [f"L{number}" for number in range(895)] + [
    "l1",
    "L1 ",
    'L"1,\n',
    "Lé",
    "L😀",
]
STATUSES = (
    ["Salaried"] * 40
    + ["Pensioner", "Trainee", ""] * 15
    + ["salaried", "Salaried ", "base", "0"]
)
STATUSES += [f"Trade {number}" for number in range(80)]

_INVALID_DOUBLES = [None, math.nan, math.inf, -math.inf, 1e300]
_QUARTER_START = datetime(2024, 10, 1)


def write(folder: Path, seed: int = 7) -> None:
    generator = _DataGenerator(seed)
    base_tables = {
        schemas.BORROWERS: generator.borrowers,
        schemas.LOANS: generator.loans,
        schemas.PREDICTIONS: generator.predictions(),
        schemas.ECL_SNAPSHOT: generator.snapshot(),
        schemas.FEATURE_INFORMATION_VALUES: generator.feature_values(),
        schemas.MACRO: generator.macro(),
        schemas.FEATURE_CUTS: generator.cuts(),
    }
    for table, rows in base_tables.items():
        write_parquet(folder / f"{table.name}.parquet", table, rows)
    feeds = {
        schemas.BORROWER_FEED: [generator.borrower_message() for _ in range(120)],
        schemas.LOAN_FEED: [generator.loan_message() for _ in range(300)],
        schemas.SCORE_FEED: [generator.score_message() for _ in range(700)],
        schemas.LOAN_UPDATES: [generator.servicing_message() for _ in range(900)],
        schemas.BORROWER_REMOVALS: [
            dict(borrower_code=code)
            for code in ["B0", "B0", "B7 ", "B12", "B99", "X", None]
        ],
    }
    for table, messages in feeds.items():
        feed_rows = generator.delivered(table, messages)
        for part in range(FEED_FILES):
            write_parquet(
                folder / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                feed_rows[part::FEED_FILES],
            )
    for table, rows in (
        (schemas.LOAN_DEFAULTS, generator.defaults()),
        (schemas.MACRO_SCENARIOS, generator.scenarios()),
    ):
        write_parquet(folder / f"{table.name}.parquet", table, rows)


class _DataGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.borrowers = [
            self._borrower(3 * i - 6, code) for i, code in enumerate(BORROWER_CODES)
        ]
        self.loans = [self._loan(2 * i + 1, code) for i, code in enumerate(LOAN_CODES)]

    def mostly(self, default, *edge_cases, share=0.1):
        return self.choice(edge_cases) if self.random() < share else default

    def decimal(self, low: float, high: float, scale: int = 2) -> Decimal:
        return Decimal(f"{self.uniform(low, high):.{scale}f}") + 0

    def _borrower(self, borrower_id: int, code: str) -> dict:
        return dict(
            borrower_id=borrower_id,
            borrower_code=code,
            age=self.mostly(self.randint(18, 80), -3, 30, 2**31 - 1),
            employment_status=self.choice(STATUSES),
            annual_income=self.mostly(
                self.decimal(9000, 90000), Decimal(0), Decimal("9999999999.99")
            ),
            debt_to_income_ratio=self.mostly(
                self.decimal(0, 0.8, 4), Decimal("0.4"), Decimal("-9.9999")
            ),
            credit_score_bureau=self.mostly(self.randint(300, 850), 0, 600),
            created_at=self.mostly(datetime(2023, 3, 26, 2, 30), None),
        )

    def _loan(self, loan_id: int, code: str) -> dict:
        borrower = self.mostly(
            self.choice(self.borrowers), self.borrowers[0], share=1 / 3
        )
        is_bad = self.random() < (
            0.45 if borrower["credit_score_bureau"] < 500 else 0.08
        )
        return dict(
            loan_id=loan_id,
            loan_code=code,
            borrower_id=self.mostly(borrower["borrower_id"], None, 5000, share=0.04),
            origination_date=date(2020, 1, 1) + timedelta(self.randint(0, 1900)),
            loan_amount=self.mostly(
                self.decimal(500, 90000), Decimal(10000), share=0.4
            ),
            interest_rate_pct=self.decimal(0.02, 0.12, 3),
            term_months=self.choice([0, 12, 60, 84, 360]),
            collateral_value=self.mostly(
                self.decimal(0, 60000), Decimal(0), Decimal("-7000.01"), Decimal(100)
            ),
            current_balance=self.mostly(
                self.decimal(1, 70000),
                Decimal(0),
                Decimal("-250.10"),
                Decimal("2.50"),
                Decimal(900000),
                share=0.2,
            ),
            days_past_due=self.mostly(
                120 if is_bad else 0, -5, 1, 29, 30, 89, 90, share=0.3
            ),
            is_defaulted=1 if is_bad else self.mostly(0, 2, -1),
            created_at=self.mostly(datetime(2024, 1, 5, 8), None),
        )

    def _pd(self) -> Decimal:
        edge_cases = map(
            Decimal,
            ["0", "1", "0.1", "0.099999", "0.5", "0.02", "0.02", "2.5", "-0.04"],
        )
        return self.mostly(self.decimal(0, 0.15, 6), *edge_cases, share=0.4)

    def predictions(self) -> list[dict]:
        codes = [
            code for code in BORROWER_CODES if code == "B0" or self.random() < 0.9
        ] + ["gone", "N3"]
        return [
            dict(
                pred_id=10 + 2 * i,
                borrower_code=code,
                pd_12m=self._pd(),
                pd_lifetime=self._pd(),
                scorecard_points=self.mostly(
                    self.randint(450, 760),
                    -7,
                    499,
                    500,
                    599,
                    600,
                    699,
                    700,
                    999,
                    share=0.3,
                ),
                model_type=self.mostly(
                    self.choice(["Old", "old"]), f"Rare {i}", share=0.02
                ),
                calc_date=date(2023, 5, 1),
                created_at=self.mostly(datetime(2023, 5, 1, 9), None),
            )
            for i, code in enumerate(codes)
        ]

    def snapshot(self) -> list[dict]:
        loan_ids = [loan["loan_id"] for loan in self.loans if self.random() < 0.8] + [
            2,
            4,
        ]
        return [
            dict(
                ecl_id=i + 1,
                loan_id=loan_id,
                calc_date=date(2024, 6, 30),
                ifrs9_stage=self.mostly(self.randint(1, 3), 4, -1, share=0.03),
                pd_12m=self.mostly(self._pd(), Decimal("0.012350")),
                pd_lifetime=self._pd(),
                lgd=self.decimal(0.05, 0.9, 4),
                ead=self.decimal(-100, 50000),
                ecl_amount=self.mostly(
                    self.decimal(-5, 9000), Decimal(9000), share=0.2
                ),
            )
            for i, loan_id in enumerate(loan_ids)
        ]

    def feature_values(self) -> list[dict]:
        names = ["age", "Age", "retired", "also_retired"]
        return [
            dict(
                iv_id=3 * i + 1,
                feature_name=name,
                information_value=Decimal("0.123450"),
                predictive_power="Medium",
                created_at=datetime(2022, 2, 2) if i % 2 == 0 else None,
            )
            for i, name in enumerate(names)
        ]

    def macro(self) -> list[dict]:
        days = [
            date(2020, 3, 1) + timedelta(day) for day in self.sample(range(1500), 40)
        ]
        return [
            dict(
                macro_id=i,
                record_date=day,
                gdp_growth_pct=self.decimal(-0.02, 0.04, 4),
                unemployment_rate_pct=self.decimal(0.04, 0.09, 4),
                ecb_refi_rate_pct=self.decimal(0, 0.04, 4),
            )
            for i, day in enumerate(days)
        ]

    def defaults(self) -> list[dict]:
        """Generate default events, including repeat defaults and invalid dates. A third belong to a single loan."""
        edge_dates = [
            None,
            date(1970, 1, 1),
            date(2099, 12, 31),
            date(2024, 9, 30),
            date(2024, 10, 1),
        ]
        loans = [
            self.mostly(self.choice(self.loans[:400]), self.loans[3], share=1 / 3)
            for _ in range(600)
        ]
        return [
            dict(
                default_id=i,
                loan_id=self.mostly(loan["loan_id"], 0, share=0.02),
                default_date=self.mostly(
                    loan["origination_date"] + timedelta(self.mostly(i, -1, 0)),
                    *edge_dates,
                ),
            )
            for i, loan in enumerate(loans)
        ]

    def scenarios(self) -> list[dict]:
        """Generate macro scenarios with a zero weight, a duplicate name and weights that do not sum to 1."""
        scenarios = [
            ("calm", "3", "0.02", "0.05"),
            ("slump", "1.5", "-0.2", "0.3"),
            ("calm", "0", "0.02", "0.05"),
        ]
        columns = (
            "weight",
            "gdp_growth_pct",
            "unemployment_rate_pct",
            "ecb_refi_rate_pct",
        )
        return [
            dict(
                zip(columns, map(Decimal, [*values, "0.01"])),
                scenario_id=i,
                scenario_name=name,
            )
            for i, (name, *values) in enumerate(scenarios)
        ]

    def cuts(self) -> list[dict]:
        """Generate cut points, including duplicates and ones that leave bins empty. The interest rate has none."""
        cut_points = {
            "age": ["45", "30", "30", "30.25", "30.5"],
            "annual_income": ["-5", "30000", "60000.005"],
            "debt_to_income_ratio": ["0.4"],
            "credit_score_bureau": ["500", "600", "900"],
            "loan_amount": ["10000", "40000"],
            "employment_status": ["1"],
            "Age": ["60"],
        }
        pairs = [
            (name, Decimal(cut))
            for name, values in cut_points.items()
            for cut in values
        ]
        return [
            dict(cut_id=i, feature_name=name, cut_value=cut)
            for i, (name, cut) in enumerate(pairs)
        ]

    def borrower_message(self) -> dict:
        return dict(
            borrower_code=self.mostly(
                self.choice(NEW_BORROWER_CODES),
                "N0",
                "N0",
                "B5",
                None,
                "N" * 21,
                share=0.4,
            ),
            age=self.mostly(self.randint(18, 80), None, -4, 2**31, -(2**31)),
            employment_status=self.mostly(
                self.choice(STATUSES), None, "Astronaut", "é" * 50, "é" * 51, share=0.3
            ),
            annual_income=self.mostly(
                self.uniform(0, 9e4),
                2.675,
                9999999999.994,
                9999999999.995,
                *_INVALID_DOUBLES,
            ),
            debt_to_income_ratio=self.mostly(
                self.random(), 0.00005, -0.00005, 9.99994, 9.99995, math.nan, share=0.2
            ),
            credit_score_bureau=self.randint(300, 850),
        )

    def loan_message(self) -> dict:
        borrower = self.choice(
            [self.choice(BORROWER_CODES), self.choice(NEW_BORROWER_CODES), "B0", "N0"]
        )
        return dict(
            loan_code=self.mostly(
                f"M{self.randrange(150)}",
                "M0",
                "M0",
                "m0",
                "L3",
                "",
                None,
                "M" * 21,
                share=0.3,
            ),
            borrower_code=self.mostly(borrower, None, "nobody", "N" * 21),
            origination_date=self.mostly(
                datetime(2024, 10, 27, 23, 59, 59), None, share=0.03
            ),
            loan_amount=self.mostly(
                self.uniform(500, 9e4), 9999.995, 1.005, *_INVALID_DOUBLES
            ),
            interest_rate_pct=self.mostly(self.uniform(0.02, 0.12), 0.04505, 99.99995),
            term_months=self.mostly(60, 0, None, 2**40),
            collateral_value=self.mostly(self.uniform(0, 6e4), -0.0, 1e-9, math.nan),
            current_balance=self.mostly(self.uniform(0, 7e4), -0.005, 1e10),
            days_past_due=self.mostly(0, None, 89, 90, -1, 2**31, share=0.4),
        )

    def score_message(self) -> dict:
        edge_pds = [
            0.0,
            1.0,
            0.1,
            0.1,
            0.0999996,
            0.0000005,
            0.1234565,
            1e-12,
            -0.1,
            1.000001,
            *_INVALID_DOUBLES,
        ]
        return dict(
            borrower_code=self.mostly(
                self.choice(BORROWER_CODES[100:]),
                "B0",
                "B0",
                "N1",
                None,
                "N" * 21,
                share=0.4,
            ),
            model_type=self.mostly(
                self.choice(["Trees", "trees", "Grades"]), None, "", "x" * 50, "x" * 51
            ),
            pd_12m=self.mostly(self.random() ** 4, *edge_pds, share=0.4),
            scored_at=_QUARTER_START
            + timedelta(days=self.choice([0, 25, 26, 27]), hours=self.choice([0, 23])),
        )

    def servicing_message(self) -> dict:
        edge_times = [
            datetime(2024, 9, 30, 12),
            datetime(2024, 10, 31, 23, 59, 59, 999999),
            datetime(2024, 11, 1),
        ]
        return dict(
            loan_code=self.mostly(
                self.choice(LOAN_CODES[700:]), *["L1"] * 8, None, "L-1", share=0.4
            ),
            event_time=self.mostly(
                _QUARTER_START + timedelta(hours=self.randrange(2400)),
                *edge_times,
                share=0.2,
            ),
            current_balance=self.mostly(self.decimal(-10, 70000), None, share=0.5),
            collateral_value=self.mostly(self.decimal(0, 60000), None, share=0.7),
            days_past_due=self.choice([None, None, -1, 0, 29, 30, 89, 90, 150]),
        )

    def delivered(self, table: schemas.Table, messages: list[dict]) -> list[dict]:
        """Assign ids and arrival times, add duplicates (many of them of one message) and shuffle."""
        for message_id, message in enumerate(messages):
            sent_at = message.get("event_time") or _QUARTER_START + timedelta(
                days=7 * self.randrange(8)
            )
            delay = timedelta(
                hours=self.choice([0, 0, 24, 700]), microseconds=self.choice([0, 0, 1])
            )
            message.update(
                {table.id_column: message_id, "received_at": sent_at + delay}
            )
        rows = (
            messages
            + self.choices(messages, k=len(messages) // 5)
            + [messages[1]] * (len(messages) // 3)
        )
        self.shuffle(rows)
        return rows
