"""Schemas and business keys for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lossbook.policy import MODEL_FEATURES

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
RATE = DecimalType(6, 4)
PROBABILITY = DecimalType(8, 6)
BIN_EDGE = DecimalType(14, 4)

# Maximum length of each stored string column, in code points.
MAX_LENGTHS = {
    "borrower_code": 20,
    "loan_code": 20,
    "employment_status": 50,
    "model_type": 50,
    "feature_name": 100,
    "predictive_power": 50,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, typed columns and the business key that identifies a record."""

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def id_column(self) -> str:
        """Name of the first column, which holds the row or message ID in stored tables and feeds."""
        return next(iter(self.columns))

    def pick(self, *names: str) -> dict[str, DataType]:
        """Return a subset of the column definitions, for declaring a derived table."""
        return {name: self.columns[name] for name in names}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


# Stored tables. Rates are fractions, even in columns ending in _pct.

BORROWERS = Table(
    "dim_borrowers",
    dict(
        borrower_id=BIGINT,
        borrower_code=TEXT,
        age=INT,
        employment_status=TEXT,
        annual_income=MONEY,
        debt_to_income_ratio=DecimalType(5, 4),
        credit_score_bureau=INT,
        created_at=TIMESTAMP,
    ),
    key=("borrower_code",),
)
LOAN_TERMS = dict(
    origination_date=DATE,
    loan_amount=MONEY,
    interest_rate_pct=RATE,
    term_months=INT,
    collateral_value=MONEY,
    current_balance=MONEY,
    days_past_due=INT,
    is_defaulted=INT,
)
LOANS = Table(
    "fact_loans",
    dict(
        loan_id=BIGINT,
        loan_code=TEXT,
        borrower_id=BIGINT,
        **LOAN_TERMS,
        created_at=TIMESTAMP,
    ),
    key=("loan_code",),
)
PREDICTIONS = Table(
    "pd_model_predictions",
    dict(
        pred_id=BIGINT,
        borrower_code=TEXT,
        pd_12m=PROBABILITY,
        pd_lifetime=PROBABILITY,
        scorecard_points=INT,
        model_type=TEXT,
        calc_date=DATE,
        created_at=TIMESTAMP,
    ),
    key=("borrower_code",),
)
ECL_SNAPSHOT = Table(
    "fact_ecl_impairment",
    dict(
        ecl_id=BIGINT,
        loan_id=BIGINT,
        calc_date=DATE,
        ifrs9_stage=INT,
        pd_12m=PROBABILITY,
        pd_lifetime=PROBABILITY,
        lgd=RATE,
        ead=MONEY,
        ecl_amount=MONEY,
        created_at=TIMESTAMP,
    ),
    key=("loan_id", "calc_date"),
)
FEATURE_INFORMATION_VALUES = Table(
    "feature_information_values",
    dict(
        iv_id=BIGINT,
        feature_name=TEXT,
        information_value=DecimalType(8, 6),
        predictive_power=TEXT,
        created_at=TIMESTAMP,
    ),
    key=("feature_name",),
)
MACRO = Table(
    "dim_macro_credit",
    dict(
        macro_id=BIGINT,
        record_date=DATE,
        gdp_growth_pct=RATE,
        unemployment_rate_pct=RATE,
        ecb_refi_rate_pct=RATE,
    ),
    key=("record_date",),
)
FEATURE_CUTS = Table(
    "feature_cuts",
    dict(cut_id=BIGINT, feature_name=TEXT, cut_value=BIN_EDGE),
    key=("cut_id",),
)
LOAN_DEFAULTS = Table(
    "loan_defaults",
    dict(default_id=BIGINT, loan_id=BIGINT, default_date=DATE, created_at=TIMESTAMP),
    key=("default_id",),
)
MACRO_SCENARIOS = Table(
    "macro_scenarios",
    dict(
        scenario_id=BIGINT,
        scenario_name=TEXT,
        weight=DecimalType(6, 2),
        **MACRO.pick("gdp_growth_pct", "unemployment_rate_pct", "ecb_refi_rate_pct"),
    ),
    key=("scenario_id",),
)
STORED_TABLES = (
    BORROWERS,
    LOANS,
    PREDICTIONS,
    ECL_SNAPSHOT,
    FEATURE_INFORMATION_VALUES,
    MACRO,
    FEATURE_CUTS,
)

# Feeds: raw, unvalidated messages, which may be duplicated or arrive late.

BORROWER_FEED = Table(
    "borrower_feed",
    dict(
        feed_id=BIGINT,
        borrower_code=TEXT,
        age=BIGINT,
        employment_status=TEXT,
        annual_income=DOUBLE,
        debt_to_income_ratio=DOUBLE,
        credit_score_bureau=BIGINT,
        received_at=TIMESTAMP,
    ),
    key=("feed_id",),
)
LOAN_FEED = Table(
    "loan_feed",
    dict(
        feed_id=BIGINT,
        loan_code=TEXT,
        borrower_code=TEXT,
        origination_date=TIMESTAMP,
        loan_amount=DOUBLE,
        interest_rate_pct=DOUBLE,
        term_months=BIGINT,
        collateral_value=DOUBLE,
        current_balance=DOUBLE,
        days_past_due=BIGINT,
        received_at=TIMESTAMP,
    ),
    key=("feed_id",),
)
SCORE_FEED = Table(
    "score_feed",
    dict(
        feed_id=BIGINT,
        borrower_code=TEXT,
        model_type=TEXT,
        pd_12m=DOUBLE,
        scored_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    key=("feed_id",),
)
LOAN_UPDATES = Table(
    "loan_updates",
    dict(
        update_id=BIGINT,
        loan_code=TEXT,
        event_time=TIMESTAMP,
        current_balance=MONEY,
        collateral_value=MONEY,
        days_past_due=INT,
        received_at=TIMESTAMP,
    ),
    key=("update_id",),
)
BORROWER_REMOVALS = Table(
    "borrower_removals",
    dict(request_id=BIGINT, borrower_code=TEXT, reason=TEXT, received_at=TIMESTAMP),
    key=("request_id",),
)

# Output tables and files of the batch jobs.

_REJECTION_COLUMNS = dict(reject_reason=TEXT, faulty_columns=TEXT)
REJECTED_BORROWERS = Table(
    "rejected_borrowers",
    dict(BORROWER_FEED.columns, **_REJECTION_COLUMNS),
    key=("feed_id",),
)
REJECTED_LOANS = Table(
    "rejected_loans", dict(LOAN_FEED.columns, **_REJECTION_COLUMNS), key=("feed_id",)
)

# Log of servicing updates merged into the loans table, and each updated loan's values before its first update.
APPLIED_UPDATES = Table("applied_loan_updates", LOAN_UPDATES.columns, LOAN_UPDATES.key)
OPENING_VALUES = Table(
    "loan_opening_values",
    LOANS.pick(
        "loan_id",
        "current_balance",
        "collateral_value",
        "days_past_due",
        "is_defaulted",
    ),
    key=("loan_id",),
)

WOE_DATASET = Table(
    "woe_dataset",
    dict(loan_id=BIGINT, borrower_code=TEXT, is_defaulted=INT)
    | dict.fromkeys(MODEL_FEATURES.encoded, DOUBLE),
    key=("loan_id",),
)
WOE_BINS = Table(
    "woe_bins",
    dict(
        feature_name=TEXT,
        bin=TEXT,
        lower_bound=BIN_EDGE,
        upper_bound=BIN_EDGE,
        woe=DOUBLE,
    ),
    key=("feature_name", "bin"),
)
SCORECARD = Table(
    "scorecard",
    dict(WOE_BINS.columns, coefficient=DOUBLE, points=DOUBLE),
    key=WOE_BINS.key,
)
# The intercept is the row without a column name.
MODEL_COEFFICIENTS = Table(
    "model_coefficients",
    dict(column_name=TEXT, coefficient=DOUBLE),
    key=("column_name",),
)
MODEL_METRICS = Table(
    "model_metrics",
    dict(
        model_name=TEXT,
        train_count=BIGINT,
        test_count=BIGINT,
        test_bad_count=BIGINT,
        auc=DOUBLE,
        gini=DOUBLE,
        ks=DOUBLE,
    ),
    key=("model_name",),
)
LOAN_PROVISION_COLUMNS = dict(
    days_past_due=INT, ifrs9_stage=INT, lgd=RATE, ead=MONEY, ecl_amount=MONEY
)
PROVISION_HISTORY = Table(
    "provision_history",
    dict(loan_id=BIGINT, calc_date=DATE, **LOAN_PROVISION_COLUMNS),
    key=("loan_id", "calc_date"),
)
STAGING_REPORT = Table(
    "report_staging",
    dict(
        stage_label=TEXT,
        loan_count=BIGINT,
        total_ead=MONEY_TOTAL,
        total_ecl=MONEY_TOTAL,
        avg_pd_12m=DOUBLE,
        avg_lgd=DOUBLE,
        coverage_ratio=DOUBLE,
    ),
    key=("stage_label",),
)
TOP_EXPOSURES_REPORT = Table(
    "report_top_exposures",
    dict(
        loan_code=TEXT,
        borrower_code=TEXT,
        stage_label=TEXT,
        days_past_due=INT,
        scorecard_points=INT,
        ead=MONEY,
        pd_12m=PROBABILITY,
        lgd=DOUBLE,
        ecl_amount=MONEY,
    ),
    key=("loan_code",),
)

# Exported as CSV to fixed paths for external consumers.
EXPORTED_TABLES = (WOE_DATASET, STAGING_REPORT, TOP_EXPOSURES_REPORT)
