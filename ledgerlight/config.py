"""Vocabularies, tolerances and thresholds shared by the jobs.

Values here define results (they are part of each job's meaning), so they are
kept together and stated plainly.
"""

from __future__ import annotations

# Direction spellings found on statements, mapped to the two flow directions.
INFLOW_WORDS = ("credit", "cr", "in", "inflow")
OUTFLOW_WORDS = ("debit", "dr", "out", "outflow")

# Lower-case transaction categories that make up each outflow bucket.
INPUT_COST_CATEGORIES = (
    "input_cost", "purchase", "raw_material", "inventory_purchase", "vendor_payment", "cogs", "supplier_payment",
)
OPEX_CATEGORIES = (
    "opex", "salary", "salaries", "rent", "utilities", "marketing", "logistics", "operating_expense", "overheads",
)
DEBT_SERVICE_CATEGORIES = ("loan_repayment", "emi", "debt_service", "interest")

# Debt-service coverage is clamped to [-cap, cap]; borrowers without instalments get the cap.
DSCR_CAP = 10.0

# The 24 model features, in table order.
FEATURE_COLUMNS = (
    "avg_monthly_inflow", "avg_monthly_outflow", "avg_monthly_net_cashflow", "net_cashflow_margin",
    "inflow_volatility_cv", "outflow_volatility_cv", "net_cashflow_volatility", "negative_net_month_share",
    "inflow_trend_pct_per_month", "input_cost_ratio", "opex_ratio", "debt_outflow_ratio",
    "top_counterparty_inflow_share", "inflow_counterparty_hhi", "active_counterparty_count", "txn_per_month",
    "avg_txn_size", "months_observed", "monthly_emi", "emi_to_inflow_ratio", "debt_service_coverage",
    "outstanding_to_annual_inflow", "missed_payment_count", "max_days_past_due",
)

# Borrower attributes used as model categories and in fairness audits.
CATEGORICAL_INPUTS = ("enterprise_size", "sector", "region")
AUDIT_ATTRIBUTES = ("enterprise_size", "sector", "region", "owner_gender")

# Evidence matching tolerances.
BANK_DAYS_BEFORE = 5
BANK_MAX_DAYS_AFTER = 90
BANK_EXPECTED_DAYS_AFTER = 45
PARTIAL_MATCH_TOLERANCE = 0.30
AMOUNT_TOLERANCE = 0.02
GST_AMOUNT_TOLERANCE = 0.05
GST_DAYS_BEFORE = 5
GST_EXPECTED_DAYS_AFTER = 75
QUANTITY_TOLERANCE = 0.10
INVENTORY_DAYS_WINDOW = 15
NEAR_DUPLICATE_AMOUNT = 0.01
NEAR_DUPLICATE_DAYS = 7
GST_REVENUE_TOLERANCE = 0.05
SHORTFALL_TOLERANCE = 0.10
NAME_SIMILARITY_MIN = 0.5
SPIKE_Z = 2.5
NEW_PARTY_DAYS = 60
ROUND_TRIP_DAYS = 14
ROUND_TRIP_AMOUNT = 0.05

# Evidence score weights: bank, gst, vendor, inventory, duplicate, anomaly; review below the cut-off.
EVIDENCE_WEIGHTS = (
    ("bank_signal", 0.25), ("gst_signal", 0.20), ("vendor_signal", 0.15),
    ("inventory_signal", 0.15), ("duplicate_signal", 0.10), ("anomaly_signal", 0.15),
)
EVIDENCE_REVIEW_BELOW = 0.60

# Risk segments on PD (strict "<" cut-offs) and the persisted bands ("<=" cut-offs).
SEGMENT_LOW, SEGMENT_MEDIUM = 0.15, 0.35
BAND_LOW, BAND_MEDIUM = 0.15, 0.35
GUIDANCE_EVIDENCE_PD = 0.25
# Rule-based stress: sensitivity weights, PD cap and its own segment cut-offs.
CLOSED_FORM_WEIGHTS = {"sales": 0.6, "cost": 0.3, "interest": 0.8, "opex": 0.2}
CLOSED_FORM_PD_CAP = 0.99
CLOSED_FORM_COST_REVENUE_SHARE = 0.4
CLOSED_FORM_LOW, CLOSED_FORM_MEDIUM = 0.20, 0.40

# Forecast: EMA span 30 (alpha = 2 / 31) and the horizons in days.
EMA_ALPHA = 2.0 / 31.0
FORECAST_HORIZONS = (30, 60, 90)

# Fairness audit guard rails.
FAIRNESS_MIN_GROUP = 30
FAIRNESS_MIN_POSITIVES = 5
FAIRNESS_DISPARITY_FLAG = 0.10
PROXY_CORRELATION_FLAG = 0.30
DECISION_THRESHOLD = 0.5

# Columns that may never be model inputs: target, identifiers, scenario columns, outcome prefixes.
LEAKAGE_COLUMNS = ("default_flag", "borrower_id", "scenario_types", "n_scenarios", "owner_gender")
LEAKAGE_PREFIXES = ("outcome_", "target_", "label_")
