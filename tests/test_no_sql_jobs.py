"""Jobs without an equivalent SQL query, checked by brute force, round trips and error bounds."""

from __future__ import annotations

import json
import math
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlight.plans import catalog, core, models
from tests.conftest import data_folder


def test_approximations_stay_within_their_bounds(spark):
    folder = data_folder("sf0.01")
    lines = core.run_prepared_transactions(spark, folder).where(F.col("direction").isin("inflow", "outflow"))
    exact = {(r.borrower_id, r.direction): r.n for r in lines.where(F.col("counterparty_id").isNotNull())
             .groupBy("borrower_id", "direction").agg(F.countDistinct("counterparty_id").alias("n")).collect()}
    for r in core.run_approx_distinct_counterparties(spark, folder).collect():
        n = exact[(r.borrower_id, r.direction)]
        assert abs(r.approx_distinct - n) <= max(2, 0.10 * n)
    amounts = lines.groupBy("borrower_id", "direction").agg(F.sort_array(F.collect_list("amount")).alias("v"))
    sorted_amounts = {(r.borrower_id, r.direction): r.v for r in amounts.collect()}
    for r in core.run_approx_amount_quantiles(spark, folder).collect():
        v = sorted_amounts[(r.borrower_id, r.direction)]
        assert r.n == len(v)
        slack = max(1, 0.01 * r.n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            lo = v.index(got) + 1
            hi = len(v) - v[::-1].index(got)
            assert lo - slack <= q * r.n <= hi + slack


def test_preprocessing_matches_numpy(spark):
    folder = data_folder("sf0.001")
    params = {r.input_column: r for r in models.run_fit_preprocessor(spark, folder).collect()}
    split = models.run_stratified_split(spark, folder).where("split = 'train'").select("borrower_id")
    rows = (core.run_feature_table(spark, folder)
            .join(spark.read.parquet(f"{folder}/borrowers.parquet").select("borrower_id", "enterprise_size", "sector",
                                                                            "region"), "borrower_id"))
    train = rows.join(split, "borrower_id").toPandas()
    for col in ("avg_monthly_inflow", "txn_per_month", "debt_service_coverage", "max_days_past_due"):
        x = train[col].astype(float).dropna().to_numpy()
        q01, q99 = np.quantile(x, 0.01), np.quantile(x, 0.99)
        clipped = np.clip(train[col].astype(float).to_numpy(), q01, q99)
        median = np.nanmedian(clipped)
        filled = np.where(np.isnan(clipped), median, clipped)
        p = params[col]
        assert math.isclose(p.q01, q01, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(p.q99, q99, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(p.median, median, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(p.mean, filled.mean(), rel_tol=1e-9, abs_tol=1e-9)
        std = filled.std() or 1.0
        assert math.isclose(p.std, std, rel_tol=1e-9, abs_tol=1e-9)
    sizes = train["enterprise_size"].dropna()
    counts = sizes.value_counts()
    assert params["enterprise_size"].mode == sorted(counts[counts == counts.max()].index)[0]
    assert list(params["enterprise_size"].categories) == sorted(sizes.unique())

    matrix = models.run_transform_features(spark, folder).toPandas()
    some = rows.toPandas().set_index("borrower_id")
    p = params["avg_monthly_inflow"]
    for bid, value in matrix[matrix.feature == "avg_monthly_inflow"].set_index("borrower_id")["value"].items():
        raw = some.loc[bid, "avg_monthly_inflow"]
        x = p.median if pd.isna(raw) else min(max(raw, p.q01), p.q99)
        assert math.isclose(value, (x - p.mean) / p.std, rel_tol=1e-9, abs_tol=1e-9)
    one_hot = matrix[matrix.feature.str.startswith("region_")].groupby("borrower_id")["value"].sum()
    assert set(one_hot.unique()) <= {0.0, 1.0}


def test_logistic_scores_follow_the_coefficients(spark):
    folder = data_folder("sf0.001")
    coefs = models.run_train_logistic(spark, folder)
    intercept = coefs.where("feature = '(intercept)'").first().coefficient
    logit = (models.run_transform_features(spark, folder).join(coefs, "feature").groupBy("borrower_id")
             .agg((F.sum(F.col("value") * F.col("coefficient")) + F.lit(intercept)).alias("z")))
    scored = models.run_score_pd(spark, folder).join(logit, "borrower_id")
    worst = scored.select(F.max(F.abs(F.col("pd") - 1 / (1 + F.exp(-F.col("z")))))).first()[0]
    assert worst < 1e-9


def test_forecast_json_round_trip(spark):
    folder = data_folder("odd")
    forecasts = {(r.borrower_id, r.horizon_days): r for r in catalog.run_borrower_forecasts(spark, folder).collect()}
    for r in catalog.run_forecast_json_export(spark, folder).collect():
        doc = json.loads(r.json)
        assert doc["borrower_id"] == r.borrower_id
        for h in (30, 60, 90):
            want = forecasts[(r.borrower_id, h)]
            got = doc[f"{h}d"]
            assert got["liquidity_pressure"] == want.liquidity_pressure
            for k in ("expected_inflow", "expected_outflow", "projected_cash_balance", "debt_service_capacity_dscr"):
                w = getattr(want, k)
                if w is None or math.isinf(w) or math.isnan(w):
                    assert got[k] is None
                else:
                    assert math.isclose(got[k], w, rel_tol=1e-12, abs_tol=1e-9)


def test_typed_tables_round_trip(spark):
    folder = data_folder("odd")
    out = tempfile.mkdtemp(prefix="typed-test-")
    report = {r.table_name: r for r in catalog.run_load_raw_tables(spark, folder, out).collect()}
    assert len(report) == 10
    for name, r in report.items():
        assert r.rows_read == r.rows_written == spark.read.parquet(f"{folder}/{name}.parquet").count()
    gst = spark.read.parquet(f"{out}/gst_records")
    assert dict(gst.dtypes)["invoice_date"] == "date" and dict(gst.dtypes)["filing_date"] == "date"
    assert dict(spark.read.parquet(f"{out}/loans").dtypes)["is_application_loan"] == "boolean"


def test_cleaning_report_adds_up(spark):
    folder = data_folder("odd")
    out = tempfile.mkdtemp(prefix="clean-test-")
    report = catalog.run_clean_and_validate(spark, folder, out).toPandas()
    for table, part in report.groupby("table_name"):
        value = {m: v for m, v in zip(part.metric, part.value) if m in (
            "rows_in", "rows_out", "orphan_rows_dropped", "rows_missing_key_date_dropped",
            "duplicate_primary_keys_dropped")}
        assert value["rows_in"] - value["orphan_rows_dropped"] - value["rows_missing_key_date_dropped"] \
            - value["duplicate_primary_keys_dropped"] == value["rows_out"]
        cleaned = spark.read.parquet(f"{out}/cleaned/{table}")
        assert cleaned.count() == value["rows_out"]
        key = cleaned.columns[0]
        assert cleaned.select(key).distinct().count() == value["rows_out"]
