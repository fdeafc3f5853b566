"""Jobs on past dates: equal to the plain jobs on tables cut at that date, and blind to the future."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.operators import forecast, loans
from ledgerlight.operators.transactions import prepared_transactions
from ledgerlight.plans import core, history, models
from ledgerlight.sources.tables import TableSet
from tests.conftest import data_folder

NAMES = ("borrowers", "transactions", "loans", "repayments")


def same(a, b, keys):
    a, b = ({tuple(r[k] for k in keys): r for r in rows} for rows in (a, b))
    assert a.keys() == b.keys() and a
    for key, row in a.items():
        for name, value in row.asDict().items():
            want = b[key][name]
            assert value == (pytest.approx(want, rel=1e-9, abs=1e-9) if isinstance(want, float) else want), (key, name)


def test_history_equals_one_table_per_date(spark, folder):
    dates = [dt.date(2023, 2, 28), dt.date(2024, 6, 30), dt.date(2024, 12, 31)]
    t = TableSet(spark, folder)
    every = history.rows_as_of(t, dates).cache()
    for date in dates:
        same(every.where(F.col("as_of") == date).drop("as_of").collect(), core.feature_rows(t, date).collect(), ["borrower_id"])
    with pytest.raises(ValueError):
        history.rows_as_of(t, [dt.date(2024, 6, 29)])


def test_the_future_changes_no_training_row(spark, tmp_path):
    source = data_folder("sf0.001")
    t = TableSet(spark, source)
    last = t.borrowers.agg(F.max("application_date")).first()[0]
    for name in NAMES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    later = t.transactions.limit(500).withColumn("txn_id", F.concat(F.lit("later"), "txn_id")).withColumn("ingested_at", F.lit(
        dt.datetime.combine(last, dt.time())).cast(t.transactions.schema["ingested_at"].dataType))
    paid = t.repayments.where("paid_date is not null").limit(200).withColumn("repayment_id", F.concat(F.lit("later"), "repayment_id"))
    for name, extra in (("transactions", later), ("repayments", paid.withColumn("paid_date", F.lit(last)))):
        os.remove(tmp_path / f"{name}.parquet")
        t.get(name).unionByName(extra).write.parquet(str(tmp_path / f"{name}.parquet"))
    same(history.application_rows(TableSet(spark, str(tmp_path))).collect(), history.application_rows(t).collect(), ["borrower_id"])


def test_rescoring_a_month_replaces_it(spark, tmp_path):
    folder, store = data_folder("sf0.001"), str(tmp_path / "scores")
    bundle = models.ModelBundle(spark, folder)
    path = bundle.save("logistic")
    dates = [dt.date(2024, 10, 31), dt.date(2024, 11, 30), dt.date(2024, 12, 31)]
    first = history.run_monthly_rescoring(spark, folder, dates, path, store).collect()
    final = {r.borrower_id: r.pd for r in first if r.as_of == dates[-1]}
    assert final == pytest.approx({r.borrower_id: r.pd for r in models.run_score_pd(spark, folder, bundle=bundle).collect()})
    previous = {(r.borrower_id, r.as_of): r.pd for r in first}
    for r in first:
        earlier = previous.get((r.borrower_id, dates[dates.index(r.as_of) - 1])) if r.as_of != dates[0] else None
        assert r.previous_pd == earlier and r.worsened == (earlier is not None and sum(earlier >= x for x in (0.15, 0.35))
                                                           < sum(r.pd >= x for x in (0.15, 0.35)))
    others = {f for f in spark.read.parquet(store).inputFiles() if "2024-11-30" not in f}
    again = history.run_monthly_rescoring(spark, folder, dates[1:2], path, store)
    same(again.collect(), first, ["borrower_id", "as_of"])
    assert others == {f for f in spark.read.parquet(store).inputFiles() if "2024-11-30" not in f}


def test_backtest_equals_forecasts_made_then(spark, folder):
    t, date = TableSet(spark, folder), dt.date(2024, 5, 31)
    rows = history.run_forecast_backtest(spark, folder, [date, dt.date(2024, 9, 30)]).where(F.col("as_of") == date).collect()
    lines = prepared_transactions(t.transactions, extra=("ingested_at",)).join(t.borrowers, "borrower_id", "left_semi").cache()
    known = lines.where((F.col("txn_date") <= date) & (F.to_date("ingested_at") <= date))
    position = core.loan_position(t, date)
    same([r for r in forecast.borrower_forecasts(known, position).select(
        "borrower_id", "horizon_days", "expected_inflow", "expected_outflow").collect()], rows, ["borrower_id", "horizon_days"])
    followed = lines.where("direction = 'inflow'").select("borrower_id", F.datediff("txn_date", F.lit(date)).alias("day"), "amount").collect()
    for r in rows:
        assert r.actual_inflow == pytest.approx(sum(x.amount for x in followed if x.borrower_id == r.borrower_id and 0 < x.day <= r.horizon_days))


def test_drift_equals_sorted_samples(spark):
    folder, date = data_folder("sf0.001"), dt.date(2024, 8, 31)
    t = TableSet(spark, folder)
    then, now = history.application_rows(t).toPandas(), core.feature_rows(t, date).toPandas()
    got = {r.feature: r for r in history.run_input_drift(spark, folder, [date]).collect()}
    assert got.keys() == set(C.FEATURE_COLUMNS)
    for name, r in got.items():
        a, b = np.sort(then[name]), np.sort(now[name])
        x = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        assert (r.baseline_mean, r.current_mean) == pytest.approx((a.mean(), b.mean()))
        assert r.ks == pytest.approx(gap, abs=0.01)  # values that differ in the last digit may change places


def test_later_applications_do_not_train(spark):
    rows = history.run_out_of_time_validation(spark, data_folder("sf0.01")).collect()
    applied = spark.read.parquet(f"{data_folder('sf0.01')}/borrowers.parquet").where("default_flag is not null")
    later = applied.where("application_date >= '2024-06-01'")
    assert {r.model_name for r in rows} == set(models.MODEL_NAMES)
    assert {(r.train_rows, r.test_rows, r.test_positives) for r in rows} == {
        (applied.count() - later.count(), later.count(), later.where("default_flag = 1").count())}
    assert all(0 <= v <= 1 for r in rows for v in (r.roc_auc, r.brier, r.ks))
    nobody = history.run_out_of_time_validation(spark, data_folder("sf0.001"), test_from="2030-01-01").collect()
    assert [(r.test_rows, r.roc_auc, r.ks) for r in nobody] == [(0, None, None)] * 3
