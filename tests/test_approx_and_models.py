"""Approximate aggregates stay within their error bounds; models keep their
laws and the propensity model clears its held-out ROC area."""

import pytest
from pyspark.sql import functions as F

from tests.support import duckdb_rows, tables_dir
from tidemark import jobs
from tidemark.operators.history import month_rows
from tidemark.plans import approx, modelling
from tidemark.plans import sqlbits as q
from tidemark.sources.tables import read_customer_extracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    got = {r["month_start"]: r["approx_customers"]
           for r in jobs.approx_active_customers_monthly(spark, tables_dir(folder)).collect()}
    _, exact = duckdb_rows(tables_dir(folder), approx.APPROX_ACTIVE_CUSTOMERS_MONTHLY_EXACT_SQL)
    assert len(got) == len(exact)
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def _within_rank(values, v, p):
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    d = tables_dir(folder)
    _, ltv = duckdb_rows(d, f"WITH {q.CUSTOMERS} SELECT CAST({q.TC_AMOUNT} AS DECIMAL(10,2)) AS v FROM customers "
                            f"WHERE churn = 'Yes' AND ({q.TC_AMOUNT}) IS NOT NULL ORDER BY 1")
    values = [r[0] for r in ltv]
    row = jobs.approx_ltv_median(spark, d).first()
    assert row["churned_customers"] == len(values)
    for p, col in ((0.25, "ltv_p25"), (0.5, "ltv_median"), (0.75, "ltv_p75")):
        assert _within_rank(values, row[col], p)
    _, mc = duckdb_rows(d, f"WITH {q.CUSTOMERS} SELECT monthly_charges FROM customers "
                           f"WHERE churn = 'No' AND monthly_charges IS NOT NULL ORDER BY 1")
    charges = [r[0] for r in mc]
    cuts = jobs.approx_revenue_quintile_cuts(spark, d).orderBy("quantile").collect()
    assert [c["quantile"] for c in cuts] == [0.2, 0.4, 0.6, 0.8]
    assert all(c["customers"] == len(charges) for c in cuts)
    assert all(_within_rank(charges, c["cut_charge"], c["quantile"]) for c in cuts)
    assert [c["cut_charge"] for c in cuts] == sorted(c["cut_charge"] for c in cuts)


def test_survival_never_increases(spark):
    curve = jobs.retention_survival_curve(spark, tables_dir("sf0.01")).toPandas()
    for _, g in curve.groupby(curve["contract_type"].fillna("<null>")):
        s = g.sort_values("month")["survival"].tolist()
        assert all(b <= a + 1e-12 for a, b in zip(s, s[1:]))
        assert g["month"].min() == 0


def test_cohort_forecast_keeps_observed_values(spark):
    d = tables_dir("sf0.01")
    fc = jobs.cohort_retention_forecast(spark, d)
    pivot = jobs.cohort_retention_pivot(spark, d).select("cohort", "month_12_retention")
    both = fc.join(pivot, "cohort").filter(F.col("observed_through_age") >= 12).collect()
    assert both
    for r in both:
        if r["month_12_retention"] is not None:
            assert abs(round(100 * r["retention_month_12"], 1) - float(r["month_12_retention"])) < 0.051
    assert fc.filter(F.col("retention_month_36").isNull()).count() == 0


def test_mrr_forecast_intervals(spark):
    fc = jobs.mrr_forecast(spark, tables_dir("sf0.01")).orderBy("horizon").collect()
    assert [r["horizon"] for r in fc] == list(range(1, 13))
    widths = [r["upper_95"] - r["lower_95"] for r in fc]
    assert all(w > 0 for w in widths) and widths == sorted(widths)
    assert all(r["lower_95"] < r["forecast_mrr"] < r["upper_95"] for r in fc)


def test_driver_importance_against_counts(spark):
    import math
    d = tables_dir("sf0.01")
    ranked = jobs.churn_driver_importance(spark, d).toPandas()
    assert ranked["rank"].tolist() == list(range(1, len(ranked) + 1))
    assert (ranked["mutual_information_bits"] >= -1e-12).all()
    _, rows = duckdb_rows(d, f"WITH {q.CUSTOMERS} SELECT coalesce(lower(trim(contract)), '(missing)'), "
                             f"coalesce(churn = 'Yes', false) FROM customers")
    n = len(rows)
    joint = {}
    for v, y in rows:
        joint[(v, y)] = joint.get((v, y), 0) + 1
    pv = {v: sum(c for (a, _), c in joint.items() if a == v) / n for v, _ in joint}
    py = {y: sum(c for (_, b), c in joint.items() if b == y) / n for _, y in joint}
    mi = sum(c / n * math.log2((c / n) / (pv[v] * py[y])) for (v, y), c in joint.items())
    got = ranked.set_index("attribute").loc["contract", "mutual_information_bits"]
    assert abs(got - mi) < 1e-9


def test_propensity_scores_held_out_auc(spark):
    d = tables_dir("sf0.01")
    scores = jobs.churn_propensity_scores(spark, d).cache()
    rows = month_rows(read_customer_extracts(spark, d))
    active = rows.filter((F.col("extract_date") == "2023-06-30") & (F.col("churn") == "No"))
    assert scores.count() == active.select("customer_id").distinct().count()
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = modelling.propensity_auc(scores, modelling.propensity_outcomes(rows))
    assert auc >= 0.70
    report = modelling.propensity_report(scores, rows).first()
    assert (report.customers, report.roc_area) == (scores.count(), auc)
