"""Survival, forecasting and churn modelling.

The heavy step of each model is a Spark aggregate over the customers or month
rows; what follows works on the aggregated table, whose size is bounded by
the number of contract types, cohorts and ages rather than by the data.
``churn_propensity_scores`` trains a Spark ML pipeline, which distributes
the fit over the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ADDON_COLUMNS, addon_count, bundle_tier, is_exactly, month_index, total_charges_amount
from tidemark.operators.history import cohort_rows
from tidemark.plans import sqlbits as q
from tidemark.session import shared_dir

FROM_COHORT = "2021-01-01"


def _survival_input(customers: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    cohort = F.add_months(F.trunc("extract_date", "month"), -F.col("tenure"))
    return (customers.filter((F.col("tenure") >= 0) & (cohort >= F.lit(from_cohort).cast("date")))
            .select(F.col("contract").alias("contract_type"), F.col("tenure").alias("d"),
                    is_exactly("churn", "Yes").alias("event")))


def retention_survival_curve(customers: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    """Kaplan-Meier survival per contract type: customers observed from their
    start (cohorts from ``from_cohort``), duration = tenure, event = churn
    exactly 'Yes', others censored. One row per month t from 0 to the
    largest duration: customers at risk (duration >= t), churn events at t
    and the survival probability."""
    obs = _survival_input(customers, from_cohort)
    counts = obs.groupBy("contract_type", "d").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("event"), F.lit(1))).alias("e"))
    grid = (counts.groupBy("contract_type").agg(F.max("d").alias("max_d"))
            .select("contract_type", F.explode(F.sequence(F.lit(0), F.col("max_d"))).alias("d"),
                    F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("e")))
    per_t = grid.unionByName(counts).groupBy("contract_type", "d").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    down = Window.partitionBy("contract_type").orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("contract_type").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_t.withColumn("at_risk", F.sum("n").over(down))
    return with_risk.select(
        "contract_type", F.col("d").cast("int").alias("month"), "at_risk", F.col("e").alias("churned"),
        F.product(1 - F.col("e") / F.col("at_risk")).over(up).alias("survival"),
    )


RETENTION_SURVIVAL_CURVE_SQL = f"""
WITH {q.CUSTOMERS},
o AS (SELECT contract AS contract_type, tenure AS d, coalesce(churn = 'Yes', false) AS event FROM customers
      WHERE tenure >= 0 AND CAST(date_trunc('month', extract_date) AS DATE) - to_months(tenure) >= DATE '2021-01-01'),
m AS (SELECT contract_type, max(d) AS max_d FROM o GROUP BY 1),
g AS (SELECT m.contract_type, CAST(t AS INTEGER) AS month FROM m, range(0, max_d + 1) r(t)),
c AS (SELECT g.contract_type, g.month,
             (SELECT count(*) FROM o WHERE o.contract_type IS NOT DISTINCT FROM g.contract_type AND o.d >= g.month) AS at_risk,
             (SELECT count(*) FROM o WHERE o.contract_type IS NOT DISTINCT FROM g.contract_type AND o.d = g.month AND o.event) AS churned
      FROM g)
SELECT contract_type, month, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM c ORDER BY 1, 2
"""

PROJECTION_MONTHS = 36


def ltv_survival_projection(customers: DataFrame, months: int = PROJECTION_MONTHS) -> DataFrame:
    """Per contract type of the survival curve: ARPU of its active customers
    (churn exactly 'No'), the expected months subscribed within the first
    ``months`` (1 + the sum of survival(t) for t = 0 .. months - 2, survival
    held at its last value beyond the curve) and their product."""
    curve = retention_survival_curve(customers)
    last = months - 2
    per_type = curve.groupBy("contract_type").agg(
        F.sum(F.when(F.col("month") <= last, F.col("survival"))).alias("s"),
        F.max("month").alias("max_t"), F.max_by("survival", "month").alias("tail"))
    expected = 1 + F.col("s") + F.greatest(F.lit(last) - F.col("max_t"), F.lit(0)) * F.col("tail")
    active = customers.filter(is_exactly("churn", "No"))
    arpu = active.groupBy(F.col("contract").alias("a_contract")).agg(
        (F.sum("monthly_charges").cast("double") / F.count("monthly_charges")).alias("arpu"))
    j = per_type.join(arpu, per_type["contract_type"].eqNullSafe(arpu["a_contract"]), "left")
    return j.select("contract_type", "arpu", expected.alias("expected_months_36"),
                    (F.col("arpu") * expected).alias("projected_ltv_36"))


LTV_SURVIVAL_PROJECTION_SQL = f"""
WITH s AS ({RETENTION_SURVIVAL_CURVE_SQL.replace(' ORDER BY 1, 2', '')}),
{q.CUSTOMERS.replace('customers AS', 'cust AS')},
p AS (SELECT contract_type, sum(survival) FILTER (WHERE month <= 34) AS ss, max(month) AS max_t,
             arg_max(survival, month) AS tail FROM s GROUP BY 1),
a AS (SELECT contract, CAST(sum(monthly_charges) AS DOUBLE) / count(monthly_charges) AS arpu FROM cust WHERE churn = 'No' GROUP BY 1)
SELECT contract_type, arpu, 1 + ss + greatest(34 - max_t, 0) * tail AS expected_months_36,
       arpu * (1 + ss + greatest(34 - max_t, 0) * tail) AS projected_ltv_36
FROM p LEFT JOIN a ON a.contract IS NOT DISTINCT FROM p.contract_type ORDER BY 1
"""

FORECAST_AGES = (12, 24, 36)
TAIL_FACTOR_AGES = 6


def cohort_retention_forecast(rows: DataFrame, from_cohort: str = FROM_COHORT,
                              ages: tuple[int, ...] = FORECAST_AGES) -> DataFrame:
    """Chain-ladder forecast of each cohort's customer retention at the given
    ages. Age-to-age factors f(a) = (customers at a+1) / (customers at a) are
    pooled over the cohorts observed at both ages; a cohort's curve is
    extended from its last observed age by multiplying those factors, and
    ages beyond every observed factor use the mean of the last six factors.
    Observed retention is reported as is where the cohort reached the age."""
    cells = (cohort_rows(rows, from_cohort).groupBy("cohort_month", "age")
             .agg(F.count_distinct("customer_id").alias("active")))
    by_cohort = Window.partitionBy("cohort_month")
    # The cohort x age table is small (bounded by cohorts and ages) and feeds
    # every later step; it is computed once and checkpointed to the shared
    # folder so the scan and deduplication are not repeated per branch.
    shared_dir(rows.sparkSession)
    cells = (cells.withColumn("size", F.max(F.when(F.col("age") == 0, F.col("active"))).over(by_cohort))
             .withColumn("last_age", F.max("age").over(by_cohort))
             .filter(F.col("size").isNotNull())
             .checkpoint(eager=True))
    nxt = cells.select("cohort_month", (F.col("age") - 1).alias("age"), F.col("active").alias("active_next"))
    pairs = cells.join(nxt, ["cohort_month", "age"])
    factors = pairs.groupBy("age").agg((F.sum("active_next") / F.sum("active")).alias("f"))
    recent = Window.orderBy(F.col("age").desc())
    tail = (factors.withColumn("r", F.row_number().over(recent)).filter(F.col("r") <= TAIL_FACTOR_AGES)
            .agg(F.avg("f").alias("tail")))
    horizon = max(ages)
    ladder = (tail.select(F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("age"), "tail")
              .join(factors, "age", "left")
              .select("age", F.coalesce("f", "tail").alias("f")))
    last = cells.filter(F.col("age") == F.col("last_age")).select(
        "cohort_month", "size", "last_age", (F.col("active") / F.col("size")).alias("last_retention"))
    steps = last.select("cohort_month", "last_age", F.explode(F.array(*[F.lit(a) for a in ages])).alias("target"))
    steps = steps.filter(F.col("target") > F.col("last_age")).select(
        "cohort_month", "target", F.explode(F.sequence(F.col("last_age"), F.col("target") - 1)).alias("age"))
    growth = (steps.join(F.broadcast(ladder), "age").groupBy("cohort_month", "target")
              .agg(F.product("f").alias("growth")))
    observed = cells.filter(F.col("age").isin(*ages)).select(
        "cohort_month", F.col("age").alias("target"), (F.col("active") / F.col("size")).alias("observed"))
    per_age = (last.join(growth, "cohort_month", "left").join(observed, ["cohort_month", "target"], "full"))
    per_age = per_age.select("cohort_month", "target",
                             F.coalesce(F.col("observed"), F.col("last_retention") * F.col("growth")).alias("r"))
    wide = (per_age.filter(F.col("target").isNotNull()).groupBy("cohort_month")
            .pivot("target", list(ages)).agg(F.max("r")))
    return (last.join(wide, "cohort_month", "left").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"), F.col("size").alias("cohort_size"),
        F.col("last_age").cast("int").alias("observed_through_age"), "last_retention",
        *[F.col(str(a)).alias(f"retention_month_{a}") for a in ages]))


FORECAST_HORIZON = 12
Z_95 = 1.959963984540054


def monthly_mrr(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_start").agg(F.sum("monthly_charges").cast("double").alias("mrr"))


def mrr_forecast(rows: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Total MRR for the ``horizon`` months after the last month with rows,
    from a least-squares linear trend over the monthly history, with 95%
    prediction intervals (normal quantile; the interval widens with the
    distance from the observed months)."""
    m = monthly_mrr(rows).withColumn("x", month_index("month_start").cast("double"))
    fit = m.agg(
        F.regr_slope("mrr", "x").alias("b"), F.regr_intercept("mrr", "x").alias("a"),
        F.regr_count("mrr", "x").alias("n"), F.regr_avgx("mrr", "x").alias("xbar"),
        F.regr_sxx("mrr", "x").alias("sxx"), F.regr_syy("mrr", "x").alias("syy"),
        F.regr_sxy("mrr", "x").alias("sxy"), F.max("month_start").alias("last_month"))
    s = F.sqrt(F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0)) / (F.col("n") - 2))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    month = F.add_months("last_month", F.col("h"))
    x = month_index(month).cast("double")
    yhat = F.col("a") + F.col("b") * x
    se = s * F.sqrt(1 + 1 / F.col("n") + (x - F.col("xbar")) ** 2 / F.col("sxx"))
    return ahead.select(month.alias("month_start"), F.col("h").alias("horizon"), yhat.alias("forecast_mrr"),
                        (yhat - Z_95 * se).alias("lower_95"), (yhat + Z_95 * se).alias("upper_95")) \


def _clean_text(col: str):
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("(missing)"))


DRIVER_ATTRIBUTES = ("gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
                     *ADDON_COLUMNS, "contract", "paperless_billing", "payment_method")


def _driver_values(customers: DataFrame) -> DataFrame:
    tenure_band = (F.when(F.col("tenure").isNull(), "(missing)").when(F.col("tenure") <= 6, "0-6")
                   .when(F.col("tenure") <= 12, "7-12").when(F.col("tenure") <= 24, "13-24")
                   .when(F.col("tenure") <= 48, "25-48").otherwise("49+"))
    charge_band = (F.when(F.col("monthly_charges").isNull(), "(missing)").when(F.col("monthly_charges") < 30, "<30")
                   .when(F.col("monthly_charges") < 50, "30-50").when(F.col("monthly_charges") < 70, "50-70")
                   .when(F.col("monthly_charges") < 90, "70-90").otherwise("90+"))
    pairs = [F.struct(F.lit(a).alias("attribute"), _clean_text(a).alias("value")) for a in DRIVER_ATTRIBUTES]
    pairs += [
        F.struct(F.lit("senior_citizen").alias("attribute"),
                 F.coalesce(F.col("senior_citizen").cast("string"), F.lit("(missing)")).alias("value")),
        F.struct(F.lit("tenure_band").alias("attribute"), tenure_band.alias("value")),
        F.struct(F.lit("charge_band").alias("attribute"), charge_band.alias("value")),
        F.struct(F.lit("bundle_tier").alias("attribute"), bundle_tier(addon_count()).alias("value")),
    ]
    return customers.select(is_exactly("churn", "Yes").cast("int").alias("y"),
                            F.explode(F.array(*pairs)).alias("p")).select("p.attribute", "p.value", "y")


def churn_driver_importance(customers: DataFrame) -> DataFrame:
    """Customer attributes ranked by the mutual information (in bits) between
    the attribute and churn, over each customer's latest extract. Text is
    compared trimmed and lower-cased, tenure and charge are banded. Also
    reports the churn-rate spread between the attribute's values and the
    value with the highest churn rate."""
    cells = _driver_values(customers).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("churned"))
    per_attr = Window.partitionBy("attribute")
    total = F.sum("n").over(per_attr)
    churned_all = F.sum("churned").over(per_attr)
    c = cells.select("*", total.alias("total"), churned_all.alias("churned_all"))

    def term(joint, marg_v, marg_y):
        return F.when(joint > 0, joint * F.log2(joint / (marg_v * marg_y))).otherwise(F.lit(0.0))

    pv = F.col("n") / F.col("total")
    p1 = F.col("churned_all") / F.col("total")
    p11 = F.col("churned") / F.col("total")
    p10 = (F.col("n") - F.col("churned")) / F.col("total")
    c = c.withColumn("mi", term(p11, pv, p1) + term(p10, pv, 1 - p1)).withColumn("rate", F.col("churned") / F.col("n"))
    ranked = c.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("mi").alias("mutual_information_bits"),
        (F.max("rate") - F.min("rate")).alias("churn_rate_spread"),
        F.max_by("value", F.struct("rate", "n")).alias("highest_churn_value"),
        F.max("rate").alias("highest_churn_rate"))
    order = Window.orderBy(F.col("mutual_information_bits").desc(), F.col("attribute"))
    return ranked.select(F.row_number().over(order).alias("rank"), "*")


TRAIN_UNTIL = "2022-12-31"
SCORE_ON = "2023-06-30"
LABEL_MONTHS = 6
CATEGORICAL_FEATURES = ("gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
                        *ADDON_COLUMNS, "contract", "paperless_billing", "payment_method")


def _features(rows: DataFrame, *kept: str | Column) -> DataFrame:
    """Model inputs from a month row's own attributes: cleaned categories and
    numbers with missing-value flags (no ids, churn, dates or load times).
    ``kept`` columns are passed through."""
    tc = total_charges_amount().cast("double")
    return rows.select(
        "customer_id", "month_start", "churn", *kept,
        *[_clean_text(c).alias(f"cat_{c}") for c in CATEGORICAL_FEATURES],
        F.coalesce(F.col("senior_citizen").cast("double"), F.lit(0.0)).alias("senior"),
        F.coalesce(F.col("tenure").cast("double"), F.lit(0.0)).alias("tenure_months"),
        F.col("tenure").isNull().cast("double").alias("tenure_missing"),
        F.coalesce(F.col("monthly_charges").cast("double"), F.lit(0.0)).alias("charge"),
        F.col("monthly_charges").isNull().cast("double").alias("charge_missing"),
        F.coalesce(tc, F.lit(0.0)).alias("total_charges_value"),
        tc.isNull().cast("double").alias("total_charges_missing"),
    )


def propensity_training_set(rows: DataFrame, train_until: str = TRAIN_UNTIL, months: int = LABEL_MONTHS) -> DataFrame:
    """All month rows up to ``train_until``, labelled 1
    when the customer has a churn row in the following ``months`` months.
    Labels look at most ``months`` months past ``train_until``."""
    horizon_end = F.add_months(F.lit(train_until).cast("date"), months)
    known = rows.filter(F.col("extract_date") <= horizon_end)
    w = Window.partitionBy("customer_id").orderBy(month_index("month_start")).rangeBetween(1, months)
    labelled = known.withColumn("label", F.max(is_exactly("churn", "Yes").cast("double")).over(w))
    train = labelled.filter(F.col("extract_date") <= F.lit(train_until).cast("date"))
    return _features(train, F.coalesce("label", F.lit(0.0)).alias("label"))


def fit_propensity_model(training: DataFrame, max_iter: int = 20):
    """Logistic regression over one-hot categories and scaled numbers."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    cats = [f"cat_{c}" for c in CATEGORICAL_FEATURES]
    nums = ["senior", "tenure_months", "tenure_missing", "charge", "charge_missing", "total_charges_value",
            "total_charges_missing"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=nums, outputCol="nums_raw"),
        StandardScaler(inputCol="nums_raw", outputCol="nums", withMean=True, withStd=True),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["nums"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(training)


def churn_propensity_scores(rows: DataFrame, train_until: str = TRAIN_UNTIL, score_on: str = SCORE_ON,
                            max_iter: int = 20) -> DataFrame:
    """Probability that each customer active in the extract of ``score_on``
    churns within six months, from a model trained on months up to
    ``train_until``. Nothing after ``score_on`` is read."""
    from pyspark.ml.functions import vector_to_array

    known = rows.filter(F.col("extract_date") <= F.lit(score_on).cast("date"))
    # The pipeline makes several passes over the training rows (indexing,
    # scaling, the optimiser's iterations); persisting them once avoids
    # recomputing the deduplication and labelling for each pass.
    training = propensity_training_set(known, train_until).persist()
    try:
        model = fit_propensity_model(training, max_iter)
    finally:
        training.unpersist()
    scoring = known.filter((F.col("extract_date") == F.lit(score_on).cast("date")) & is_exactly("churn", "No"))
    scored = model.transform(_features(scoring))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def propensity_outcomes(rows: DataFrame, score_on: str = SCORE_ON, months: int = LABEL_MONTHS) -> DataFrame:
    """Held-out outcome per customer: 1.0 when it has a churn row in the
    ``months`` months after ``score_on``."""
    start = F.add_months(F.lit(score_on).cast("date"), 1)
    end = F.add_months(F.lit(score_on).cast("date"), months + 1)
    later = rows.filter((F.col("month_start") >= F.trunc(start, "month")) & (F.col("month_start") < F.trunc(end, "month")))
    return later.groupBy("customer_id").agg(F.max(is_exactly("churn", "Yes").cast("double")).alias("outcome"))


def propensity_auc(scores: DataFrame, outcomes: DataFrame) -> float:
    """Area under the ROC curve of the scores against the held-out outcomes."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = (scores.join(outcomes, "customer_id", "left")
              .select("churn_probability", F.coalesce("outcome", F.lit(0.0)).alias("label")))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(joined)


def propensity_report(scores: DataFrame, rows: DataFrame, score_on: str = SCORE_ON) -> DataFrame:
    """One row: the date scored, the customers scored and the held-out ROC area."""
    area = F.lit(propensity_auc(scores, propensity_outcomes(rows, score_on)))
    return scores.agg(F.count("*").alias("customers")).select(F.lit(score_on).cast("date").alias("scored_on"), "customers", area.alias("roc_area"))
