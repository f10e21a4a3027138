"""Predictive jobs: a monthly report-volume forecast and a model of the chance
that an open case is located within 30 days.

Both train on Spark: the forecast fits a linear trend with Spark's regression
aggregates plus a calendar-month seasonal offset, all on the gap-filled
monthly series; the case model is a Spark ML logistic regression that learns
from how cases open at earlier month starts went on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.dates import utc_date
from casebook.functions.labels import misstype_category, race_category, sex_category
from casebook.operators.series import fill_period_gaps
from casebook.plans.cases import current_case_rows, parsed_cases
from casebook.sources import tables
from casebook.sources.store import RoundTables

# Months after which a month of history weighs half as much, and months forecast.
FORECAST_HALF_LIFE = 12
FORECAST_HORIZON = 12


def plausible_monthly_series(parsed: DataFrame) -> DataFrame:
    """Gap-filled monthly counts of rows reported no later than they were
    exported: a report dated after its own export (a wrong century, say)
    cannot be right and would stretch the series into the future."""
    plausible = F.col("reported_on") <= utc_date("extracted_at")
    mon = F.when(plausible, F.trunc("reported_on", "month"))
    # Implausible and undated rows share the null month, which the gap fill drops.
    agg = parsed.groupBy(mon.alias("mon")).agg(F.count(F.lit(1)).alias("reports"))
    return fill_period_gaps(agg, "mon", ["reports"])


def forecast_series(series: DataFrame, half_life: float = FORECAST_HALF_LIFE,
                    horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast the months after a monthly series: linear trend over all
    months plus the mean residual of each calendar month, with a 95% band from
    the residual spread. Weights halve every `half_life` months back. Output: mon, forecast, lower, upper.

    Everything runs on the series itself (one row per month) with window
    aggregates; the forecast months are generated from the last month's row.
    """
    whole = Window.partitionBy()
    t = F.year("mon") * 12 + F.month("mon")
    s = series.select(t.alias("t"), F.col("reports").cast("double").alias("y"))
    weighted = s.withColumn("last_t", F.max("t").over(whole)).withColumn(
        "w", F.pow(F.lit(0.5), (F.col("last_t") - F.col("t")) / half_life))
    mean = lambda c, over: F.sum(F.col("w") * c).over(over) / F.sum("w").over(over)
    age, y = F.col("t") - F.col("last_t"), F.col("y")
    centred = weighted.withColumn("mean_age", mean(age, whole)).withColumn("mean_y", mean(y, whole))
    off = age - F.col("mean_age")
    fitted = centred.withColumn(
        "slope", F.coalesce(F.try_divide(mean(off * (y - F.col("mean_y")), whole), mean(off * off, whole)), F.lit(0.0))
    ).withColumn("intercept", F.col("mean_y") - F.col("slope") * (F.col("mean_age") + F.col("last_t")))
    fitted = fitted.withColumn("moy", (F.col("t") - 1) % 12 + 1).withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    fitted = fitted.withColumn("season", mean(F.col("r"), Window.partitionBy("moy")))
    fitted = fitted.withColumn("sd", F.sqrt(mean(F.pow(F.col("r") - F.col("season"), 2), whole)))
    seasonal = fitted.select("moy", "season").distinct()
    origin = fitted.where(F.col("t") == F.col("last_t")).select("last_t", "slope", "intercept", "sd")
    future = origin.select(
        "slope", "intercept", "sd",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"),
    ).withColumn("moy", (F.col("t") - 1) % 12 + 1)
    point = F.greatest(
        F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("season"), F.lit(0.0)), F.lit(0.0)
    )
    band = 1.96 * F.coalesce(F.col("sd"), F.lit(0.0))
    return (
        future.join(seasonal, "moy", "left")
        .select(
            F.make_date(((F.col("t") - 1) / 12).cast("int"), ((F.col("t") - 1) % 12 + 1).cast("int"), F.lit(1))
            .alias("mon"),
            F.round(point, 2).alias("forecast"),
            F.round(F.greatest(point - band, F.lit(0.0)), 2).alias("lower"),
            F.round(point + band, 2).alias("upper"),
        )
        .orderBy("mon")
    )


def report_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: forecast monthly report counts for the next twelve months."""
    return forecast_series(plausible_monthly_series(parsed_cases(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Located-within-30-days model
# ---------------------------------------------------------------------------

LOCATED_WITHIN_DAYS = 30
PREDICTORS = ["open_for", "misstype_category", "sex_category", "race_category"]
# First days of the months that the evaluation predicts for.
EVALUATED_FROM, EVALUATED_TO = dt.date(2024, 1, 1), dt.date(2024, 12, 1)


def case_traits(at) -> list[Column]:
    """What a prediction for an open case knows on a day: its labels and how long
    it has been open, in steps that double."""
    days = F.greatest(F.datediff(at, F.col("d_last_seen")), F.lit(0))
    return [
        F.floor(F.log2(days + 1)).cast("string").alias("open_for"),
        misstype_category("misstype").alias("misstype_category"),
        sex_category("sex").alias("sex_category"),
        race_category("race", "ethnicity").alias("race_category"),
    ]


def open_case_outcomes(parsed: DataFrame, last: dt.date, first: dt.date | None = None) -> DataFrame:
    """Cases open on the first of each month up to `last`, counted by PREDICTORS
    and label: 1 when located within the next 30 days, else 0.

    The counts are all that a model needs, and there are at most a few thousand.
    """
    known = F.when(F.col("reported_on").isNotNull() & F.col("d_last_seen").isNotNull(),
                   F.greatest("reported_on", "d_last_seen", *([F.lit(first)] if first else [])))
    start = F.add_months(F.trunc(F.date_sub(known, 1), "month"), 1)
    end = F.least(F.date_sub("d_located", 1), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    located = F.coalesce(F.datediff("d_located", "at") <= LOCATED_WITHIN_DAYS, F.lit(False))
    return (
        parsed.withColumn("at", F.explode(months))
        .select(*case_traits(F.col("at")), located.cast("double").alias("label"))
        .groupBy(*PREDICTORS, "label").agg(F.count(F.lit(1)).cast("double").alias("cases"))
    )


def fit_located_model(outcomes: DataFrame):
    """Logistic regression over indicators of PREDICTORS, weighted by the counted cases."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    index, flags = [f"{c}_ix" for c in PREDICTORS], [f"{c}_oh" for c in PREDICTORS]
    return Pipeline(stages=[
        StringIndexer(inputCols=PREDICTORS, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(weightCol="cases", regParam=1e-4, maxIter=100),
    ]).fit(outcomes)


def with_chance(model, rows: DataFrame) -> DataFrame:
    """Rows with PREDICTORS, plus the modelled chance."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("chance"))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Read by training and by scoring, so it is written once.
    needed = ["misstype", "sex", "race", "ethnicity", "reported_on", "date_last_seen", "date_located"]
    return RoundTables(spark, "case-model").cut(current_case_rows(tables.missing_persons(spark, tables_dir), needed))


def located_within_30d_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: for each open current record, the chance that the person is located in
    the 30 days after the newest export, given how long the case has been open.

    No rows if there is no earlier case to learn from."""
    current = _current(spark, tables_dir)
    today = current.agg(F.max(utc_date("extracted_at"))).first()[0]
    learned_from = open_case_outcomes(current, today - dt.timedelta(days=LOCATED_WITHIN_DAYS)) if today else None
    if learned_from is None or learned_from.isEmpty():
        return spark.createDataFrame([], "missing_per_rec string, d_last_seen date, p_located_within_30d double")
    model = fit_located_model(learned_from)
    open_cases = current.where(F.col("d_last_seen").isNotNull() & F.col("d_located").isNull())
    scored = with_chance(model, open_cases.select("missing_per_rec", "d_last_seen", *case_traits(F.lit(today))))
    return scored.select("missing_per_rec", "d_last_seen", F.round("chance", 4).alias("p_located_within_30d"))


def located_within_30d_model_evaluation(spark: SparkSession, tables_dir: str, first: dt.date = EVALUATED_FROM,
                                        last: dt.date = EVALUATED_TO) -> DataFrame:
    """Job: predicted and observed shares per tenth of the chance, for months after all that the model learned from.

    No rows if there is no earlier case to learn from."""
    current = _current(spark, tables_dir)
    learned_from = open_case_outcomes(current, first - dt.timedelta(days=LOCATED_WITHIN_DAYS + 1))
    if learned_from.isEmpty():
        return spark.createDataFrame(
            [], "band int, cases long, located long, mean_predicted double, observed_share double, log_loss double")
    model = fit_located_model(learned_from)
    scored = with_chance(model, open_case_outcomes(current, last, first))
    located, chance = F.col("label") == 1, F.col("chance")
    share = lambda c: F.sum(F.col("cases") * c) / F.sum("cases")
    return scored.groupBy(F.least(F.floor(chance * 10), F.lit(9)).cast("int").alias("band")).agg(
        F.sum("cases").cast("long").alias("cases"),
        F.sum(F.when(located, F.col("cases")).otherwise(0)).cast("long").alias("located"),
        share(chance).alias("mean_predicted"),
        share(F.col("label")).alias("observed_share"),
        share(-F.log(F.when(located, chance).otherwise(1 - chance))).alias("log_loss"),
    ).orderBy("band")
