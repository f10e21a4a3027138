"""How much sooner or later persons are located, by sex, race and missing type
together: a proportional-hazards model with open cases censored."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.labels import MISSTYPE_LABELS, RACE_LABELS, SEX_LABELS, misstype_category, race_category, sex_category
from casebook.plans.analysis import SURVIVAL_CUTOFF
from casebook.plans.cases import current_case_rows
from casebook.sources import tables

BASE = "Unknown"
TRAITS = {"misstype": MISSTYPE_LABELS, "sex": SEX_LABELS, "race": RACE_LABELS}
_FARTHEST = 25.0  # a coefficient beyond this runs away: no finite one is best


@dataclass
class HazardFit:
    """Coefficients and their standard errors, or None if no single finite maximum exists."""

    coefficients: np.ndarray | None
    errors: np.ndarray | None


def fit_hazards(traits: np.ndarray, at_risk: np.ndarray, events: np.ndarray) -> HazardFit:
    """Newton steps to the maximum of the partial likelihood.

    `traits` has a row for each combination of labels; `at_risk` and `events`
    have a row for each time of an event and a column for each combination.
    """
    none = HazardFit(None, None)
    b, per_time = np.zeros(traits.shape[1]), events.sum(1)
    if not len(b) or not len(per_time):
        return HazardFit(b, b) if not len(b) else none

    def likelihood(b):
        odds = traits @ b
        shift = odds.max()
        weight = at_risk * np.exp(odds - shift)
        total = weight.sum(1)
        return (events @ odds).sum() - per_time @ (np.log(total) + shift), weight / total[:, None]

    value, share = likelihood(b)
    for _ in range(200):
        mean = share @ traits
        slope = events.sum(0) @ traits - per_time @ mean
        curve = traits.T @ ((per_time @ share)[:, None] * traits) - mean.T @ (per_time[:, None] * mean)
        scale = np.sqrt(np.diag(curve))
        if not (scale > 0).all() or np.linalg.eigvalsh(curve / np.outer(scale, scale))[0] < 1e-10:
            return none
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            return HazardFit(b, np.sqrt(np.diag(np.linalg.inv(curve))))
        size = 1.0
        while size > 1e-6 and likelihood(b + size * step)[0] < value - 1e-9 * abs(value):
            size /= 2
        b = b + size * step
        value, share = likelihood(b)
        if np.abs(b).max() > _FARTHEST:
            return none
    return none


def hazard_ratios(current: DataFrame, cutoff: dt.date = SURVIVAL_CUTOFF) -> DataFrame:
    """One row per label other than Unknown that has records: dimension, category,
    records, events, hazard_ratio (above 1 when located sooner) and std_error.

    `current` has one parsed row per record. A record has its event on the day it
    is located; open ones are censored at `cutoff`. Records are counted per day
    and combination of labels where they lie. The fit needs no more than these
    counts, of which there are at most 63 for each different number of days.
    A label without events has ratio 0 and stays out of the fit. If no single
    finite maximum exists, ratios and errors of the others are null.
    """
    seen, located = F.col("d_last_seen"), F.col("d_located")
    counted = current.select(
        F.when(seen.isNotNull() & located.isNull(), F.datediff(F.lit(cutoff), seen))
        .when(located >= seen, F.datediff(located, seen)).alias("t"),
        located.isNotNull().cast("long").alias("event"),
        misstype_category("misstype").alias("misstype"), sex_category("sex").alias("sex"),
        race_category("race", "ethnicity").alias("race"),
    ).groupBy("t", *TRAITS).agg(F.count(F.lit(1)).alias("records"), F.sum("event").alias("events"), F.max("t").alias("timed"))
    cells = counted.where("timed is not null").drop("timed").toPandas()

    found = []
    for dimension, labels in TRAITS.items():
        own = cells.groupby(dimension)[["records", "events"]].sum()
        found += [(dimension, label, int(own.records[label]), int(own.events[label]))
                  for label in labels if label != BASE and label in own.index]
    for dimension, label, _, events in found:
        if not events:
            cells = cells[cells[dimension] != label]
    fitted = [(d, label) for d, label, _, events in found if events]
    combinations, place = np.unique(cells[list(TRAITS)].to_numpy(str), axis=0, return_inverse=True)
    times, row = np.unique(cells.t.to_numpy(int), return_inverse=True)
    at_risk, events = np.zeros((2, len(times), len(combinations)))
    np.add.at(at_risk, (row, place.reshape(-1)), cells.records)
    np.add.at(events, (row, place.reshape(-1)), cells.events)
    at_risk = at_risk[::-1].cumsum(0)[::-1]  # from the latest time backwards
    any_event = events.sum(1) > 0
    names = list(TRAITS)
    traits = np.array([[row[names.index(d)] == label for d, label in fitted] for row in combinations], float).reshape(
        len(combinations), len(fitted))
    fit = fit_hazards(traits, at_risk[any_event], events[any_event])

    rows = []
    for dimension, label, records, n in found:
        ratio, error = (0.0, None) if not n else (None, None)
        if n and fit.coefficients is not None:
            at = fitted.index((dimension, label))
            ratio, error = float(np.exp(fit.coefficients[at])), float(fit.errors[at])
        rows.append((dimension, label, records, n, ratio, error))
    return current.sparkSession.createDataFrame(
        rows, "dimension string, category string, records long, events long, hazard_ratio double, std_error double")


def located_hazard_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: how much sooner persons of each sex, race and missing type are located, the other traits being equal."""
    columns = ["ethnicity", "race", "sex", "misstype", "date_last_seen", "date_located"]
    return hazard_ratios(current_case_rows(tables.missing_persons(spark, tables_dir), columns))
