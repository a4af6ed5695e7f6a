"""Banding of numeric values into named categories and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeris.config import ALERTS, RISK, AlertModel, RiskModel


def _bands(value: Column, edges, names) -> Column:
    """NULL stays NULL; value <= edges[i] gives names[i]; above the last edge the last name."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, name in zip(edges, names):
        expr = expr.when(value <= F.lit(edge), F.lit(name))
    return expr.otherwise(F.lit(names[len(edges)]))


def aqi_category(aqi: Column, model: RiskModel = RISK) -> Column:
    """US AQI category with inclusive upper edges (50 is Good, 51 Moderate)."""
    return _bands(aqi, model.aqi_band_edges, model.aqi_band_names)


def risk_label(score: Column, model: RiskModel = RISK) -> Column:
    """Low / Moderate / High / Severe with inclusive upper edges."""
    return _bands(score, model.risk_label_edges, model.risk_label_names)


def label_rank(label: Column, model: RiskModel = RISK) -> Column:
    """Ordinal of a risk label (Low 1 .. Severe 4); anything else NULL."""
    return _ordinal(label, model.risk_label_names)


def _ordinal(label: Column, names) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, name in enumerate(names, start=1):
        expr = expr.when(label == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def severity_rank(severity: Column, model: AlertModel = ALERTS) -> Column:
    """Exact, case-sensitive severity rank; anything else or NULL ranks 0."""
    expr = F.when(F.lit(False), F.lit(0))
    for name, rank in model.severity_ranks:
        expr = expr.when(severity == F.lit(name), F.lit(rank))
    return expr.otherwise(F.lit(0))


def severity_label(rank: Column, model: AlertModel = ALERTS) -> Column:
    """Inverse of ``severity_rank``; 0 or NULL gives the text ``None``."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, r in model.severity_ranks:
        expr = expr.when(rank == F.lit(r), F.lit(name))
    return expr.otherwise(F.lit(model.no_severity_label))
