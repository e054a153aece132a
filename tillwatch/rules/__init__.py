"""Fraud detection rules. The three standard rules behave the same in batch and streaming mode."""

from tillwatch.rules.amount_anomaly import AmountAnomalyRule
from tillwatch.rules.base import Rule, alert_feed, all_alerts
from tillwatch.rules.geo_hop import GeoHopRule
from tillwatch.rules.velocity import VelocityRule

STANDARD_RULES: tuple[Rule, ...] = (VelocityRule(), GeoHopRule(), AmountAnomalyRule())

__all__ = [
    "STANDARD_RULES",
    "AmountAnomalyRule",
    "GeoHopRule",
    "Rule",
    "VelocityRule",
    "alert_feed",
    "all_alerts",
]
