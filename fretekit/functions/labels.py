"""Label rules shared by the opportunity, impact and trend reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REDUCE, INCREASE, KEEP = "Redução", "Aumento", "Manter"
# Impact levels from lowest to highest.
LEVELS = ("BAIXO", "MÉDIO", "ALTO")
NOT_APPLICABLE = "NÃO APLICÁVEL"
TOO_FEW_SAMPLES = "AMOSTRAGEM INSUFICIENTE"
TOO_LITTLE_DATA = "DADOS INSUFICIENTES"
OK = "OK"


def action(opportunity: Column, threshold: float = 0.01) -> Column:
    """'Redução' above +threshold, 'Aumento' below -threshold, else (null too) 'Manter'."""
    return (F.when(opportunity > threshold, REDUCE)
            .when(opportunity < -threshold, INCREASE)
            .otherwise(KEEP))


def magnitude_impact(opportunity: Column, volume: Column, distance: Column,
                     high: float = 1000.0, medium: float = 100.0) -> Column:
    """Impact by money at stake: |opportunity| * tons * km / 1e6 against two limits."""
    score = F.abs(opportunity) * volume * distance / 1e6
    return (F.when(score > high, LEVELS[2])
            .when(score > medium, LEVELS[1])
            .otherwise(LEVELS[0]))


def level_label(level: Column) -> Column:
    """0/1/2 to BAIXO/MÉDIO/ALTO."""
    return (F.when(level >= 2, LEVELS[2])
            .when(level == 1, LEVELS[1])
            .otherwise(LEVELS[0]))


def volume_boost(volume: Column, p75: Column, p90: Column) -> Column:
    """Extra impact levels for large volumes: 2 above p90, 1 above p75."""
    return F.when(volume > p90, 2).when(volume > p75, 1).otherwise(0)
