"""Distance bands used to cluster routes.

Two rules exist side by side: the continuous rule (no gaps, used for deliveries)
and the integer-edge rule (used for route aggregates), in which a fractional
distance that falls between two integer ranges, such as 150.5, lands in the
lowest band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their integer edges (low, high), smallest first; the first band
# is open below and the last band open above.
BANDS = (
    ("<= 100", None, 100),
    ("101 a 150", 101, 150),
    ("151 a 200", 151, 200),
    ("201 a 300", 201, 300),
    ("301 a 400", 301, 400),
    ("401 a 500", 401, 500),
    ("501 a 750", 501, 750),
    ("751 a 1000", 751, 1000),
    ("1001 a 1500", 1001, 1500),
    ("1501 a 2000", 1501, 2000),
    ("> 2000", 2001, None),
)

UNKNOWN = "UNKNOWN"


def band_continuous(d: Column) -> Column:
    """Band by strict lower edges: d > 2000, d > 1500, ... else '<= 100'."""
    # Highest edge first, so the first matching test names the band.
    out = F.when(d > BANDS[-2][2], BANDS[-1][0])
    for i in range(len(BANDS) - 2, 0, -1):
        out = out.when(d > BANDS[i - 1][2], BANDS[i][0])
    return out.otherwise(BANDS[0][0])


def band_integer(d: Column) -> Column:
    """Band by closed integer ranges; values in the gaps fall to '<= 100'."""
    out = F.when(d > 2000, BANDS[-1][0])
    for label, low, high in reversed(BANDS[1:-1]):
        out = out.when((d >= low) & (d <= high), label)
    return out.otherwise(BANDS[0][0])


def band_centre(label: Column) -> Column:
    """Centre of a band label, used to order bands in reports."""
    low = F.regexp_extract(label, r"^(\d+) a (\d+)$", 1)
    high = F.regexp_extract(label, r"^(\d+) a (\d+)$", 2)
    mid = (low.cast("double") + high.cast("double")) / 2
    return (F.when(label == "<= 100", F.lit(100.0))
            .when(label == "> 2000", F.lit(2500.0))
            .when(low != "", mid))


def cluster_key(meso: Column, band: Column) -> Column:
    """'<meso pair> | <band>', with an unknown meso pair shown as UNKNOWN."""
    return F.concat_ws(" | ", F.coalesce(meso, F.lit(UNKNOWN)), band)
