"""Published model jobs: cancellation scores, continent demand forecasts and tour dormancy risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import lifecycle as L
from ..plans import models as M
from ..sources import save_table
from .bookings import booking_fact
from ..session import cut_lineage
from .common import open_sources, staged
from .lifecycle import YEAR_END, online_daily


def predict_booking_cancellation(spark: SparkSession, root: str, cutoff: dt.date = M.CANCEL_CUTOFF) -> DataFrame:
    """Score every booking from ``cutoff`` on with a model trained only on earlier bookings."""
    src = open_sources(spark, root)
    scored = M.predict_cancellation(staged(src, "bookings"), staged(src, "tours"), cutoff)
    return save_table(scored, "scored_booking_cancellation",
                      comment=f"Cancellation probability of bookings checked out from {cutoff.isoformat()} on.")


def forecast_daily_bookings(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Daily bookings per destination continent for the ``horizon_days`` days after the history ends."""
    daily = cut_lineage(M.daily_counts(booking_fact(spark, root, lookups=("destinations",))))
    return M.forecast_daily(daily, horizon_days)


def tour_dormancy_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of turning Dormant within 90 days for each tour online on the last lifecycle day."""
    src = open_sources(spark, root)
    stage_daily = L.tour_stage_daily(online_daily(spark, root), L.tour_activation_dates(staged(src, "reviews")))
    return M.dormancy_risk(stage_daily, staged(src, "bookings"), staged(src, "reviews"), YEAR_END,
                           materialize=cut_lineage)
