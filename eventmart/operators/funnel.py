"""Steps that accounts take one after the other, from an advert to an upgrade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPGRADE_STEPS = ("Roll Advert", "Upgrade", "Submit Upgrade")


def funnel_times(page_views: DataFrame, steps: Sequence[str] = UPGRADE_STEPS) -> DataFrame:
    """Per account that opened the first page: ``step_0``, ``step_1``, ... the first time it reached each step.

    A step counts from the first view of its page strictly after the step
    before it; other pages may lie between. Later steps are NULL where the
    account never got there. ``page_views`` is read once for each step.
    """
    reached = (page_views.where(F.col("page") == steps[0]).groupBy("userId").agg(F.min("ts").alias("step_0")))
    for i, page in enumerate(steps[1:], 1):
        after = (page_views.where(F.col("page") == page).join(reached, "userId")
                 .where(F.col("ts") > F.col(f"step_{i - 1}")).groupBy("userId").agg(F.min("ts").alias(f"step_{i}")))
        reached = reached.join(after, "userId", "left")
    return reached


def upgrade_funnel(page_views: DataFrame) -> DataFrame:
    """Per day of the first advert: accounts that saw it, then opened the upgrade page, then submitted."""
    return funnel_times(page_views).groupBy(F.to_date("step_0").alias("event_day")).agg(
        F.count("*").alias("saw_advert"), F.count("step_1").alias("opened_upgrade"),
        F.count("step_2").alias("submitted_upgrade"))
