"""Business-day arithmetic over per-date windows of calendar days.

Business days are Monday to Friday minus the holidays of one calendar. For each
distinct input date ``d`` the days around it are generated, non-business days are
dropped, and ``d`` moved back ``n`` business days is the ``n``-th business day
strictly before ``d`` (forward: strictly after). From a Saturday one step back is
Friday and one step forward Monday. The window is wide enough for ``n`` steps even if
every holiday of the calendar fell inside it, so the result never depends on how far
the shift reaches; its size depends on ``n`` and the calendar, not on the spread of the
input dates, so one far-off date costs no more than any other and nothing runs in a
single global partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexguard.functions.dates import is_weekday


def calendar_holidays(chars: DataFrame, calendar_id: int) -> DataFrame:
    """Distinct holiday dates of one calendar (``valid_from`` of its rows)."""
    return (
        chars.where((F.col("entity_kind") == "calendar") & (F.col("calendar_id") == calendar_id))
        .select(F.col("valid_from").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )


def shift_business_days(dates: DataFrame, holidays: DataFrame, n: int) -> DataFrame:
    """``(d, d_minus, d_plus)`` for each distinct non-NULL ``dates.d``: ``d`` moved ``n``
    business days back and forward."""
    distinct_dates = dates.select("d").where(F.col("d").isNotNull()).distinct()
    n_holidays = holidays.select(F.count("*")).scalar()
    padded = distinct_dates.select("d", (F.lit(2 * n + 7) + 2 * n_holidays).cast("int").alias("pad"))
    days = padded.select("d", F.explode(F.sequence(F.date_sub("d", F.col("pad")), F.date_add("d", F.col("pad")))).alias("day"))
    business = (
        days.join(holidays.select("day", F.lit(True).alias("_holiday")), "day", "left")
        .where(is_weekday(F.col("day")) & F.col("_holiday").isNull())
    )
    before = F.sort_array(F.collect_list(F.when(F.col("day") < F.col("d"), F.col("day"))), asc=False)
    after = F.sort_array(F.collect_list(F.when(F.col("day") > F.col("d"), F.col("day"))))
    shifted = business.groupBy("d").agg(
        F.try_element_at(before, F.lit(n)).alias("d_minus"), F.try_element_at(after, F.lit(n)).alias("d_plus")
    )
    return distinct_dates.join(shifted, "d", "left").select("d", "d_minus", "d_plus")
