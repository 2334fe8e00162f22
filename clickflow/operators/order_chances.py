"""Who is likely to order next: a logistic model of a user's past behaviour, learned from the latest days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.monitors import without_members
from clickflow.schema import COMPLETE_ORDER, ENTER_ORDER_PAGE
from clickflow.session import new_run_dir

DAYS = 7  # how far ahead an order counts
UNKNOWN = 0.5  # everyone's chance where the table is too short to learn from


def _day(name: str = "dt") -> Column:
    return F.to_date(name, "yyyyMMdd")


def _behaviour(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per user seen up to `last`, with `features`: weekly rates, so that tables of any length compare."""
    week = _day() > F.lit(last - dt.timedelta(days=7))
    weeks = ((last - first).days + 1) / 7

    def rate(rows: Column, over: float) -> Column:
        return F.log1p(F.count_if(rows) / over)

    kinds = {"rows": F.lit(True), "pages": F.col("event_key") == ENTER_ORDER_PAGE, "orders": F.col("event_key") == COMPLETE_ORDER}
    columns = {name: rate(kind, weeks) for name, kind in kinds.items()}
    columns |= {f"late_{name}": rate(kind & week, min(weeks, 1)) for name, kind in kinds.items()}
    columns["absent"] = F.log1p(F.datediff(F.lit(last), F.max(_day())))
    users = events.where(_day() <= F.lit(last)).groupBy("uid").agg(*[c.alias(name) for name, c in columns.items()])
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(users).select("uid", "features")


def _orders_after(events: DataFrame, users: DataFrame, last: dt.date) -> DataFrame:
    """The users with `ordered`: 1 if they order within `DAYS` days after `last`, else 0."""
    until = F.lit(last + dt.timedelta(days=DAYS))
    buyers = events.where((F.col("event_key") == COMPLETE_ORDER) & (_day() > F.lit(last)) & (_day() <= until)).select("uid").distinct()
    return users.join(buyers.withColumn("ordered", F.lit(1.0)), "uid", "left").fillna(0.0, ["ordered"])


def order_chances(events: DataFrame, members: DataFrame) -> DataFrame:
    """Each non-member's chance of an order in the seven days after the table's last day: uid, chance.

    The model learns from the table's last seven days and what the users did before them.
    Tables without a row before those days give everyone the chance `UNKNOWN`; an empty
    table gives no rows.
    """
    rows = without_members(events.select("uid", "event_key", "dt"), members)
    first, last = rows.agg(F.min(_day()), F.max(_day())).first()
    if last is None or (last - first).days < DAYS:
        return rows.select("uid").distinct().withColumn("chance", F.lit(UNKNOWN))
    before = last - dt.timedelta(days=DAYS)
    examples = _orders_after(rows, _behaviour(rows, first, before), before)
    model = LogisticRegression(labelCol="ordered", regParam=0.001, maxIter=50).fit(examples)
    chance = vector_to_array("probability")[1].alias("chance")
    return model.transform(_behaviour(rows, first, last)).select("uid", chance)


def chances_in_hindsight(events: DataFrame, members: DataFrame) -> DataFrame:
    """How well the chances given a week ago foretold the orders of the table's last seven days.

    One row: users, ordered (their share), mean_chance, and two shares of the pairs of a
    user who ordered and one who didn't in which the first ranks higher (equal ones count
    half): by_chance, and by_rows for ranking by the number of a user's rows.  The shares
    are NULL where nobody or everybody ordered.  Tables of seven days or less give no row.
    """
    first, last = events.agg(F.min(_day()), F.max(_day())).first()
    if last is None or (last - first).days < DAYS:
        return events.sparkSession.createDataFrame([], "users long, ordered double, mean_chance double, by_chance double, by_rows double")
    before = last - dt.timedelta(days=DAYS)
    past = events.where(_day() <= F.lit(before))
    n_rows = past.groupBy("uid").agg(F.count(F.lit(1)).cast("double").alias("n_rows"))
    path = new_run_dir(events.sparkSession, "order_chances")
    _orders_after(events, order_chances(past, members).join(n_rows, "uid"), before).write.parquet(path)
    judged = events.sparkSession.read.parquet(path)
    summary = judged.agg(F.count(F.lit(1)).alias("users"), F.avg("ordered").alias("ordered"), F.avg("chance").alias("mean_chance"))
    share = summary.first()["ordered"]

    def ranked_right(score: str) -> float | None:
        if share in (None, 0.0, 1.0):
            return None
        return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="ordered", numBins=0).evaluate(judged)

    return summary.withColumns({f"by_{name}": F.lit(ranked_right(score)).cast("double") for name, score in (("chance", "chance"), ("rows", "n_rows"))})
