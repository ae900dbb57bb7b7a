"""Chances that customers buy again soon, learned from their past buying.

For a score date, the model learns from earlier dates: how customers had bought up to
each, and whether they bought in the days that followed. All those days end by the
score date, so a score never rests on sales after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.warehouse import materialize

#: Spans in days over which a customer's buying days are counted.
SPANS = (30, 90, 180, 365)
FEATURES = [*[f"days_{span}" for span in SPANS], "days_ever", "since_last", "since_first"]


def buying_history(sales: DataFrame, dates: Sequence[dt.date], ahead: int) -> DataFrame:
    """For each date and customer with a sale by then: on how many days they had
    bought, how long ago, and whether they bought in the ``ahead`` days after it.

    Sales are reduced to a customer's buying days first, which the calendar bounds. These
    are dealt out by customer before each is repeated for the dates it counts for.
    """
    days = sales.select("customer_id", "order_date").distinct().repartition("customer_id")
    each = days.select("*", F.explode(F.lit(list(dates))).alias("score_date")).withColumn("age", F.datediff("score_date", "order_date"))
    past = F.col("age") >= 0
    counts = [F.log1p(F.count_if(past & (F.col("age") < span))).alias(f"days_{span}") for span in SPANS]
    return each.where(F.col("age") >= -ahead).groupBy("score_date", "customer_id").agg(
        *counts,
        F.log1p(F.count_if(past)).alias("days_ever"),
        F.log1p(F.min(F.when(past, F.col("age")))).alias("since_last"),
        F.log1p(F.max("age")).alias("since_first"),
        F.max(~past).alias("bought"),
    ).where("days_ever > 0")


def repeat_buyer_scores(sales: DataFrame, score_dates: Sequence[str], as_of: str, folder: str, ahead: int = 30, lessons: int = 6) -> DataFrame:
    """For each score date and customer with a sale by then, the chance of a sale in
    the next ``ahead`` days, and whether there was one (null if they reach past ``as_of``).

    Each date's model learns from ``lessons`` earlier dates and is stored in
    ``folder``. Before there are any sales to learn from, every score is 0.5.
    """
    parts = []
    for name in score_dates:
        day = dt.date.fromisoformat(name)
        earlier = [day - dt.timedelta(days=ahead * k) for k in range(1, lessons + 1)]
        known = sales.where(F.col("order_date") <= F.lit(day))
        lesson = materialize(buying_history(known, earlier, ahead).withColumn("label", F.col("bought").cast("double")))
        asked = buying_history(known, [day], ahead).drop("bought")
        if lesson.isEmpty():
            scored = asked.withColumn("score", F.lit(0.5))
        else:
            learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4)
            model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(lesson)
            model.write().save(f"{folder}/models/{name}")
            # a fitted model also holds its training table, which cannot always be sent to executors
            stored = PipelineModel.load(f"{folder}/models/{name}")
            scored = stored.transform(asked).withColumn("score", vector_to_array("probability")[1])
        parts.append(scored.select("score_date", "customer_id", "score"))
    days = F.datediff("order_date", "score_date")
    later = sales.select("customer_id", "order_date", F.explode(F.lit([dt.date.fromisoformat(d) for d in score_dates])).alias("score_date"))
    buyers = later.where(days.between(1, ahead)).select("score_date", "customer_id", F.lit(True).alias("bought")).distinct()
    known_result = F.date_add("score_date", ahead) <= F.lit(as_of).cast("date")
    joined = reduce(DataFrame.unionByName, parts).join(buyers, ["score_date", "customer_id"], "left")
    return joined.select("score_date", "customer_id", F.when(known_result, F.coalesce("bought", F.lit(False))).alias("bought"), "score")


def score_error(scores: DataFrame) -> DataFrame:
    """Per score date whose buyers are known: the mean squared error of the scores,
    and that of giving every customer the overall share of buyers."""
    bought = F.col("bought").cast("double")
    return scores.where("bought is not null").groupBy("score_date").agg(
        F.count(F.lit(1)).alias("customers"), F.avg((F.col("score") - bought) ** 2).alias("error"), F.var_pop(bought).alias("error_of_share")
    )
