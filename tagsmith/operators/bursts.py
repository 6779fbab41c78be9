"""Bursts in the use of tags, by a model of two states.

Each month a tag is either asked about at its usual rate or at twice that rate.
Entering a burst has a price, so single noisy months don't count.  The cheapest
sequence of states is a fold over the months, one tag per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.tags import tag_set
from tagsmith.operators.history import tag_trends_by_month


def questions_per_month(current: DataFrame) -> DataFrame:
    """One row: ``months``, every month from the first to the last with a tagged
    question, and how many were created in it."""
    tagged = current.where(F.size(tag_set(F.col("tags"))) >= 1)
    n = (tagged.groupBy(F.trunc(F.to_date("creation_date"), "month").alias("month")).agg(F.count("*").alias("n"))
         .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"), F.min("month").alias("first"),
              F.max("month").alias("last")))
    every = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return n.select(F.transform(every, lambda m: F.struct(
        m.alias("month"), F.coalesce(F.try_element_at("n", m), F.lit(0)).alias("n"))).alias("months"))


def cheapest_states(months: Column, share: Column) -> Column:
    """A string with 1 for each month (n, r) in a burst, else 0.  Of equally cheap
    sequences, the one with the fewest bursts."""
    enter = F.log(F.size(months).cast("double"))

    def state(cost: Column, bursts: Column, path: Column) -> Column:
        return F.struct(cost.alias("cost"), bursts.alias("bursts"), path.alias("path"))

    def month_cost(month: Column, rate: Column) -> Column:
        return -(month["r"] * F.log(rate) + (month["n"] - month["r"]) * F.log(1 - rate))

    def step(states: Column, month: Column) -> Column:
        normal, burst = states["normal"], states["burst"]
        back = F.least(normal, burst)
        on = F.least(state(normal["cost"] + enter, normal["bursts"], normal["path"]), burst)
        return F.struct(
            state(back["cost"] + month_cost(month, share), back["bursts"], F.concat(back["path"], F.lit("0"))).alias("normal"),
            state(on["cost"] + month_cost(month, 2 * share), on["bursts"] + 1, F.concat(on["path"], F.lit("1"))).alias("burst"))

    start = F.struct(state(F.lit(0.0), F.lit(0), F.lit("")).alias("normal"),
                     state(F.lit(float("inf")), F.lit(0), F.lit("")).alias("burst"))
    return F.aggregate(months, start, step, lambda s: F.least(s["normal"], s["burst"])["path"])


def tag_bursts(current: DataFrame) -> DataFrame:
    """Every unbroken run of burst months: tag, first_month, last_month and the tag's
    questions in it.  Tags on half of all questions or more have none."""
    per_tag = (tag_trends_by_month(current).groupBy("tag")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", "questions"))).alias("r"),
                    F.sum("questions").alias("total")))
    months = F.transform("months", lambda m: F.struct(
        m["month"].alias("month"), m["n"].alias("n"), F.coalesce(F.try_element_at("r", m["month"]), F.lit(0)).alias("r")))
    everything = F.aggregate("months", F.lit(0).cast("long"), lambda total, m: total + m["n"])
    rated = (per_tag.withColumn("months", questions_per_month(current).scalar()).withColumn("months", months)
             .withColumn("share", F.col("total") / everything).where("share < 0.5"))
    runs = (rated.withColumn("states", F.concat(cheapest_states(F.col("months"), F.col("share")), F.lit("0")))
            .where(F.col("states").contains("1"))
            .select("tag", "months", "states", F.explode(F.filter(
                F.sequence(F.lit(1), F.size("months")), lambda k: (F.substring("states", k, F.lit(1)) == "1") & (
                    (k == 1) | (F.substring("states", k - 1, F.lit(1)) == "0")))).alias("first")))
    run = runs.select("tag", F.slice("months", F.col("first"), F.expr("locate('0', states, first) - first")).alias("run"))
    return run.select("tag", F.element_at("run", 1)["month"].alias("first_month"),
                      F.element_at("run", -1)["month"].alias("last_month"),
                      F.aggregate("run", F.lit(0).cast("long"), lambda total, m: total + m["r"]).alias("questions"))
