"""How long lung patients survive, from clinic files that also hold patients still alive at last contact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.plans.conversion import lines

#: Places of the fields in a line, from 0, and the status of a patient who died.
STATUS, DAYS, ECOG, DIED = 0, 2, 5, 2


def whole_field(fields: Column, place: int) -> Column:
    """A field written in digits only, as an integer; else null."""
    text = F.trim(F.get(fields, place))
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def patients(files: DataFrame) -> DataFrame:
    """Status, days and fitness score of every line that has all three; headers drop out."""
    fields = F.split(F.regexp_replace("line", "\r$", ""), ",", -1)
    rows = files.select(*[whole_field(fields, p).alias(n) for p, n in ((STATUS, "status"), (DAYS, "days"), (ECOG, "ecog"))])
    return rows.where(F.col("status").isin(1, DIED) & F.col("days").isNotNull() & F.col("ecog").isNotNull())


def survival_curve(rows: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate for each fitness score (``ecog``): the share that outlives each day of a death.

    Patients still alive at last contact count among those at risk until then.
    Days are counted first, so the windows hold distinct days, not patients.
    """
    days = rows.groupBy("ecog", "days").agg(F.count("*").alias("n"), F.count_if(F.col("status") == DIED).alias("died"))
    group = Window.partitionBy("ecog")
    at_risk = days.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("days"))))
    lasting = F.product(1 - F.col("died") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.withColumn("survival", lasting).where("died > 0").select("ecog", "days", "at_risk", "died", "survival")


def lung_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    return survival_curve(patients(lines(spark, tables).where(F.col("file_name").startswith("clinic/lung-"))))
