"""Form submissions for every person and quest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.web import build_request
from quarry.sources.tables import scan_table

FORM_URL = "https://forms.example.org/reply"
FORM_BODY = "name={name}&quest={quest}&color=blue"
QUESTS = ("to seek the grail", "to learn Python", "to scrape the web")


def form_requests(people: DataFrame, quests: Sequence[str] = QUESTS) -> DataFrame:
    """A GET URL and a POST body for each distinct name of ``people`` (column ``name``) and each quest.

    Blanks around names are dropped; NULL and empty names send nothing.
    """
    names = people.select(F.trim("name").alias("name")).where(F.col("name") != "").distinct()
    asked = names.select("name", F.explode(F.array(*map(F.lit, quests))).alias("quest"))
    values = {"name": F.col("name"), "quest": F.col("quest")}
    return asked.select("name", "quest", build_request(f"{FORM_URL}?{FORM_BODY}", values).alias("get_url"),
                        build_request(FORM_BODY, values, space="+").alias("post_body"))


def form_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Form submissions of the employees."""
    return form_requests(scan_table(spark, tables, "employee").select(F.col("check_name").alias("name")))
