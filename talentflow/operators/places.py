"""Cities, regions and countries from the location texts of postings and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.text import pystrip
from talentflow.operators.exports import latest_export


def split_stripped(text: Column, pattern: str) -> Column:
    """The non-empty pieces between matches of ``pattern``, without white space around them."""
    return F.filter(F.transform(F.split(text, pattern), pystrip), lambda piece: piece != "")


def is_remote_part(part: Column) -> Column:
    return F.lower(part).startswith("remote")


def full_forms(locations: DataFrame) -> DataFrame:
    """(key, region, country) of the cities that ``locations`` (location) give with a country.

    ``key`` is the city in lower case.  A city whose full forms differ by more
    than case is ambiguous and left out; of spellings the smallest counts.
    """
    parts = locations.distinct().select(F.explode(split_stripped(F.col("location"), "[;/]")).alias("part"))
    pieces = parts.filter(~is_remote_part(F.col("part"))).select(split_stripped(F.col("part"), ",").alias("p")).filter(F.size("p") > 1)
    forms = pieces.select(F.lower(F.get("p", F.lit(0))).alias("key"), _region(F.col("p")).alias("region"), F.element_at("p", -1).alias("country"))
    meaning = F.struct(F.lower("region").alias("region"), F.lower("country").alias("country"))
    found = forms.groupBy("key").agg(
        F.min(meaning).alias("_least"), F.max(meaning).alias("_most"), F.min(F.struct("region", "country")).alias("form")
    )
    return found.filter(F.col("_least").eqNullSafe(F.col("_most"))).select("key", "form.region", "form.country")


def _region(pieces: Column) -> Column:
    """What stands between the first and the last piece, or null."""
    return F.when(F.size(pieces) > 2, F.array_join(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0))), ", "))


def place_postings(exports: DataFrame, directory: DataFrame) -> DataFrame:
    """(link_url, position, city, region, country, remote): the places of each current posting.

    A location lists places between ';' and '/'.  "City, Region, Country" is
    taken as it stands; a city alone is completed from the full forms that any
    posting or company uses for it, if they agree.  Remote places have only
    the country in their brackets, if any.  Postings without a location, or
    with an empty one, have no row; a place of commas only has no city.
    """
    posts = latest_export(exports).groupBy("link_url").agg(F.max("location").alias("location"))
    parts = posts.select("link_url", F.posexplode(split_stripped(F.col("location"), "[;/]")).alias("at", "part"))
    parts = parts.withColumn("remote", is_remote_part(F.col("part"))).withColumn("p", split_stripped(F.col("part"), ","))
    known = exports.select("location")
    for column in ("hq_location", "all_locations"):
        known = known.unionByName(directory.select(F.col(column).alias("location")))
    alone = F.when(~F.col("remote") & (F.size("p") == 1), F.lower(F.get("p", F.lit(0))))
    forms = full_forms(known).select("key", F.col("region").alias("_region"), F.col("country").alias("_country"))
    placed = parts.withColumn("key", alone).join(forms, "key", "left")
    in_brackets = F.nullif(pystrip(F.regexp_extract("part", r"\(([^)]*)\)", 1)), F.lit(""))
    several = F.size("p") > 1
    return placed.select(
        "link_url",
        (F.col("at") + 1).alias("position"),
        F.when(~F.col("remote"), F.get("p", F.lit(0))).alias("city"),
        F.when(~F.col("remote"), F.when(several, _region(F.col("p"))).otherwise(F.col("_region"))).alias("region"),
        F.when(F.col("remote"), in_brackets).when(several, F.element_at("p", -1)).otherwise(F.col("_country")).alias("country"),
        "remote",
    )
