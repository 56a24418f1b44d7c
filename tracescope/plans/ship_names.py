"""Misspelt ship names: names one letter away from a commoner one."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.functions.text import remove_spaces
from tracescope.ingest.logbook import OBSERVATIONS_SQL, observations, parse_logbook_lines
from tracescope.operators.rows import distinct_rows
from tracescope.operators.staging import staged
from tracescope.sources.files import read_table


def ship_name_suggestions(obs: DataFrame) -> DataFrame:
    """For every ship name, the commonest name that is the same but for at most one letter; its own if none is commoner.

    Names are compared without spaces and in lower case.  Two names differ by one
    replaced letter when they are equal with the letter at one place left out, and by
    one added letter when one equals the other with a letter left out.  So names meet
    on such texts, where only the commonest name is kept: names are never paired with
    each other, however many are alike.  A name of n letters makes n texts.
    """
    form = F.translate(remove_spaces("ship_name"), string.ascii_uppercase, string.ascii_lowercase)
    counts = distinct_rows(obs).filter("ship_name IS NOT NULL").groupBy("ship_name").agg(F.count(F.lit(1)).alias("n_obs"))
    names = staged(counts.withColumn("form", form), "ship-names")
    # The smallest of these is the commonest name, the first by code points among equally common ones.
    name = F.struct((-F.col("n_obs")).alias("rarity"), F.col("ship_name").alias("name"))
    forms = names.groupBy("form").agg(F.min(name).alias("best"))
    shorter = forms.filter("form <> ''").select("form", "best", F.explode(F.expr("sequence(1, length(form))")).alias("place")).withColumn(
        "rest", F.expr("concat(substring(form, 1, place - 1), substring(form, place + 1))")
    )
    replaced = shorter.groupBy("rest", "place").agg(F.min("best").alias("other"))
    close = (
        forms.select("form", "best")
        .union(shorter.join(replaced, ["rest", "place"]).select("form", "other"))
        .union(shorter.select("rest", "best"))
        .union(shorter.select("form", "rest").join(forms.select(F.col("form").alias("rest"), "best"), "rest").select("form", "best"))
    )
    best = close.groupBy("form").agg(F.min("best").alias("best"))
    return names.join(best, "form").select(
        "ship_name", "n_obs", F.col("best.name").alias("suggested_name"), (-F.col("best.rarity")).alias("n_obs_suggested")
    )


def ship_name_suggestions_query(spark: SparkSession, root: str) -> DataFrame:
    return ship_name_suggestions(observations(parse_logbook_lines(read_table(spark, root, "logbook_lines"))))


# DuckDB statement of the same result, comparing all names with each other.
SHIP_NAME_SUGGESTIONS_SQL = f"""
WITH n AS (
  SELECT ship_name, count(*) AS n_obs,
    translate(replace(ship_name, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
  FROM (SELECT DISTINCT * FROM ({OBSERVATIONS_SQL})) WHERE ship_name IS NOT NULL GROUP BY ship_name),
p AS (
  SELECT a.ship_name, a.n_obs, b.ship_name AS suggested_name, b.n_obs AS n_obs_suggested FROM n a JOIN n b ON a.form = b.form
    OR length(a.form) = length(b.form) AND len(list_filter(range(1, length(a.form) + 1), lambda i: a.form[i] <> b.form[i])) = 1
    OR length(a.form) = length(b.form) + 1 AND list_contains([a.form[:i - 1] || a.form[i + 1:] FOR i IN range(2, length(a.form) + 1)] || [a.form[2:]], b.form)
    OR length(b.form) = length(a.form) + 1 AND list_contains([b.form[:i - 1] || b.form[i + 1:] FOR i IN range(2, length(b.form) + 1)] || [b.form[2:]], a.form))
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY ship_name ORDER BY n_obs_suggested DESC, suggested_name) = 1
"""
