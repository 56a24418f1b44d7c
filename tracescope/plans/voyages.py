"""What ship logbooks are read for: voyages and the winds met on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.ingest.logbook import OBSERVATIONS_SQL, observations, parse_logbook_lines
from tracescope.operators.rows import distinct_rows
from tracescope.sources.files import read_table

EARTH_KM = 6371.0
PAUSE_DAYS = 30
CELL_DEGREES = 5


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with latitude and longitude (haversine formula); NULL if either is."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["longitude"] - a["longitude"]) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.when(h < 1, F.sqrt(h)).when(h >= 1, 1.0))


def ship_voyages(obs: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Voyages of every ship from its dated positions; a new one begins after more than ``pause_days`` without any.

    A ship's positions are first joined up within each day.  What runs over a whole
    ship is one row a day, so a name that many ships share doesn't fill a task.
    """
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    dated = (
        distinct_rows(obs)
        .filter("ship_name IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND year BETWEEN 1 AND 9999")
        .withColumn("date", text.try_cast("date"))
        .filter("date IS NOT NULL")
        .select("ship_name", "date", F.struct(F.col("rec_id").isNull().alias("no_id"), "rec_id", "latitude", "longitude").alias("place"))
    )
    in_day = Window.partitionBy("ship_name", "date").orderBy("place")
    days = (
        dated.withColumn("km", distance_km(F.lag("place").over(in_day), F.col("place")))
        .groupBy("ship_name", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    w = Window.partitionBy("ship_name").orderBy("date")
    apart = F.date_diff("date", F.lag("date").over(w))
    begins = apart.isNull() | (apart > pause_days)
    marked = days.withColumn("begins", begins).withColumn("way", F.when(~begins, distance_km(F.lag("last").over(w), F.col("first"))).otherwise(0.0))
    numbered = marked.withColumn("voyage", F.sum(F.col("begins").cast("int")).over(w))
    return (
        numbered.groupBy("ship_name", "voyage")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("n").alias("n_obs"), F.sum(F.col("km") + F.col("way")).alias("distance_km"))
        .select("ship_name", "start_date", "end_date", (F.date_diff("end_date", "start_date") + 1).alias("n_days"), "n_obs", "distance_km")
    )


def _cell(degrees: str, last: int, instead: int) -> Column:
    """Lower edge of a map cell; the edge at ``last`` degrees belongs to the cell at ``instead``."""
    edge = (F.floor(F.floor(degrees) / CELL_DEGREES) * CELL_DEGREES).cast("int")
    return F.when(F.col(degrees) == last, instead).otherwise(edge)


def wind_climatology(obs: DataFrame) -> DataFrame:
    """Mean wind force and most frequent wind direction per map cell and calendar month.

    Counted per direction first, so a cell with very many observations is summed before it is shuffled.
    """
    cell = ["lat_cell", "lon_cell", "month"]
    directions = (
        distinct_rows(obs)
        .filter("month BETWEEN 1 AND 12 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .select(_cell("latitude", 90, 85).alias("lat_cell"), _cell("longitude", 180, -180).alias("lon_cell"), "month", "wind_force", "wind_direction")
        .groupBy(*cell, "wind_direction")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("wind_force").alias("force"), F.count("wind_force").alias("n_force"))
    )
    most = F.min(F.when(F.col("wind_direction").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "wind_direction")))
    return directions.groupBy(*cell).agg(
        F.sum("n").alias("n_obs"), F.try_divide(F.sum("force"), F.sum("n_force")).alias("mean_wind_force"), most["wind_direction"].alias("prevailing_direction")
    )


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return observations(parse_logbook_lines(read_table(spark, root, "logbook_lines")))


def ship_voyages_query(spark: SparkSession, root: str) -> DataFrame:
    return ship_voyages(_observations(spark, root))


def wind_climatology_query(spark: SparkSession, root: str) -> DataFrame:
    return wind_climatology(_observations(spark, root))


# DuckDB statements of the same results; distances come from the angle between two points on the sphere.
SHIP_VOYAGES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({OBSERVATIONS_SQL})),
d AS (
  SELECT ship_name, TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', year, month, day) AS DATE) AS date, rec_id,
    radians(latitude) AS lat, radians(longitude) AS lon, latitude, longitude
  FROM o WHERE ship_name IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND year BETWEEN 1 AND 9999
    AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31),
s AS (
  SELECT *, lag(date) OVER w AS before, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM d WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY ship_name ORDER BY date, rec_id NULLS LAST, latitude, longitude)),
v AS (
  SELECT *, row_number() OVER w AS place, count(*) FILTER (WHERE before IS NULL OR date - before > 30) OVER w AS voyage,
    CASE WHEN date - before <= 30 THEN 2 * 6371 * atan2(
      sqrt(power(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * power(sin((lon - lon0) / 2), 2)),
      sqrt(greatest(0, 1 - power(sin((lat - lat0) / 2), 2) - cos(lat) * cos(lat0) * power(sin((lon - lon0) / 2), 2)))) ELSE 0 END AS km
  FROM s WINDOW w AS (PARTITION BY ship_name ORDER BY date, rec_id NULLS LAST, latitude, longitude ROWS UNBOUNDED PRECEDING))
SELECT ship_name, min(date) AS start_date, max(date) AS end_date, CAST(max(date) - min(date) + 1 AS INT) AS n_days,
  count(*) AS n_obs, sum(km) AS distance_km
FROM v GROUP BY ship_name, voyage
"""

WIND_CLIMATOLOGY_SQL = f"""
WITH o AS (
  SELECT *, CAST(CASE WHEN latitude = 90 THEN 85 ELSE floor(latitude / 5) * 5 END AS INT) AS lat_cell,
    CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 5) * 5 END AS INT) AS lon_cell
  FROM (SELECT DISTINCT * FROM ({OBSERVATIONS_SQL}))
  WHERE month BETWEEN 1 AND 12 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT lat_cell, lon_cell, month, wind_direction, count(*) AS n FROM o WHERE wind_direction IS NOT NULL GROUP BY ALL),
p AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell, month ORDER BY n DESC, wind_direction) = 1)
SELECT o.lat_cell, o.lon_cell, o.month, count(*) AS n_obs, avg(wind_force) AS mean_wind_force, any_value(p.wind_direction) AS prevailing_direction
FROM o LEFT JOIN p USING (lat_cell, lon_cell, month) GROUP BY ALL
"""
