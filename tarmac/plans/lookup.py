"""Reports over the keyed lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.nearest import nearest_points
from tarmac.sources.tables import read_table

GROUP = "country"
EARTH_RADIUS_KM = 6371.0


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airport_lookup")


def count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports per exact country text, every group kept."""
    return reports.count_by(_lookup(spark, tables_dir).select(GROUP), GROUP)


def rank_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All countries ranked by airport count, ties by country (code point), NULL last."""
    return reports.rank_counts(count_by_country(spark, tables_dir), GROUP)


def report_top_countries(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` countries with the most airports, largest first."""
    return reports.top_counts(count_by_country(spark, tables_dir), GROUP, top_n)


def country_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled per-country counts for the metrics gauge (NULL and '' read 'Unknown')."""
    return reports.gauge_counts(_lookup(spark, tables_dir).select(GROUP), GROUP)


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country values that differ only in case or surrounding white space."""
    t = _lookup(spark, tables_dir).where(F.col(GROUP).isNotNull())
    norm = F.lower(F.regexp_replace(F.col(GROUP), r"^\s+|\s+$", ""))
    per_text = t.groupBy(norm.alias("normalized"), F.col(GROUP)).agg(F.count(F.lit(1)).alias("n"))
    return (per_text.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("airports"))
            .where(F.col("variants") >= 2))


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IATA codes carried by two or more airports (NULL, '' and the text \\N ignored)."""
    t = _lookup(spark, tables_dir).select("iata")
    t = t.where(F.col("iata").isNotNull() & ~F.col("iata").isin("", "\\N"))
    return (t.groupBy("iata").agg(F.count(F.lit(1)).alias("airports"))
            .where(F.col("airports") >= 2))


def lookup_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of the lookup table: rows holding NULL, '', the text \\N or the
    text 'Unknown', the placeholders that stand in for missing values."""
    t = _lookup(spark, tables_dir)
    text_cols = [f.name for f in t.schema.fields if f.dataType.simpleString() == "string"]
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in text_cols])
    per = (t.select(F.explode(items).alias("x"))
           .groupBy(F.col("x.column_name").alias("column_name"))
           .agg(F.count_if(F.col("x.v").isNull()).alias("nulls"),
                F.count_if(F.col("x.v") == "").alias("empty"),
                F.count_if(F.col("x.v") == "\\N").alias("backslash_n"),
                F.count_if(F.col("x.v") == "Unknown").alias("unknown")))
    return per


# SQL statements of each report (DuckDB dialect, tables as views under their names).
COUNT_BY_COUNTRY_SQL = """
SELECT country, count(*) AS count FROM airport_lookup GROUP BY country
"""

RANK_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, count(*) AS count
FROM airport_lookup GROUP BY country
"""

TOP_COUNTRIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
         country, count(*) AS count
  FROM airport_lookup GROUP BY country) ranked
WHERE rank <= 20
"""

COUNTRY_GAUGE_SQL = """
SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS count
FROM airport_lookup GROUP BY 1
"""

DUPLICATE_CODES_SQL = """
SELECT iata, count(*) AS airports FROM airport_lookup
WHERE iata IS NOT NULL AND iata NOT IN ('', '\\N')
GROUP BY iata HAVING count(*) >= 2
"""

LOOKUP_VALUE_CENSUS_SQL = """
WITH t AS (SELECT name, city, country, iata, icao, timezone, dst, database_timezone_type, source
           FROM airport_lookup),
     u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN
             (name, city, country, iata, icao, timezone, dst, database_timezone_type, source)))
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '') AS empty,
       count(*) FILTER (WHERE v = '\\N') AS backslash_n,
       count(*) FILTER (WHERE v = 'Unknown') AS unknown
FROM u GROUP BY column_name
"""

SPELLING_VARIANTS_SQL = """
SELECT lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS normalized,
       count(DISTINCT country) AS variants, count(*) AS airports
FROM airport_lookup WHERE country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""


def nearest_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every airport with a place on Earth the nearest other one, to spot double entries and to
    offer alternates. Distances below one millimetre are 0."""
    found = nearest_points(_lookup(spark, tables_dir), "airport_id", "latitude", "longitude", EARTH_RADIUS_KM)
    distance = F.when(F.col("distance") < 1e-6, 0.0).otherwise(F.col("distance"))
    return found.select("airport_id", F.col("nearest").alias("nearest_id"), distance.alias("distance_km"))
