"""One name per city, however customers and sellers spell it."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import title_case
from orderlake.operators.joins import bounded_broadcast
from orderlake.plans.sales import table
from orderlake.plans.sqltext import title
from orderlake.session import run_dir

#: Spellings are broadcast up to this number of rows and joined by shuffling beyond it.
MAX_BROADCAST_SPELLINGS = 500_000


def _accent_table() -> tuple[str, str]:
    """Accented letters and their plain forms, position by position; accents of their own come last and have none."""
    plain = {
        sign: "".join(c for c in unicodedata.normalize("NFD", sign) if not unicodedata.combining(c))
        for sign in map(chr, range(0xC0, 0x2000))
    }
    changed = {sign: base for sign, base in plain.items() if base != sign and len(base) < 2}
    ordered = sorted(changed, key=lambda sign: changed[sign] == "")
    return "".join(ordered), "".join(changed[sign] for sign in ordered)


ACCENTED, PLAIN = _accent_table()


def city_base(city: str) -> Column:
    """A city in lower case, without outer white space and a trailing state code such as ``/sp``."""
    trimmed = F.regexp_replace(F.lower(city), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s*/\p{L}{2}$", "")


def city_names(places: DataFrame) -> DataFrame:
    """``state, spelling, city, rows`` for each distinct spelling in ``places`` (state, spelling).

    Spellings of a state whose bases differ in accents only name one city.  It is
    called by the base that most rows carry, in title case; ties go to the
    first base by code point.  Null spellings are left out.
    """
    spellings = places.where("spelling is not null").groupBy("state", "spelling").agg(F.count("*").alias("rows"))
    spellings = spellings.withColumn("base", city_base("spelling"))
    spellings = spellings.withColumn("plain", F.translate("base", ACCENTED, PLAIN))
    bases = spellings.groupBy("state", "plain", "base").agg(F.sum("rows").alias("carried"))
    chosen = bases.groupBy("state", "plain").agg(F.min_by("base", F.struct(-F.col("carried"), "base")).alias("chosen"))
    return spellings.join(chosen, ["state", "plain"]).select("state", "spelling", title_case("chosen").alias("city"), "rows")


def with_city_names(rows: DataFrame, names: DataFrame, state_col: str, city_col: str) -> DataFrame:
    """``rows`` with the city replaced by its chosen name; every row and column stays."""
    names = names.select(F.col("state").alias("_state"), F.col("spelling").alias("_spelling"), F.col("city").alias("_city"))
    same = (F.col(state_col) == F.col("_state")) & (F.col(city_col) == F.col("_spelling"))
    named = rows.join(names, same, "left").withColumn(city_col, F.coalesce("_city", city_col))
    return named.select(*rows.columns)


def city_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Choose one name per city, write customers and sellers with it, and return every spelling's city."""
    tables = {"customer": table(spark, folder, "customers"), "seller": table(spark, folder, "sellers")}
    places = [
        df.select(F.col(f"{who}_state").alias("state"), F.col(f"{who}_city").alias("spelling")) for who, df in tables.items()
    ]
    out = run_dir(spark, "city-names")
    city_names(places[0].unionByName(places[1])).write.parquet(f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    small = bounded_broadcast(names, MAX_BROADCAST_SPELLINGS)
    for who, df in tables.items():
        with_city_names(df, small, f"{who}_state", f"{who}_city").write.parquet(f"{out}/{who}s")
    return names


CITY_NAME_RECONCILIATION_SQL = rf"""
WITH s AS (SELECT state, spelling, COUNT(*) AS rows FROM (
             SELECT customer_state AS state, customer_city AS spelling FROM customers
             UNION ALL SELECT seller_state, seller_city FROM sellers)
           WHERE spelling IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, regexp_replace(regexp_replace(lower(spelling), '^\s+|\s+$', '', 'g'), '\s*/\p{{L}}{{2}}$', '') AS base FROM s),
k AS (SELECT *, strip_accents(base) AS plain FROM b),
c AS (SELECT state, plain, arg_min(base, (-carried, base)) AS chosen
      FROM (SELECT state, plain, base, SUM(rows) AS carried FROM k GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT k.state, k.spelling, {title('c.chosen')} AS city, k.rows FROM k JOIN c USING (state, plain)"""
