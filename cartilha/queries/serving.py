"""Queries that access the lake through catalog tables and Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.model import STATE, YEAR
from cartilha.operators.columns import union_all
from cartilha.plans import gold, serving
from cartilha.queries.tables import load_history, load_regions
from cartilha.runtime import checkpoint, tuned
from cartilha.sources import catalog
from cartilha.sources.table import LISTING_SETTINGS

STATE_SHORTFALL = """
WITH compared AS (
    SELECT uf,
           count(*) AS rows_compared,
           count_if(taxa_alfabetizacao < meta_alfabetizacao) AS rows_below,
           avg(meta_alfabetizacao - taxa_alfabetizacao)
               FILTER (WHERE taxa_alfabetizacao < meta_alfabetizacao) AS mean_shortfall
    FROM alfabetizacao_integrado
    WHERE ano = (SELECT max(ano) FROM alfabetizacao_integrado)
      AND taxa_alfabetizacao IS NOT NULL
      AND meta_alfabetizacao IS NOT NULL
    GROUP BY uf
)
SELECT uf, no_uf, regiao,
       coalesce(rows_compared, 0) AS rows_compared,
       coalesce(rows_below, 0) AS rows_below,
       mean_shortfall
FROM state_regions LEFT JOIN compared USING (uf)
"""


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the Silver and Gold tables, then count rows by table, year and state."""
    lake = Lake.scratch(spark)
    silver_df = load_history(spark, data_dir)
    database = scratch_database_name(lake)
    lake.silver.write(silver_df)
    gold.publish(silver_df, lake)
    table_names = serving.register_tables(lake, database, silver_df.schema)

    def count_rows(table_name: str) -> DataFrame:
        table = spark.table(catalog.qualified_name(database, table_name))
        groups = table.groupBy(F.lit(table_name).alias("table_name"), YEAR, STATE)
        return groups.agg(F.count("*").alias("row_count"))

    with tuned(spark, LISTING_SETTINGS):
        return checkpoint(union_all(map(count_rows, table_names)))


def lake_sql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each state's target shortfall in the latest year with SQL and export the result."""
    lake = Lake.scratch(spark)
    silver_df = load_history(spark, data_dir)
    database = scratch_database_name(lake)
    regions_table = lake.table("silver/state_regions")
    lake.silver.write(silver_df)
    regions_table.write(load_regions(spark, data_dir))
    serving.register_tables(lake, database, silver_df.schema)
    return serving.export_sql(lake, STATE_SHORTFALL, database).rows


def scratch_database_name(lake: Lake) -> str:
    """Return a database name unique to the scratch lake, so real tables never point to it."""
    return lake.root.name.replace("-", "_")
