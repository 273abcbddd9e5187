"""DuckDB reference SQL for the serving queries."""

from cartilha.queries.common_sql import GOLD_ROWS, LATEST_YEAR

TABLE_ROW_COUNTS = f"""
SELECT table_name, ano, uf, count(*) AS row_count
FROM (SELECT 'alfabetizacao_integrado' AS table_name, ano, uf FROM literacy_history
      UNION ALL SELECT dataset, ano, uf FROM {GOLD_ROWS})
GROUP BY ALL
"""

STATE_SHORTFALL = f"""
SELECT uf, no_uf, regiao, count(shortfall) AS rows_compared,
       count(*) FILTER (shortfall > 0) AS rows_below,
       avg(shortfall) FILTER (shortfall > 0) AS mean_shortfall
FROM state_regions
LEFT JOIN (SELECT uf, meta_alfabetizacao - taxa_alfabetizacao AS shortfall
           FROM literacy_history WHERE ano = {LATEST_YEAR}) USING (uf)
GROUP BY ALL
"""
