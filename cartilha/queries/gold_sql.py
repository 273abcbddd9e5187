"""DuckDB reference SQL for the Gold queries."""

from cartilha.queries.common_sql import (
    GAP_AND_FLAG,
    GOLD_NAMES,
    GOLD_ROWS,
    LATEST_YEAR,
    JOINED_FEEDS,
    state_trend,
)

DATASET_SUMMARY = f"""
SELECT name AS dataset, count(g.dataset) AS row_count, count(DISTINCT ano) AS year_count,
       sum(rate) AS rate_sum, row_count > 0 AS published
FROM {GOLD_NAMES} LEFT JOIN {GOLD_ROWS} g ON name = g.dataset
GROUP BY name
"""

MUNICIPALITY_YEAR = f"""
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, meta_alfabetizacao, {GAP_AND_FLAG}
FROM literacy_history
"""

STATE_TREND = state_trend("literacy_history")

STATE_TREND_OF_FEEDS = state_trend(JOINED_FEEDS)

TARGET_COMPARISON = f"""
SELECT * EXCLUDE (atingiu_meta),
       CASE WHEN atingiu_meta THEN 'META_ATINGIDA' ELSE 'ABAIXO_DA_META' END AS status
FROM ({MUNICIPALITY_YEAR})
WHERE ano = {LATEST_YEAR}
ORDER BY diferenca_meta NULLS LAST
"""

MUNICIPALITY_RANKING = f"""
SELECT *, {GAP_AND_FLAG},
       CASE WHEN taxa_alfabetizacao IS NOT NULL
            THEN rank() OVER (ORDER BY taxa_alfabetizacao DESC NULLS LAST)
       END::INTEGER AS ranking_nacional,
       CASE WHEN taxa_alfabetizacao IS NOT NULL AND uf IS NOT NULL
            THEN rank() OVER (PARTITION BY uf ORDER BY taxa_alfabetizacao DESC NULLS LAST)
       END::INTEGER AS ranking_estadual
FROM literacy_history
WHERE ano = {LATEST_YEAR}
ORDER BY ranking_nacional NULLS LAST
"""

REFRESHED_STATE_TREND = f"""
WITH fresh AS ({STATE_TREND_OF_FEEDS})
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM ({STATE_TREND}) ANTI JOIN fresh USING (uf, ano)
"""
