"""DuckDB reference SQL for the model queries that have a closed-form solution."""

from cartilha.queries.common_sql import (
    LATEST_YEAR,
    TARGET_LINES,
    YEARLY_RATES,
    latest_lines_sql,
)

PROJECTED_TARGETS = f"""
WITH fits AS (
    SELECT co_municipio, regr_slope(rate, ano) AS slope, avg(rate) AS level, avg(ano) AS middle
    FROM {YEARLY_RATES} GROUP BY co_municipio HAVING count(*) > 1)
SELECT co_municipio, ano, slope,
       least(greatest(level + slope * (ano - middle), 0), 100) AS projected_rate,
       value AS meta_alfabetizacao, projected_rate >= value - 0.000001 AS on_track
FROM {latest_lines_sql(TARGET_LINES)} JOIN fits USING (co_municipio)
WHERE valid AND value IS NOT NULL AND ano > {LATEST_YEAR}
"""
