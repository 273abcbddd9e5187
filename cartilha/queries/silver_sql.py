"""DuckDB reference SQL for the Silver queries."""

from cartilha.queries.common_sql import (
    GAP_AND_FLAG,
    INDICATOR_LINES,
    JOINED_FEEDS,
    TARGET_LINES,
    cleaned,
    latest_lines_sql,
)

INTEGRATED_FEEDS = f"SELECT * FROM {JOINED_FEEDS}"

SUFFIXED_FEEDS = f"""
SELECT co_municipio, ano,
       i.no_municipio AS no_municipio_indicador, i.uf AS uf_indicador,
       i.filled AS taxa_alfabetizacao, i.observacao AS observacao_indicador,
       t.no_municipio AS no_municipio_meta, t.uf AS uf_meta,
       t.filled AS meta_alfabetizacao, t.observacao AS observacao_meta
FROM {cleaned(INDICATOR_LINES)} i LEFT JOIN {cleaned(TARGET_LINES)} t USING (co_municipio, ano)
"""

RELOADED_PARTITIONS = f"""
WITH versions AS (
    SELECT ano, uf, is_new, count(*) AS row_count,
           sum(taxa_alfabetizacao) AS rate_sum, sum(meta_alfabetizacao) AS target_sum
    FROM (SELECT *, false AS is_new FROM literacy_history
          UNION ALL BY NAME SELECT *, true AS is_new FROM {JOINED_FEEDS})
    GROUP BY ALL)
SELECT ano, uf,
       CASE WHEN count(*) OVER same = 2 THEN 'REPLACED'
            WHEN is_new THEN 'ADDED' ELSE 'KEPT' END AS outcome,
       row_count, rate_sum, target_sum
FROM versions
WINDOW same AS (PARTITION BY ano, uf)
QUALIFY is_new = max(is_new) OVER same
"""

MERGED_SILVER = f"""
WITH usable AS (SELECT * FROM {INDICATOR_LINES} WHERE valid AND value IS NOT NULL),
changes AS {latest_lines_sql("usable")},
merged AS (
    SELECT co_municipio, h.no_municipio, h.uf, ano,
           coalesce(value, h.taxa_alfabetizacao) AS taxa_alfabetizacao, meta_alfabetizacao,
           CASE WHEN value IS NULL THEN 'KEPT' ELSE 'UPDATED' END AS outcome
    FROM literacy_history h LEFT JOIN changes USING (co_municipio, ano)
    UNION ALL
    SELECT co_municipio, coalesce(no_municipio, 'NAO_INFORMADO'), coalesce(uf, 'NAO_INFORMADO'),
           ano, value, NULL, 'INSERTED'
    FROM changes ANTI JOIN literacy_history USING (co_municipio, ano))
SELECT * EXCLUDE (outcome), {GAP_AND_FLAG}, outcome FROM merged
"""
