"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from cartilha.queries.common_sql import (
    DROPPED_FILES,
    GAP_AND_FLAG,
    INDICATOR_LINES,
    RATE_SUMMARY,
    TARGET_LINES,
    latest_lines_sql,
)

_LATEST_FIRST_ORDER = "sent_at DESC, src_file DESC, src_pos DESC"

LATEST_FILE_VERSIONS = f"""
SELECT destination, fonte, arquivo, path AS source_path, modified_at, tamanho_bytes,
       sha256(content) AS sha256
FROM {DROPPED_FILES}
QUALIFY row_number() OVER (PARTITION BY destination ORDER BY modified_at DESC, path DESC) = 1
"""

LATEST_INDICATORS = f"""
SELECT co_municipio, ano, coalesce(no_municipio, 'NAO_INFORMADO') AS no_municipio,
       coalesce(uf, 'NAO_INFORMADO') AS uf, value AS taxa_alfabetizacao, src_file, src_pos, sent_at
FROM {latest_lines_sql(INDICATOR_LINES, _LATEST_FIRST_ORDER)}
WHERE valid
"""

LATEST_STATE_TREND = f"""
SELECT uf, ano, {RATE_SUMMARY}, count(*) AS qtd_municipios
FROM ({LATEST_INDICATORS})
GROUP BY uf, ano
"""

BELOW_TARGET_ALERTS = f"""
SELECT DISTINCT i.src_file, i.src_pos, i.sent_at, co_municipio, ano,
       i.value AS taxa_alfabetizacao, t.value AS meta_alfabetizacao,
       i.value - t.value AS diferenca_meta
FROM {INDICATOR_LINES} i JOIN {latest_lines_sql(TARGET_LINES)} t USING (co_municipio, ano)
WHERE i.valid AND i.value < t.value
"""

LATEST_INTEGRATED = f"""
SELECT co_municipio, i.no_municipio, i.uf, ano, taxa_alfabetizacao,
       t.value AS meta_alfabetizacao, {GAP_AND_FLAG}
FROM ({LATEST_INDICATORS}) i
LEFT JOIN {latest_lines_sql(TARGET_LINES, _LATEST_FIRST_ORDER)} t USING (co_municipio, ano)
"""

DAILY_QUALITY = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS line_count,
       count(*) FILTER (NOT valid) AS invalid_keys,
       count(*) FILTER (missing) AS missing_rates,
       count(*) FILTER (NOT missing AND value IS NULL) AS bad_rates,
       count(*) FILTER (value NOT BETWEEN 0 AND 100) AS rates_out_of_range
FROM (SELECT DISTINCT * FROM {INDICATOR_LINES})
GROUP BY sent_day
"""
