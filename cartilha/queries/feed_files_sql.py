"""DuckDB reference SQL for the feed file queries that need no CSV parsing."""

from cartilha.queries.common_sql import BASE_NAME, PARENT_NAME

ROUTED_FILES = f"""
SELECT path,
       CASE WHEN contains(path, 'indicador_alfabetizacao') THEN 'indicador_alfabetizacao'
            WHEN contains(path, 'metas_compromisso') THEN 'metas_compromisso'
            ELSE 'UNROUTED' END AS feed,
       {PARENT_NAME} AS fonte, {BASE_NAME} AS arquivo,
       octet_length(content) AS tamanho_bytes, modified_at
FROM lake_objects
WHERE starts_with(path, 'bronze/') AND ends_with(path, '.csv')
"""
