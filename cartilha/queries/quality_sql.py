"""DuckDB reference SQL for the data quality queries."""

from cartilha.queries.common_sql import (
    GOLD_NAMES,
    GOLD_ROWS,
    JOINED_FEEDS,
    PARENT_NAME,
    VALID_CODE,
)

_ROW_RULES = {
    "invalid_codes": f"NOT {VALID_CODE}",
    "null_code": "co_municipio IS NULL",
    "null_year": "ano IS NULL",
    "null_rate": "taxa_alfabetizacao IS NULL",
    "rate_range": "taxa_alfabetizacao NOT BETWEEN 0 AND 100",
    "target_range": "meta_alfabetizacao NOT BETWEEN 0 AND 100",
}

_BRONZE_FILES = """(
    SELECT path, octet_length(content) AS size FROM lake_objects
    WHERE starts_with(path, 'bronze/') AND NOT ends_with(path, '.json'))"""

_CHECK_STATUS = """
    CASE WHEN observed IS NULL THEN 'SKIP'
         WHEN CASE WHEN starts_with(check_name, 'has_') THEN observed > 0
                   WHEN check_name = 'trend_years' THEN observed > 1
                   ELSE observed = 0 END THEN 'PASS'
         ELSE 'FAIL' END AS status"""


def silver_report_sql(relation: str) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER ({rule}) AS {name}" for name, rule in _ROW_RULES.items()
    )
    return f"""
    SELECT check_name, {_CHECK_STATUS}, observed
    FROM (SELECT check_name, CASE WHEN size > 0 OR check_name = 'has_rows' THEN n END AS observed
          FROM (SELECT count(*) AS size, count(*) AS has_rows, {count_exprs},
                       count(*) - count(DISTINCT (co_municipio, ano)) AS duplicate_keys
                FROM {relation})
          UNPIVOT (n FOR check_name IN (has_rows, duplicate_keys, {", ".join(_ROW_RULES)})))"""


def gold_report_sql(relation: str) -> str:
    return f"""
    WITH gold AS {relation}
    SELECT check_name, {_CHECK_STATUS}, observed
    FROM (SELECT 'has_rows:' || name AS check_name, count(dataset) AS observed
          FROM {GOLD_NAMES} LEFT JOIN gold ON name = dataset GROUP BY name
          UNION ALL
          SELECT 'unranked', CASE WHEN count(*) > 0 THEN count(*) - count(rate) END
          FROM gold WHERE dataset = 'ranking_municipios'
          UNION ALL
          SELECT 'trend_years', CASE WHEN count(*) > 0 THEN count(DISTINCT ano) END
          FROM gold WHERE dataset = 'evolucao_temporal_uf')"""


GATE_REPORT = f"""
WITH checks AS (
    SELECT 'bronze' AS layer, check_name, {_CHECK_STATUS}, observed
    FROM (SELECT 'has_files' AS check_name, count(*) AS observed FROM {_BRONZE_FILES}
          UNION ALL (SELECT 'has_bytes:' || path, size FROM {_BRONZE_FILES} ORDER BY path LIMIT 3))
    UNION ALL SELECT 'silver', * FROM ({silver_report_sql("literacy_history")})
    UNION ALL SELECT 'gold', * FROM ({gold_report_sql(GOLD_ROWS)}))
SELECT * FROM checks
UNION ALL
SELECT 'all', check_name, {_CHECK_STATUS}, observed
FROM (SELECT 'gate' AS check_name, count(*) AS observed FROM checks WHERE status = 'FAIL')
"""

NEW_SILVER_REPORT = silver_report_sql(JOINED_FEEDS)

BRONZE_FOLDERS = f"""
SELECT {PARENT_NAME} AS fonte, count(*) AS file_count, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (size = 0) AS empty_files, min(path) FILTER (size = 0) AS first_empty,
       CASE WHEN empty_files = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM {_BRONZE_FILES}
GROUP BY fonte
"""

SILVER_VIOLATIONS = "\nUNION ALL\n".join(
    f"""
    SELECT '{name}' AS check_name, co_municipio, uf, ano, taxa_alfabetizacao, meta_alfabetizacao
    FROM (SELECT *, count(*) OVER (PARTITION BY co_municipio, ano) AS copies FROM literacy_history)
    WHERE {rule}"""
    for name, rule in {"duplicate_keys": "copies > 1", **_ROW_RULES}.items()
)

SILVER_PARTITIONS = f"""
SELECT ano, uf, count(*) AS row_count,
       count(*) - count(DISTINCT [co_municipio]) AS duplicate_keys,
       count(*) FILTER ({_ROW_RULES["invalid_codes"]}) AS invalid_codes,
       count(*) FILTER ({_ROW_RULES["null_rate"]}) AS null_rates,
       count(*) FILTER ({_ROW_RULES["rate_range"]}) AS rates_out_of_range,
       count(*) FILTER ({_ROW_RULES["target_range"]}) AS targets_out_of_range,
       CASE WHEN ano IS NOT NULL AND 0 = duplicate_keys + invalid_codes + null_rates
                                         + rates_out_of_range + targets_out_of_range
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM literacy_history
GROUP BY ano, uf
"""
