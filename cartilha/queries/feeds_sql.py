"""DuckDB reference SQL for the feed queries."""

from cartilha.queries.common_sql import (
    INDICATOR_LINES,
    TARGET_LINES,
    VALID_CODE,
    cleaned,
    latest_lines_sql,
    number,
    null_if_missing,
    trim_whitespace,
    typed_lines_sql,
)

_BOTH_FEEDS = f"""(
    SELECT 'indicador_alfabetizacao' AS feed, true AS is_rate, * FROM {INDICATOR_LINES}
    UNION ALL
    SELECT 'metas_compromisso', false, * FROM {TARGET_LINES})"""

CLEANED_INDICATORS = f"""
SELECT src_file, src_pos, r.co_municipio, r.no_municipio, r.uf, r.ano,
       r.filled AS taxa_alfabetizacao, p.filled AS alunos_avaliados, r.observacao
FROM {cleaned(INDICATOR_LINES)} r
JOIN {cleaned(typed_lines_sql("indicator_lines", "alunos_avaliados"))} p USING (src_file, src_pos)
"""

CLEANED_TARGETS = f"""
SELECT src_file, src_pos, co_municipio, no_municipio, uf, ano,
       filled AS meta_alfabetizacao, observacao
FROM {cleaned(TARGET_LINES)}
"""

CLEANED_WHOLE_FEED = f"""
SELECT co_municipio, ano, no_municipio, uf, filled AS taxa_alfabetizacao, src_file, src_pos
FROM {cleaned(INDICATOR_LINES, scope="true")}
"""

ROW_COUNT_AUDIT = f"""
SELECT feed, src_file, count(*) AS rows_read,
       count(*) FILTER (NOT kept) AS duplicates_removed,
       count(*) FILTER (kept AND NOT valid) AS invalid_removed,
       count(*) FILTER (kept AND valid) AS rows_kept,
       count(*) FILTER (kept AND valid AND missing) AS missing_measures,
       count(*) FILTER (kept AND valid AND NOT missing AND value IS NULL) AS bad_measures
FROM (SELECT *, 1 = row_number() OVER (
                    PARTITION BY feed, src_file, co_municipio, ano ORDER BY src_pos DESC) AS kept
      FROM {_BOTH_FEEDS})
GROUP BY feed, src_file
"""

SUPERSEDED_LINES = f"""
SELECT DISTINCT src_file, src_pos, co_municipio, ano, kept_pos, value AS old_rate, kept_rate,
       value IS DISTINCT FROM kept_rate AS rate_changed
FROM (SELECT *, first_value(src_pos) OVER newest AS kept_pos,
             first_value(value) OVER newest AS kept_rate
      FROM {INDICATOR_LINES}
      WINDOW newest AS (PARTITION BY src_file, co_municipio, ano ORDER BY src_pos DESC))
WHERE src_pos < kept_pos
"""

FILL_TRACE = f"""
SELECT src_file, co_municipio, ano, filled AS filled_rate,
       CASE WHEN so_far IS NOT NULL THEN 'STATE'
            WHEN filled IS NOT NULL THEN 'FILE' ELSE 'NONE' END AS fill_source,
       CASE WHEN so_far IS NOT NULL THEN state_count ELSE file_count END AS donor_count
FROM {cleaned(INDICATOR_LINES)}
WHERE missing
"""

FILL_IMPACT = f"""
SELECT uf, ano, count(value) AS observed_rows,
       count(filled) FILTER (missing) AS filled_rows,
       count(*) FILTER (filled IS NULL) AS null_rows,
       avg(value) AS observed_mean, avg(filled) AS cleaned_mean
FROM {cleaned(INDICATOR_LINES)}
GROUP BY uf, ano
"""

INVALID_KEYS = f"""
SELECT DISTINCT feed, src_file, src_pos, raw_code, raw_year,
       CASE WHEN co_municipio IS NULL THEN 'MISSING_CODE'
            WHEN NOT {VALID_CODE} THEN 'BAD_CODE'
            WHEN {null_if_missing("raw_year")} IS NULL THEN 'MISSING_YEAR'
            ELSE 'BAD_YEAR' END AS reason
FROM {_BOTH_FEEDS}
WHERE NOT valid
"""

DECIMAL_COMMA_RATES = f"""
SELECT src_file, src_pos, raw_rate,
       {number("replace(raw_rate, ',', '.')")} AS taxa_alfabetizacao,
       CASE WHEN {null_if_missing("raw_rate")} IS NULL THEN 'MISSING'
            WHEN {number("raw_rate")} IS NOT NULL THEN 'NUMBER'
            WHEN taxa_alfabetizacao IS NOT NULL THEN 'COMMA'
            ELSE 'BAD' END AS cell_kind
FROM (SELECT DISTINCT src_file, src_pos, taxa_alfabetizacao AS raw_rate FROM indicator_lines)
"""

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT 'indicador_alfabetizacao' AS feed, column_name, cell FROM indicator_lines
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, alunos_avaliados, observacao))
    UNION ALL
    SELECT 'metas_compromisso', column_name, cell FROM target_lines
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        co_municipio, no_municipio, uf, ano, meta_alfabetizacao, observacao)))
SELECT feed, column_name, count(*) - count(given) AS missing_cells, count(value) AS number_cells,
       count(given) - count(value) AS text_cells, count(DISTINCT given) AS distinct_values,
       min(value) AS min_number, max(value) AS max_number,
       max(length(given))::INTEGER AS max_length
FROM (SELECT *, {null_if_missing("cell")} AS given, {number("cell")} AS value FROM cells)
GROUP BY feed, column_name
"""

KEYS_IN_SEVERAL_FILES = f"""
SELECT co_municipio, ano,
       count(*) FILTER (is_rate) AS indicator_files,
       count(*) FILTER (NOT is_rate) AS target_files,
       indicator_files * greatest(target_files, 1) AS silver_rows,
       max(value) FILTER (is_rate) - min(value) FILTER (is_rate) AS rate_spread,
       max(value) FILTER (NOT is_rate) - min(value) FILTER (NOT is_rate) AS target_spread
FROM {latest_lines_sql(_BOTH_FEEDS, scope="feed, src_file")}
WHERE valid
GROUP BY co_municipio, ano
HAVING indicator_files > 1 OR target_files > 1
"""

UNMATCHED_KEYS = f"""
WITH lines AS (SELECT * FROM {_BOTH_FEEDS} WHERE valid),
lonely AS (
    SELECT co_municipio, ano, min(is_rate) AS is_rate, max(src_file) AS last_file
    FROM lines GROUP BY co_municipio, ano HAVING count(DISTINCT feed) = 1)
SELECT co_municipio, ano, CASE WHEN is_rate THEN 'TARGET' ELSE 'INDICATOR' END AS missing_side,
       EXISTS (FROM lines o WHERE o.co_municipio = k.co_municipio AND o.is_rate <> k.is_rate)
           AS code_known,
       last_file
FROM lonely k
"""

CANONICAL_NAMES = f"""
WITH lines AS (
    SELECT DISTINCT feed, src_file, src_pos, co_municipio, no_municipio AS name, uf AS state
    FROM {_BOTH_FEEDS} WHERE {VALID_CODE}),
votes AS (
    SELECT *, count(name) OVER (PARTITION BY co_municipio, name) AS name_votes,
           count(state) OVER (PARTITION BY co_municipio, state) AS state_votes
    FROM lines)
SELECT co_municipio,
       coalesce(first(name ORDER BY name_votes DESC, name), 'NAO_INFORMADO') AS no_municipio,
       coalesce(first(state ORDER BY state_votes DESC, state), 'NAO_INFORMADO') AS uf,
       count(DISTINCT name) AS name_variants, count(DISTINCT state) AS uf_variants,
       count(*) AS line_count
FROM votes
GROUP BY co_municipio
"""

CHANGES_TO_SILVER = f"""
WITH stored AS (
    SELECT co_municipio, ano, taxa_alfabetizacao AS old_rate FROM literacy_history
    WHERE co_municipio IS NOT NULL AND ano IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_municipio, ano ORDER BY processado_em DESC, old_rate DESC NULLS LAST)),
delivered AS (
    SELECT co_municipio, ano, value AS new_rate FROM {latest_lines_sql(INDICATOR_LINES)} WHERE valid)
SELECT co_municipio, ano,
       CASE WHEN stored.ano IS NULL THEN 'ADDED'
            WHEN delivered.ano IS NULL THEN 'ABSENT' ELSE 'REVISED' END AS change_kind,
       old_rate, new_rate
FROM stored FULL JOIN delivered USING (co_municipio, ano)
WHERE change_kind <> 'REVISED' OR old_rate IS DISTINCT FROM new_rate
"""


def _normalize_text_sql(column: str) -> str:
    accents = "'àáâãäèéêëìíîïòóôõöùúûüç', 'aaaaaeeeeiiiiooooouuuuc'"
    unaccented = f"translate(lower({trim_whitespace(column)}), {accents})"
    return f"regexp_replace({unaccented}, '[^a-z0-9_]', '_', 'g')"


RECOVERED_CODES = f"""
WITH placed AS (
    SELECT DISTINCT feed, src_file, src_pos, raw_code, co_municipio, {VALID_CODE} AS is_valid,
           {_normalize_text_sql("no_municipio")} AS name, {_normalize_text_sql("uf")} AS state
    FROM {_BOTH_FEEDS}
), candidates AS (
    SELECT name, state, count(DISTINCT co_municipio) AS found, min(co_municipio) AS code
    FROM placed WHERE is_valid GROUP BY name, state
)
SELECT feed, src_file, src_pos, raw_code, coalesce(found, 0) AS candidate_count,
       CASE WHEN found = 1 THEN 'RECOVERED' WHEN found > 1 THEN 'AMBIGUOUS' ELSE 'UNKNOWN' END
           AS status,
       CASE WHEN found = 1 THEN code END AS co_municipio
FROM placed LEFT JOIN candidates USING (name, state)
WHERE NOT is_valid
"""
