"""DuckDB SQL fragments shared by the reference queries in this package."""

from cartilha.functions.cells import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

VALID_CODE = "coalesce(regexp_full_match(co_municipio, '[0-9]{7}'), false)"
PARENT_NAME = "coalesce(string_split(path, '/')[-2], '')"
BASE_NAME = "string_split(path, '/')[-1]"
LATEST_YEAR = "(SELECT max(ano) FROM literacy_history)"

GAP_AND_FLAG = """
    taxa_alfabetizacao - meta_alfabetizacao AS diferenca_meta,
    coalesce(taxa_alfabetizacao >= meta_alfabetizacao, false) AS atingiu_meta"""

RATE_SUMMARY = """
    round_even(avg(taxa_alfabetizacao) * 100, 0) / 100 AS taxa_media,
    min(taxa_alfabetizacao) AS taxa_minima,
    max(taxa_alfabetizacao) AS taxa_maxima"""

YEARLY_RATES = """(
    SELECT co_municipio, ano, avg(taxa_alfabetizacao) AS rate
    FROM literacy_history
    WHERE co_municipio IS NOT NULL AND ano IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
    GROUP BY ALL)"""

DROPPED_FILES = f"""(
    SELECT *, {PARENT_NAME} AS fonte, {BASE_NAME} AS arquivo,
           'bronze/' || fonte || '/' || arquivo AS destination,
           octet_length(content) AS tamanho_bytes
    FROM landing_files
    WHERE ends_with(path, '.csv') OR ends_with(path, '.xlsx'))"""


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_MISSING_TOKENS_SQL}) THEN {expr} END"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    text = trim_whitespace(expr)
    value = f"try_cast({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def typed_lines_sql(table: str, measure: str) -> str:
    """Build SQL that parses a feed's keys, nulls missing text and casts `measure` as `value`."""
    return f"""(
    SELECT *, {VALID_CODE} AND ano IS NOT NULL AS valid
    FROM (SELECT src_file, src_pos, sent_at, t.co_municipio AS raw_code, t.ano AS raw_year,
                 {trim_whitespace(null_if_missing("t.co_municipio"))} AS co_municipio,
                 try_cast(trunc({number("t.ano")}) AS INTEGER) AS ano,
                 {null_if_missing("t.no_municipio")} AS no_municipio,
                 {null_if_missing("t.uf")} AS uf,
                 {null_if_missing("t.observacao")} AS observacao,
                 {number(measure)} AS value,
                 {null_if_missing(measure)} IS NULL AS missing
          FROM {table} t))"""


INDICATOR_LINES = typed_lines_sql("indicator_lines", "taxa_alfabetizacao")
TARGET_LINES = typed_lines_sql("target_lines", "meta_alfabetizacao")


def latest_lines_sql(
    lines: str, order_by: str = "src_file DESC, src_pos DESC", scope: str = "true"
) -> str:
    """Build SQL that deduplicates the typed `lines` to one row per scope and key."""
    return f"""(
    SELECT * FROM {lines}
    QUALIFY row_number() OVER (PARTITION BY {scope}, co_municipio, ano ORDER BY {order_by}) = 1)"""


def cleaned(lines: str, scope: str = "src_file") -> str:
    """Build SQL that cleans the typed `lines`, adding the imputed `filled` value and audit columns."""
    return f"""(
    SELECT * REPLACE (coalesce(no_municipio, 'NAO_INFORMADO') AS no_municipio,
                      coalesce(uf, 'NAO_INFORMADO') AS uf,
                      coalesce(observacao, 'NAO_INFORMADO') AS observacao),
           CASE WHEN missing THEN coalesce(so_far, file_median) ELSE value END AS filled
    FROM (SELECT *, median(so_far) OVER whole AS file_median, count(so_far) OVER whole AS file_count
          FROM (SELECT *, count(value) OVER state AS state_count,
                       CASE WHEN missing AND uf IS NOT NULL THEN median(value) OVER state
                            ELSE value END AS so_far
                FROM {latest_lines_sql(lines, scope=scope)}
                WINDOW state AS (PARTITION BY {scope}, uf))
          WINDOW whole AS (PARTITION BY {scope}))
    WHERE valid)"""


def join_feeds_sql(indicators: str, targets: str) -> str:
    """Build SQL that cleans and joins two typed feeds into Silver rows with their source files."""
    return f"""(
    SELECT co_municipio, i.no_municipio, i.uf, ano,
           i.filled AS taxa_alfabetizacao, t.filled AS meta_alfabetizacao, {GAP_AND_FLAG},
           i.src_file AS indicator_file, t.src_file AS target_file
    FROM {cleaned(indicators)} i LEFT JOIN {cleaned(targets)} t USING (co_municipio, ano))"""


JOINED_FEEDS = join_feeds_sql(INDICATOR_LINES, TARGET_LINES)


def state_trend(
    silver: str, on_target: str = "taxa_alfabetizacao >= meta_alfabetizacao"
) -> str:
    return f"""
    SELECT uf, ano, {RATE_SUMMARY},
           count(DISTINCT co_municipio) AS qtd_municipios,
           count(*) FILTER ({on_target}) AS municipios_na_meta
    FROM {silver}
    WHERE uf IS NOT NULL AND ano IS NOT NULL
    GROUP BY uf, ano"""


# Dataset name, year, state and rate for every row in the four Gold datasets.
GOLD_ROWS = f"""(
    SELECT 'indicador_municipio_ano' AS dataset, ano, uf, taxa_alfabetizacao AS rate
    FROM literacy_history
    UNION ALL
    SELECT 'evolucao_temporal_uf', ano, uf, taxa_media FROM ({state_trend("literacy_history")})
    UNION ALL
    SELECT unnest(['comparacao_meta_resultado', 'ranking_municipios']), ano, uf, taxa_alfabetizacao
    FROM literacy_history WHERE ano = {LATEST_YEAR})"""

GOLD_NAMES = """(
    SELECT unnest(['indicador_municipio_ano', 'evolucao_temporal_uf',
                   'comparacao_meta_resultado', 'ranking_municipios']) AS name)"""
