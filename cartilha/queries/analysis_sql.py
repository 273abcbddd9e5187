"""DuckDB reference SQL for the analysis queries."""

from cartilha.queries.common_sql import LATEST_YEAR, YEARLY_RATES

_AREA_RATES = """(
    SELECT * FROM (
        SELECT unnest(['STATE', 'NATION']) AS area_level, unnest([uf, 'ALL']) AS area,
               ano, taxa_alfabetizacao AS rate
        FROM literacy_history)
    WHERE area IS NOT NULL AND ano IS NOT NULL AND rate IS NOT NULL)"""

RATE_QUARTILES = f"""
SELECT area_level, area, ano, count(*) AS rate_count,
       quantile_cont(rate, 0.25) AS lower_quartile, quantile_cont(rate, 0.5) AS median_rate,
       quantile_cont(rate, 0.75) AS upper_quartile
FROM {_AREA_RATES}
GROUP BY ALL
"""

DISTANCE_TO_STATE_MEDIAN = """
SELECT co_municipio, uf, ano, taxa_alfabetizacao, state_median,
       taxa_alfabetizacao - state_median AS median_gap
FROM literacy_history
LEFT JOIN (SELECT uf, median(taxa_alfabetizacao) AS state_median FROM literacy_history GROUP BY uf)
    USING (uf)
"""

GINI = f"""
SELECT area_level, area, ano, count(*) AS rate_count, avg(rate) AS mean_rate,
       (2 * sum(place * rate) / nullif(sum(rate), 0) - count(*) - 1) / count(*) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY area_level, area, ano ORDER BY rate) AS place
      FROM {_AREA_RATES} WHERE rate BETWEEN 0 AND 100)
GROUP BY ALL
"""

VARIANCE_DECOMPOSITION = """
SELECT ano, count(*) AS rate_count, avg((rate - nation) ** 2) AS total_variance,
       avg((region - nation) ** 2) AS between_regions, avg((state - region) ** 2) AS between_states,
       avg((rate - state) ** 2) AS within_states
FROM (SELECT ano, taxa_alfabetizacao AS rate,
             avg(taxa_alfabetizacao) OVER (PARTITION BY ano) AS nation,
             avg(taxa_alfabetizacao) OVER (PARTITION BY ano, regiao) AS region,
             avg(taxa_alfabetizacao) OVER (PARTITION BY ano, uf) AS state
      FROM literacy_history JOIN state_regions USING (uf)
      WHERE ano IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100)
GROUP BY ano
"""

STATUS_SHARES = """
SELECT ano, uf, status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, uf) AS row_share, avg(gap) AS mean_gap
FROM (SELECT ano, coalesce(uf, 'NAO_INFORMADO') AS uf,
             taxa_alfabetizacao - meta_alfabetizacao AS gap,
             CASE WHEN gap >= 0 THEN 'META_ATINGIDA'
                  WHEN gap < 0 THEN 'ABAIXO_DA_META' ELSE 'SEM_META' END AS status
      FROM literacy_history WHERE ano IS NOT NULL)
GROUP BY ano, uf, status
"""

WORST_GAPS = """
SELECT uf, ano,
       row_number() OVER (PARTITION BY uf, ano ORDER BY gap, co_municipio)::INTEGER AS priority,
       co_municipio, gap AS diferenca_meta
FROM (SELECT uf, ano, co_municipio, min(taxa_alfabetizacao - meta_alfabetizacao) AS gap
      FROM literacy_history
      WHERE uf IS NOT NULL AND ano IS NOT NULL AND co_municipio IS NOT NULL
      GROUP BY ALL)
WHERE gap < 0
QUALIFY priority <= 10
"""

STREAKS_BELOW_TARGET = f"""
WITH below AS (
    SELECT co_municipio, ano, avg(taxa_alfabetizacao - meta_alfabetizacao) AS gap
    FROM literacy_history WHERE co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL HAVING gap < 0)
SELECT co_municipio, min(ano) AS first_year, max(ano) AS last_year, count(*) AS streak_years,
       avg(gap) AS mean_gap, min(gap) AS worst_gap, max(ano) = {LATEST_YEAR} AS ongoing
FROM (SELECT *, ano - row_number() OVER (PARTITION BY co_municipio ORDER BY ano) AS run FROM below)
GROUP BY co_municipio, run
"""

WEIGHTED_TREND = """
SELECT uf, ano, avg(taxa_alfabetizacao) AS plain_mean,
       sum(taxa_alfabetizacao * pupils) / sum(pupils) AS weighted_mean,
       count(pupils) AS weighted_rows, coalesce(sum(pupils), 0)::BIGINT AS pupil_count
FROM (SELECT *, CASE WHEN taxa_alfabetizacao IS NOT NULL AND alunos_avaliados > 0
                     THEN alunos_avaliados END AS pupils
      FROM literacy_history WHERE uf IS NOT NULL AND ano IS NOT NULL)
GROUP BY uf, ano
"""

DASHBOARD = """
WITH figures AS (
    SELECT area_level, area, ano, count(*) AS row_count,
           count(DISTINCT co_municipio) AS qtd_municipios, avg(taxa_alfabetizacao) AS mean_rate,
           count(*) FILTER (taxa_alfabetizacao >= meta_alfabetizacao) AS rows_on_target
    FROM (SELECT *, unnest(['STATE', 'REGION', 'NATION']) AS area_level,
                 unnest([coalesce(uf, 'NAO_INFORMADO'), coalesce(regiao, 'NAO_INFORMADO'), 'ALL'])
                     AS area
          FROM literacy_history LEFT JOIN state_regions USING (uf) WHERE ano IS NOT NULL)
    GROUP BY ALL)
SELECT this.*, this.mean_rate - earlier.mean_rate AS rate_change
FROM figures this LEFT JOIN figures earlier
    ON this.area_level = earlier.area_level AND this.area = earlier.area
   AND this.ano::BIGINT - 1 = earlier.ano
"""

RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY ano ORDER BY rate DESC)::INTEGER AS place
    FROM {YEARLY_RATES})
SELECT this.co_municipio, this.ano, this.rate AS taxa_alfabetizacao, this.place AS ranking_nacional,
       this.rate - earlier.rate AS rate_change, earlier.place - this.place AS places_gained
FROM ranked this LEFT JOIN ranked earlier
    ON this.co_municipio = earlier.co_municipio AND this.ano::BIGINT - 1 = earlier.ano
"""

BAND_TRANSITIONS = f"""
WITH bands AS (
    SELECT *, least(floor(rate / 10) * 10, 90)::INTEGER AS band
    FROM {YEARLY_RATES} WHERE rate BETWEEN 0 AND 100)
SELECT this.ano, earlier.band AS from_band, this.band AS to_band, count(*) AS qtd_municipios,
       count(*) / sum(count(*)) OVER (PARTITION BY this.ano, earlier.band) AS move_share
FROM bands this JOIN bands earlier
    ON this.co_municipio = earlier.co_municipio AND this.ano::BIGINT - 1 = earlier.ano
GROUP BY this.ano, earlier.band, this.band
"""

REPORTING_GAPS = f"""
SELECT co_municipio, (ano + 1)::INTEGER AS gap_start, (following - 1)::INTEGER AS gap_end,
       following - ano - 1 AS gap_years, following > {LATEST_YEAR} AS ongoing
FROM (SELECT co_municipio, ano::BIGINT AS ano,
             coalesce(lead(ano) OVER (PARTITION BY co_municipio ORDER BY ano),
                      {LATEST_YEAR}::BIGINT + 1) AS following
      FROM {YEARLY_RATES})
WHERE following > ano + 1
"""

CORRELATIONS = f"""
WITH pairs AS (
    SELECT regiao, ano, rate, feature, value
    FROM (SELECT * FROM {YEARLY_RATES}
          JOIN municipality_profiles USING (co_municipio) JOIN state_regions USING (uf))
    UNPIVOT (value FOR feature IN (idh, infraestrutura_escolar, investimento_aluno))),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY regiao, ano, feature ORDER BY rate)
               + (count(*) OVER (PARTITION BY regiao, ano, feature, rate) - 1) / 2 AS rate_rank,
           rank() OVER (PARTITION BY regiao, ano, feature ORDER BY value)
               + (count(*) OVER (PARTITION BY regiao, ano, feature, value) - 1) / 2 AS value_rank
    FROM pairs)
SELECT regiao, ano, feature, count(*) AS pair_count,
       CASE WHEN min(rate) < max(rate) AND min(value) < max(value)
            THEN corr(rate, value) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(rate_rank, value_rank) END AS spearman
FROM ranked
GROUP BY regiao, ano, feature
"""
