"""DuckDB reference SQL for the Bronze queries."""

from cartilha.queries.common_sql import DROPPED_FILES

INGESTED_FILES = f"""
SELECT fonte, arquivo, destination, tamanho_bytes, sha256(content) AS sha256
FROM {DROPPED_FILES}
QUALIFY count(*) OVER (PARTITION BY destination) = 1
"""

INGESTION_OUTCOMES = f"""
SELECT f.path, destination,
       CASE WHEN count(*) OVER (PARTITION BY destination) > 1 THEN 'COLLISION'
            WHEN o.path IS NULL THEN 'NEW'
            WHEN o.content = f.content THEN 'UNCHANGED'
            ELSE 'REPLACED' END AS outcome,
       tamanho_bytes, octet_length(o.content) AS previous_bytes
FROM {DROPPED_FILES} f LEFT JOIN lake_objects o ON o.path = f.destination
"""

RECONCILED_RECORDS = r"""
WITH bronze AS (SELECT * FROM lake_objects WHERE starts_with(path, 'bronze/')),
documents AS (
    SELECT regexp_replace(path, '/_meta_([^/]*)\.json$', '/\1') AS path,
           try_cast(try(decode(content)) AS JSON) AS document
    FROM bronze WHERE regexp_matches(path, '/_meta_[^/]*\.json$')),
records AS (
    SELECT path,
           CASE WHEN json_type(document, '$.tamanho_bytes') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.tamanho_bytes' AS BIGINT) END AS size,
           CASE WHEN regexp_matches(document ->> '$.ingestao_timestamp', 'T.*(Z|[+-][0-9:]+)$')
                THEN try_cast(document ->> '$.ingestao_timestamp' AS TIMESTAMPTZ) END AS instant,
           size IS NOT NULL AND instant IS NOT NULL AS sound
    FROM documents)
SELECT path, octet_length(content) AS actual_bytes,
       CASE WHEN sound THEN size END AS recorded_bytes,
       CASE WHEN sound THEN instant END AS ingestao_timestamp,
       CASE WHEN content IS NULL THEN 'NO_OBJECT'
            WHEN sound IS NULL THEN 'NO_RECORD'
            WHEN NOT sound THEN 'BAD_RECORD'
            WHEN size <> actual_bytes THEN 'SIZE_DIFFERS'
            ELSE 'OK' END AS status
FROM bronze FULL JOIN records USING (path)
WHERE sound IS NOT NULL OR NOT ends_with(path, '.json')
"""

STORAGE_TIERS = """
SELECT string_split(path, '/')[1] AS layer,
       CASE WHEN layer = 'bronze' AND days >= 90 THEN 'ARCHIVE'
            WHEN layer = 'silver' AND days >= 180 THEN 'INFREQUENT'
            ELSE 'STANDARD' END AS tier,
       count(*) AS file_count, sum(octet_length(content))::BIGINT AS total_bytes
FROM (SELECT *, (epoch_us(max(modified_at) OVER ()) - epoch_us(modified_at)) // 86400000000 AS days
      FROM lake_objects)
GROUP BY ALL
"""
