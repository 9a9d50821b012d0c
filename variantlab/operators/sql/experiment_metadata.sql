-- Display name, partner and slug of every registered upload: explicit values
-- first, else derived from the file name (title case per run of letters).
WITH f AS (
  SELECT experiment_id, source_path, experiment_name, partner,
         CASE WHEN string_split(source_path, '/')[-1] LIKE '%.%'
              THEN regexp_replace(string_split(source_path, '/')[-1], '\.[^.]*$', '')
              ELSE string_split(source_path, '/')[-1] END AS stem
  FROM experiments
  WHERE source_path IS NOT NULL
), t AS (
  SELECT *, string_split(stem, '_') AS tokens,
         list_filter(string_split(stem, '_'), lambda x: starts_with(lower(x), 'parceiro')) AS partner_tokens
  FROM f
), d AS (
  SELECT *, replace(stem, '_', ' ') AS raw_name,
         CASE WHEN len(partner_tokens) > 0 THEN array_to_string(partner_tokens, ' ') ELSE tokens[-1] END AS raw_partner
  FROM t
), c AS (
  SELECT *,
         array_to_string(list_transform(regexp_extract_all(raw_name, '(\p{L}+|[^\p{L}]+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS title_name,
         array_to_string(list_transform(regexp_extract_all(raw_partner, '(\p{L}+|[^\p{L}]+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS title_partner
  FROM d
)
SELECT experiment_id, source_path,
       coalesce(experiment_name, title_name) AS experiment_name,
       coalesce(partner, title_partner) AS partner,
       replace(lower(coalesce(experiment_name, title_name)), ' ', '_') AS slug
FROM c
