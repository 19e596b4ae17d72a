WITH addresses AS (
  SELECT DISTINCT visit_id, split_part(landing_url, '#', 1) AS address,
         if('?' IN address, string_split(address[strpos(address, '?') + 1:], '&'), []) AS pieces
  FROM visits
),
tagged AS (
  SELECT visit_id, list_transform(
    ['utm_source=', 'utm_medium=', 'utm_campaign='],
    lambda name: nullif(list_filter(pieces, lambda piece: starts_with(lower(piece), name))[1][len(name) + 1:], '')
  ) AS tags
  FROM addresses
)
SELECT visit_id, tags[1] AS utm_source, tags[2] AS utm_medium, tags[3] AS utm_campaign,
       TRY_CAST(regexp_extract(tags[3], '_([0-9]{1,9})$', 1) AS INT) AS campaign_wave
FROM tagged
