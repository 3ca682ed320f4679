-- Landed (JSON object) and quarantined raw rows per entity, and distinct batches.
WITH r AS (SELECT *, coalesce(json_valid(raw_data) AND ltrim(raw_data) LIKE '{%', false) AS ok FROM raw_payloads)
SELECT entity, count(*) FILTER (WHERE ok) AS landed, count(*) FILTER (WHERE NOT ok) AS quarantined,
       count(DISTINCT _etl_batch_id) AS batches
FROM r
GROUP BY entity
