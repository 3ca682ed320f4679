-- Share of each day's active drivers seen on each app version.
WITH a AS (SELECT DISTINCT CAST(event_timestamp AS DATE) AS event_date, application_version_name, driver_id
           FROM driver_app_events),
v AS (SELECT event_date, application_version_name, count(driver_id) AS drivers FROM a GROUP BY ALL),
t AS (SELECT event_date, count(DISTINCT driver_id) AS n FROM a GROUP BY ALL)
SELECT v.event_date, v.application_version_name, v.drivers, v.drivers / t.n AS share
FROM v JOIN t USING (event_date)
