"""Reference SQL (DuckDB dialect) stating what the layer tables contain.

Each constant is a standalone query over the raw inputs registered as views
named ``landing_files``, ``archive_lines`` and ``station_registry``.  The test
suite runs them in DuckDB and compares their rows with the Spark plans, so a
second, independent formulation guards the semantics of every layer.
"""

from __future__ import annotations


def _number(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _time(x: str, regex: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{regex}') THEN try_strptime({x}, '{fmt}') END"


_DMY = _time("last_update", "[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%d-%m-%Y %H:%M:%S")
_YMD_LIVE = _time("last_update", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S")


def round2(x: str) -> str:
    """Half-up rounding to two places on the decimal value, NaN kept."""
    return (
        f"CASE WHEN isnan({x}) OR abs({x}) >= 1e17 THEN round({x}, 2) "
        f"ELSE CAST(round(CAST({x} AS DECIMAL(38,12)), 2) AS DOUBLE) END"
    )


# Earliest version of each landed path whose content is one JSON object.
FIRST_DOCUMENTS_SQL = """
SELECT path, modification_time, content FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time) AS v
  FROM landing_files
) WHERE v = 1
  AND regexp_matches(content, '^[ \\t\\r\\n]*\\{')
  AND json_valid(content) AND json_type(content) = 'OBJECT'
"""

# Every records element of those documents, as text fields.
LIVE_FLAT_SQL = f"""
WITH docs AS ({FIRST_DOCUMENTS_SQL}),
recs AS (
  SELECT path, modification_time,
         unnest(CAST(json_extract(content, '$.records') AS JSON[])) AS r
  FROM docs WHERE json_type(content, '$.records') = 'ARRAY'
)
SELECT path, modification_time,
  json_extract_string(r, '$.country') AS country,
  json_extract_string(r, '$.state') AS state,
  json_extract_string(r, '$.city') AS city,
  json_extract_string(r, '$.station') AS station,
  json_extract_string(r, '$.latitude') AS latitude,
  json_extract_string(r, '$.longitude') AS longitude,
  json_extract_string(r, '$.last_update') AS last_update,
  json_extract_string(r, '$.pollutant_id') AS pollutant_id,
  json_extract_string(r, '$.min_value') AS min_value,
  json_extract_string(r, '$.max_value') AS max_value,
  json_extract_string(r, '$.avg_value') AS avg_value
FROM recs
"""

# Typed readings before the drop rules.
LIVE_READINGS_SQL = f"""
SELECT country, state, city, station,
  {_number('latitude')} AS latitude,
  {_number('longitude')} AS longitude,
  coalesce({_DMY}, {_YMD_LIVE}) AS observation_time,
  pollutant_id,
  {_number('min_value')} AS pollutant_min,
  {_number('max_value')} AS pollutant_max,
  {_number('avg_value')} AS pollutant_avg,
  path AS source_file,
  modification_time AS landed_at
FROM ({LIVE_FLAT_SQL})
"""

# Silver live: readings with a station and a pollutant.
SILVER_LIVE_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM ({LIVE_READINGS_SQL})
WHERE station IS NOT NULL AND pollutant_id IS NOT NULL
"""

SILVER_LIVE_QUALITY_REPORT_SQL = f"""
WITH r AS ({LIVE_READINGS_SQL})
SELECT 'valid_station' AS rule, count(*) FILTER (WHERE station IS NOT NULL) AS passed,
       count(*) FILTER (WHERE station IS NULL) AS failed, 'drop' AS action FROM r
UNION ALL
SELECT 'valid_pollutant', count(*) FILTER (WHERE pollutant_id IS NOT NULL),
       count(*) FILTER (WHERE pollutant_id IS NULL), 'drop' FROM r
UNION ALL
SELECT 'valid_coordinates', count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL), 'warn' FROM r
"""

# Archive file dimension: header names and registry rows for each file key.
_ARCHIVE_FILES_SQL = """
SELECT h.file_path, h.names, r.state, r.city, r.station_location AS station
FROM (
  SELECT file_path,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS names,
         regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv', '', 'g') AS file_key
  FROM archive_lines WHERE line_no = 0
) h JOIN station_registry r ON h.file_key = r.file_name
"""

_FROM_DATE = "cells[list_position(names, 'From Date')]"
_ARCHIVE_TIME = _time(_FROM_DATE, "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S")

_ARCHIVE_JOINED_SQL = f"""
SELECT f.state, f.city, f.station, f.names, string_split(a.line, ',') AS cells
FROM archive_lines a JOIN ({_ARCHIVE_FILES_SQL}) f USING (file_path)
WHERE a.line_no >= 1
"""

SILVER_ARCHIVE_SQL = f"""
SELECT * FROM (
  SELECT state, city, station, m.pid AS pollutant_id,
         {_number('cells[list_position(names, m.pid)]')} AS pollutant_avg,
         {_ARCHIVE_TIME} AS observation_time
  FROM ({_ARCHIVE_JOINED_SQL}) j,
       (VALUES ('PM2.5 (ug/m3)'), ('PM10 (ug/m3)'), ('NO2 (ug/m3)'), ('CO (mg/m3)'), ('Ozone (ug/m3)')) m(pid)
) WHERE pollutant_avg IS NOT NULL
"""

SILVER_ARCHIVE_ALL_MEASURES_SQL = f"""
SELECT * FROM (
  SELECT state, city, station, names[i] AS pollutant_id,
         {_number('cells[i]')} AS pollutant_avg,
         {_ARCHIVE_TIME} AS observation_time
  FROM ({_ARCHIVE_JOINED_SQL}) j, range(1, len(names) + 1) t(i)
  WHERE names[i] NOT IN ('From Date', 'To Date')
) WHERE pollutant_avg IS NOT NULL
"""

UNIFIED_SQL = f"""
SELECT country, state, city, station, latitude, longitude, observation_time, pollutant_id,
       pollutant_min, pollutant_max, pollutant_avg, source_file
FROM ({SILVER_LIVE_SQL})
UNION ALL
SELECT NULL, state, city, station, NULL, NULL, observation_time, pollutant_id,
       NULL, NULL, pollutant_avg, NULL
FROM ({SILVER_ARCHIVE_SQL})
"""

HARMONIZED_SQL = f"""
SELECT * REPLACE (CASE pollutant_id
  WHEN 'PM2.5 (ug/m3)' THEN 'PM2.5' WHEN 'PM10 (ug/m3)' THEN 'PM10' WHEN 'NO2 (ug/m3)' THEN 'NO2'
  WHEN 'CO (mg/m3)' THEN 'CO' WHEN 'Ozone (ug/m3)' THEN 'OZONE' WHEN 'SO2 (ug/m3)' THEN 'SO2'
  WHEN 'NH3 (ug/m3)' THEN 'NH3' ELSE pollutant_id END AS pollutant_id)
FROM ({UNIFIED_SQL})
"""

GOLD_CRITICAL_ALERTS_SQL = f"""
SELECT station, city, state, pollutant_id, {round2('pollutant_avg')} AS pollutant_avg, observation_time
FROM ({SILVER_LIVE_SQL}) WHERE pollutant_avg > 80 OR isnan(pollutant_avg)
"""

GOLD_CITY_DAILY_SUMMARY_SQL = f"""
SELECT state, city, CAST(observation_time AS DATE) AS date,
       {round2('avg(pollutant_avg)')} AS city_daily_avg,
       {round2('max(pollutant_max)')} AS city_daily_max,
       count(station) AS active_stations_count
FROM ({SILVER_LIVE_SQL}) GROUP BY ALL
"""

CITY_DAILY_DISTINCT_STATIONS_SQL = GOLD_CITY_DAILY_SUMMARY_SQL.replace(
    "count(station) AS", "count(DISTINCT station) AS"
)

GOLD_STATE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY state_overall_avg DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, state_overall_avg
FROM (SELECT state, {round2('avg(pollutant_avg)')} AS state_overall_avg
      FROM ({SILVER_LIVE_SQL}) GROUP BY state)
"""

GOLD_STATION_DAILY_SQL = f"""
SELECT state, city, station, latitude, longitude, pollutant_id, CAST(observation_time AS DATE) AS date,
       {round2('avg(pollutant_avg)')} AS daily_avg, {round2('max(pollutant_avg)')} AS daily_max
FROM ({UNIFIED_SQL}) GROUP BY ALL
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', observation_time) AS DATE) AS month, pollutant_id,
       {round2('avg(pollutant_avg)')} AS mean_level
FROM ({UNIFIED_SQL}) GROUP BY ALL
"""

MONTHLY_TREND_BY_STATE_SQL = f"""
SELECT state, CAST(date_trunc('month', observation_time) AS DATE) AS month, pollutant_id,
       {round2('avg(pollutant_avg)')} AS mean_level
FROM ({UNIFIED_SQL}) GROUP BY ALL
"""

TOP_STATES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY state_avg DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
         state, state_avg
  FROM (SELECT state, {round2('avg(pollutant_avg)')} AS state_avg FROM ({UNIFIED_SQL}) GROUP BY state)
) WHERE rank <= 10
"""

TOP_STATES_PER_POLLUTANT_SQL = f"""
SELECT * FROM (
  SELECT pollutant_id,
         CAST(row_number() OVER (PARTITION BY pollutant_id
              ORDER BY state_avg DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
         state, state_avg
  FROM (SELECT pollutant_id, state, {round2('avg(pollutant_avg)')} AS state_avg
        FROM ({HARMONIZED_SQL}) GROUP BY ALL)
) WHERE rank <= 10
"""

UNIFIED_CITY_DAILY_SQL = f"""
SELECT state, city, pollutant_id, CAST(observation_time AS DATE) AS date,
       {round2('avg(pollutant_avg)')} AS daily_avg, {round2('max(pollutant_avg)')} AS daily_max,
       count(pollutant_avg) AS reading_count, count(DISTINCT station) AS station_count
FROM ({HARMONIZED_SQL}) GROUP BY ALL
"""

CITY_POLLUTANT_DAILY_SQL = f"""
SELECT state, city, pollutant_id, CAST(observation_time AS DATE) AS date,
       {round2('min(pollutant_min)')} AS daily_min, {round2('avg(pollutant_avg)')} AS daily_avg,
       {round2('max(pollutant_max)')} AS daily_max, count(*) AS reading_count
FROM ({SILVER_LIVE_SQL}) GROUP BY ALL
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT state, CAST(observation_time AS DATE) AS date, pollutant_id,
       count(*) AS alert_count, count(DISTINCT station) AS station_count
FROM ({GOLD_CRITICAL_ALERTS_SQL}) GROUP BY ALL
"""

STATION_EXCEEDANCE_MONTHLY_SQL = f"""
SELECT state, city, station, pollutant_id, CAST(date_trunc('month', observation_time) AS DATE) AS month,
       count(*) AS reading_count,
       count(*) FILTER (WHERE pollutant_avg > 80 OR isnan(pollutant_avg)) AS exceed_count,
       {round2("100.0 * count(*) FILTER (WHERE pollutant_avg > 80 OR isnan(pollutant_avg)) / count(*)")} AS exceed_pct
FROM ({HARMONIZED_SQL}) WHERE pollutant_avg IS NOT NULL GROUP BY ALL
"""

SEASONAL_PROFILE_SQL = f"""
SELECT pollutant_id, CAST(month(observation_time) AS INTEGER) AS month_of_year,
       {round2('avg(pollutant_avg)')} AS mean_level, count(*) AS reading_count
FROM ({HARMONIZED_SQL}) WHERE observation_time IS NOT NULL AND pollutant_avg IS NOT NULL GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT pollutant_id, CAST(hour(observation_time) AS INTEGER) AS hour_of_day,
       {round2('avg(pollutant_avg)')} AS mean_level, count(*) AS reading_count
FROM ({HARMONIZED_SQL}) WHERE observation_time IS NOT NULL AND pollutant_avg IS NOT NULL GROUP BY ALL
"""

STATE_YEARLY_TREND_SQL = f"""
SELECT state, pollutant_id, CAST(year(observation_time) AS INTEGER) AS year,
       {round2('avg(pollutant_avg)')} AS mean_level, count(*) AS reading_count,
       count(DISTINCT station) AS station_count
FROM ({HARMONIZED_SQL}) WHERE observation_time IS NOT NULL AND pollutant_avg IS NOT NULL GROUP BY ALL
"""

_IS_OBJECT = (
    "(regexp_matches(content, '^[ \\t\\r\\n]*\\{') AND json_valid(content) "
    "AND json_type(content) = 'OBJECT')"
)

_IS_OBJECT_GUARDED = f"coalesce(CASE WHEN json_valid(content) THEN {_IS_OBJECT} ELSE false END, false)"

CORRUPT_LANDING_FILES_SQL = f"""
SELECT path, modification_time, length FROM landing_files
WHERE NOT coalesce(CASE WHEN json_valid(content) THEN {_IS_OBJECT} ELSE false END, false)
"""

SKIP_EMPTY_PAYLOADS_SQL = f"""
SELECT path, CAST(json_array_length(content, '$.records') AS INTEGER) AS record_count
FROM ({FIRST_DOCUMENTS_SQL})
WHERE json_type(content, '$.records') = 'ARRAY' AND json_array_length(content, '$.records') > 0
"""

LANDING_PARTITION_KEYS_SQL = """
SELECT path, modification_time, strftime(modification_time, '%Y') AS year,
       strftime(modification_time, '%m') AS month, strftime(modification_time, '%d') AS day,
       strftime(modification_time, '%Y%m%d_%H%M%S') AS file_stamp
FROM landing_files
"""

FILE_INVENTORY_SQL = """
SELECT regexp_extract(path, 'year=([^/]*)', 1) AS year, regexp_extract(path, 'month=([^/]*)', 1) AS month,
       regexp_extract(path, 'day=([^/]*)', 1) AS day, count(*) AS file_count, sum(length) AS total_bytes
FROM (SELECT path, arg_max(length, modification_time) AS length FROM landing_files GROUP BY path)
GROUP BY ALL
"""

LATEST_INGESTS_SQL = """
WITH firsts AS (
  SELECT path, modification_time, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time) AS v FROM landing_files
  ) WHERE v = 1
), top AS (
  SELECT * FROM firsts ORDER BY modification_time DESC, path ASC LIMIT 5
), parsed AS (
  SELECT path, modification_time,
         CASE WHEN json_valid(content) AND regexp_matches(content, '^[ \\t\\r\\n]*\\{')
              AND json_type(content) = 'OBJECT' THEN content END AS doc
  FROM top
)
SELECT CAST(row_number() OVER (ORDER BY modification_time DESC, path ASC) AS INTEGER) AS rank,
       modification_time AS landed_at, path AS source_file,
       json_extract_string(doc, '$.title') AS title,
       TRY_CAST(json_extract(doc, '$.total') AS BIGINT) AS total,
       TRY_CAST(json_extract(doc, '$.count') AS BIGINT) AS count,
       CASE WHEN json_type(doc, '$.records') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.records') AS INTEGER) END AS record_count
FROM parsed
"""

LANDING_DELAY_DAILY_SQL = f"""
WITH files AS (
  SELECT path, min(modification_time) AS landed_at FROM landing_files GROUP BY path
), polled AS (
  SELECT landed_at,
         try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'aq_feed_([0-9]{{8}}_[0-9]{{6}})', 1),
                      '%Y%m%d_%H%M%S') AS poll_time
  FROM files
), d AS (
  SELECT poll_time, epoch_us(landed_at - poll_time) / 1e6 AS delay FROM polled
)
SELECT CAST(poll_time AS DATE) AS poll_date, count(*) AS file_count,
       {round2('avg(delay)')} AS mean_delay_seconds, CAST(max(delay) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE delay >= 3600) AS late_files
FROM d GROUP BY ALL
"""

ARCHIVE_QUARANTINE_SQL = """
WITH headers AS (
  SELECT file_path, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS names
  FROM archive_lines WHERE line_no = 0
), body AS (
  SELECT a.file_path, a.line_no, a.line, string_split(a.line, ',') AS cells, h.names
  FROM archive_lines a JOIN headers h USING (file_path)
  WHERE a.line_no >= 1 AND a.line <> ''
), judged AS (
  SELECT file_path, line_no, line,
    CASE WHEN len(cells) <> len(names) THEN 'cell_count'
         WHEN NOT coalesce(regexp_full_match(cells[list_position(names, 'From Date')],
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(cells[list_position(names, 'From Date')], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
         THEN 'bad_time' END AS reason
  FROM body
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

ARCHIVE_HEADER_CATALOG_SQL = """
WITH h AS (SELECT file_path, line AS header FROM archive_lines WHERE line_no = 0),
     n AS (SELECT file_path, count(*) FILTER (WHERE line_no >= 1) AS line_count FROM archive_lines GROUP BY file_path)
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS column_count,
       count(DISTINCT file_path) AS file_count, sum(line_count) AS line_count
FROM h JOIN n USING (file_path) GROUP BY header
"""

_FILE_KEY = "regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv', '', 'g')"

UNMATCHED_ARCHIVE_FILES_SQL = f"""
SELECT file_path, {_FILE_KEY} AS file_key, count(*) FILTER (WHERE line_no >= 1) AS line_count
FROM archive_lines GROUP BY file_path
HAVING {_FILE_KEY} NOT IN (SELECT file_name FROM station_registry WHERE file_name IS NOT NULL)
"""

STATIONS_WITHOUT_READINGS_SQL = f"""
SELECT file_name, count(*) AS listing_count FROM station_registry
WHERE file_name NOT IN (SELECT DISTINCT {_FILE_KEY} FROM archive_lines)
GROUP BY file_name
"""

DUPLICATE_STATION_KEYS_SQL = """
SELECT file_name, count(*) AS listing_count,
       count(DISTINCT (state, city, station_location)) AS variant_count
FROM station_registry GROUP BY file_name HAVING count(*) > 1
"""

ARCHIVE_COVERAGE_SQL = f"""
WITH headers AS (
  SELECT file_path, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS names
  FROM archive_lines WHERE line_no = 0
), cells AS (
  SELECT a.file_path, string_split(a.line, ',')[list_position(h.names, 'From Date')] AS c
  FROM archive_lines a JOIN headers h USING (file_path) WHERE a.line_no >= 1
), timed AS (
  SELECT {_FILE_KEY} AS file_key, try_strptime(c, '%Y-%m-%d %H:%M:%S') AS t FROM cells
  WHERE regexp_full_match(c, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), stats AS (
  SELECT file_key, count(*) AS line_count, min(t) AS first_time, max(t) AS last_time,
         count(DISTINCT t) AS hour_count
  FROM timed WHERE t IS NOT NULL GROUP BY file_key
), files AS (
  SELECT {_FILE_KEY} AS file_key, count(DISTINCT file_path) AS file_count FROM archive_lines GROUP BY 1
)
SELECT file_key, file_count, coalesce(line_count, 0) AS line_count, first_time, last_time,
       coalesce(hour_count, 0) AS hour_count, coalesce(line_count, 0) - coalesce(hour_count, 0) AS repeated_hours
FROM files LEFT JOIN stats USING (file_key)
"""

_LIVE = f"({SILVER_LIVE_SQL})"
_LIVE_LANDED = f"(SELECT * FROM ({LIVE_READINGS_SQL}) WHERE station IS NOT NULL AND pollutant_id IS NOT NULL)"

DUPLICATE_READINGS_REPORT_SQL = f"""
SELECT state, city, station, pollutant_id, observation_time, count(*) AS copies,
       count(DISTINCT pollutant_avg) AS value_count, count(DISTINCT source_file) AS file_count
FROM {_LIVE} GROUP BY ALL HAVING count(*) > 1
"""

DEDUPLICATED_LIVE_READINGS_SQL = f"""
SELECT state, city, station, pollutant_id, observation_time, latitude, longitude, pollutant_min,
       pollutant_max, pollutant_avg, source_file, copies
FROM (
  SELECT *, count(*) OVER k AS copies,
         row_number() OVER (k ORDER BY landed_at DESC, source_file DESC,
             CASE WHEN isnan(pollutant_avg) THEN 1 ELSE 0 END DESC NULLS LAST,
             pollutant_avg DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             pollutant_min DESC NULLS LAST, pollutant_max DESC NULLS LAST) AS r
  FROM {_LIVE_LANDED}
  WINDOW k AS (PARTITION BY state, city, station, pollutant_id, observation_time)
) WHERE r = 1
"""

LATE_READINGS_REPORT_SQL = f"""
SELECT * FROM (
  SELECT source_file, state, city, station, pollutant_id, observation_time,
         try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                      'aq_feed_([0-9]{{8}}_[0-9]{{6}})', 1), '%Y%m%d_%H%M%S') AS poll_time,
         epoch_us(poll_time - observation_time) / 3600e6 AS lateness_hours
  FROM {_LIVE} WHERE observation_time IS NOT NULL
) WHERE lateness_hours >= 3
"""

LATEST_STATION_READINGS_SQL = f"""
SELECT state, city, station, pollutant_id, latest_time, {round2('pollutant_avg')} AS latest_avg, reading_count
FROM (
  SELECT *, max(observation_time) OVER k AS latest_time, count(*) OVER k AS reading_count,
         row_number() OVER (k ORDER BY observation_time DESC,
             CASE WHEN isnan(pollutant_avg) THEN 1 ELSE 0 END DESC, pollutant_avg DESC NULLS LAST) AS r
  FROM {_LIVE} WHERE observation_time IS NOT NULL
  WINDOW k AS (PARTITION BY state, city, station, pollutant_id)
) WHERE r = 1
"""

STATION_DATA_FRESHNESS_SQL = f"""
WITH s AS (
  SELECT state, city, station, max(observation_time) AS last_observation, max(landed_at) AS last_landed,
         count(*) AS reading_count
  FROM {_LIVE_LANDED} GROUP BY ALL
)
SELECT state, city, station, last_observation, last_landed,
       epoch_us((SELECT max(last_landed) FROM s) - last_landed) / 3600e6 AS stale_hours, reading_count
FROM s
"""

ALERT_EPISODES_SQL = f"""
WITH hours AS (
  SELECT state, city, station, pollutant_id, observation_time AS t, max(pollutant_avg) AS peak
  FROM {_LIVE}
  WHERE observation_time IS NOT NULL AND pollutant_avg > 80 AND NOT isnan(pollutant_avg)
  GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 3 HOUR THEN 1 ELSE 0 END AS s
  FROM hours WINDOW w AS (PARTITION BY state, city, station, pollutant_id ORDER BY t)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY state, city, station, pollutant_id ORDER BY t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM flagged
)
SELECT state, city, station, pollutant_id, min(t) AS episode_start, max(t) AS episode_end,
       count(*) AS alert_hours, {round2('max(peak)')} AS peak_avg
FROM numbered GROUP BY state, city, station, pollutant_id, e
"""

HOURLY_SERIES_SQL = f"""
SELECT state, city, station, pollutant_id, observation_time AS t, avg(pollutant_avg) AS v
FROM ({SILVER_ARCHIVE_SQL})
WHERE observation_time IS NOT NULL AND NOT isnan(pollutant_avg)
GROUP BY ALL
"""

HOURLY_GAP_REPORT_SQL = f"""
SELECT state, city, station, pollutant_id, t + INTERVAL 1 HOUR AS gap_start, t1 - INTERVAL 1 HOUR AS gap_end,
       CAST(epoch_us(t1 - t) / 3600e6 - 1 AS BIGINT) AS missing_hours
FROM (
  SELECT *, lead(t) OVER (PARTITION BY state, city, station, pollutant_id ORDER BY t) AS t1
  FROM ({HOURLY_SERIES_SQL})
) WHERE t1 IS NOT NULL AND t1 - t > INTERVAL 1 HOUR
"""

ROLLING_24H_AVERAGE_SQL = f"""
SELECT state, city, station, pollutant_id, t AS observation_time,
       avg(v) OVER w AS rolling_avg, CAST(count(v) OVER w AS INTEGER) AS hour_count
FROM ({HOURLY_SERIES_SQL})
WINDOW w AS (PARTITION BY state, city, station, pollutant_id ORDER BY t
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

HOURLY_INTERPOLATION_SQL = f"""
WITH s AS (
  SELECT *, lead(t) OVER w AS t1, lead(v) OVER w AS v1
  FROM ({HOURLY_SERIES_SQL}) WINDOW w AS (PARTITION BY state, city, station, pollutant_id ORDER BY t)
)
SELECT state, city, station, pollutant_id, t AS observation_time, v AS value, false AS is_filled FROM s
UNION ALL
SELECT state, city, station, pollutant_id, h AS observation_time,
       v + (v1 - v) * (epoch_us(h - t) / epoch_us(t1 - t)) AS value, true AS is_filled
FROM (
  SELECT *, unnest(generate_series(t + INTERVAL 1 HOUR, t1 - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
  FROM s WHERE t1 IS NOT NULL AND t1 - t > INTERVAL 1 HOUR AND t1 - t <= INTERVAL 6 HOUR
) WHERE h < t1
"""

POLLUTANT_CORRELATION_SQL = f"""
WITH s AS ({HOURLY_SERIES_SQL})
SELECT a.state, a.city, a.pollutant_id AS pollutant_a, b.pollutant_id AS pollutant_b,
       count(*) AS pair_count,
       CASE WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS correlation
FROM s a JOIN s b ON a.state IS NOT DISTINCT FROM b.state AND a.city IS NOT DISTINCT FROM b.city
                 AND a.station IS NOT DISTINCT FROM b.station AND a.t = b.t
                 AND a.pollutant_id < b.pollutant_id
GROUP BY ALL HAVING count(*) >= 30
"""

GEOGRAPHY_DIMENSION_SQL = f"""
SELECT state, city, station, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY state, city, station
         ORDER BY observation_time DESC NULLS LAST,
                  CASE WHEN isnan(latitude) THEN 1 ELSE 0 END DESC, latitude DESC,
                  CASE WHEN isnan(longitude) THEN 1 ELSE 0 END DESC, longitude DESC) AS r
  FROM {_LIVE} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE r = 1
"""

_BACKFILLED = f"""
SELECT f.country, f.state, f.city, f.station,
       CASE WHEN (f.latitude IS NULL OR f.longitude IS NULL) AND g.station IS NOT NULL THEN g.latitude ELSE f.latitude END AS latitude,
       CASE WHEN (f.latitude IS NULL OR f.longitude IS NULL) AND g.station IS NOT NULL THEN g.longitude ELSE f.longitude END AS longitude,
       f.observation_time, f.pollutant_id, f.pollutant_min, f.pollutant_max, f.pollutant_avg, f.source_file
FROM ({UNIFIED_SQL}) f LEFT JOIN ({GEOGRAPHY_DIMENSION_SQL}) g
  ON f.state = g.state AND f.city = g.city AND f.station = g.station
"""

BACKFILL_COORDINATES_SQL = _BACKFILLED

STATION_DAILY_BACKFILLED_SQL = f"""
SELECT state, city, station, latitude, longitude, pollutant_id, CAST(observation_time AS DATE) AS date,
       {round2('avg(pollutant_avg)')} AS daily_avg, {round2('max(pollutant_avg)')} AS daily_max
FROM ({_BACKFILLED}) GROUP BY ALL
"""

POLLUTANT_MIX_SQL = f"""
SELECT pollutant_id, {round2('m')} AS mean_level,
       CASE WHEN m IS NOT NULL THEN {round2('100.0 * m / sum(m) OVER ()')} END AS share_pct
FROM (SELECT pollutant_id, avg(pollutant_avg) AS m FROM ({UNIFIED_SQL}) GROUP BY pollutant_id)
"""

POLLUTANT_MIX_BY_STATE_SQL = f"""
SELECT state, pollutant_id, {round2('m')} AS mean_level,
       CASE WHEN m IS NOT NULL THEN {round2('100.0 * m / sum(m) OVER (PARTITION BY state)')} END AS share_pct
FROM (SELECT state, pollutant_id, avg(pollutant_avg) AS m FROM ({UNIFIED_SQL}) GROUP BY ALL)
"""

STATE_RANKING_RECENT_SQL = f"""
WITH l AS {_LIVE}, recent AS (
  SELECT * FROM l WHERE observation_time > (SELECT max(observation_time) FROM l) - INTERVAL 7 DAY
                    AND observation_time <= (SELECT max(observation_time) FROM l)
)
SELECT CAST(row_number() OVER (ORDER BY state_avg DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, state_avg
FROM (SELECT state, {round2('avg(pollutant_avg)')} AS state_avg FROM recent GROUP BY state)
"""

STATION_DIMENSION_SQL = """
SELECT file_name, state, city, station_location, landed_at, version_count FROM (
  SELECT *, count(*) OVER (PARTITION BY file_name) AS version_count,
         row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, source_file DESC NULLS LAST,
                            state DESC NULLS LAST, city DESC NULLS LAST, station_location DESC NULLS LAST) AS r
  FROM station_registry
) WHERE r = 1
"""

BRONZE_STATION_INGEST_SQL = """
SELECT file_name, state, city, station_location, source_file FROM station_registry
"""

LIVE_SCHEMA_EVOLUTION_SQL = f"""
WITH docs AS ({FIRST_DOCUMENTS_SQL}),
top_fields AS (
  SELECT path, modification_time, k AS field_path,
         json_type(json_extract(content, '$."' || k || '"')) AS t
  FROM docs, unnest(json_keys(content)) u(k)
),
recs AS (
  SELECT path, modification_time, unnest(CAST(json_extract(content, '$.records') AS JSON[])) AS r
  FROM docs WHERE json_type(content, '$.records') = 'ARRAY'
),
record_fields AS (
  SELECT path, modification_time, 'records.' || k AS field_path,
         json_type(json_extract(r, '$."' || k || '"')) AS t
  FROM recs, unnest(json_keys(r)) u(k) WHERE json_type(r) = 'OBJECT'
),
typed AS (
  SELECT *, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                   WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN NULL ELSE 'number' END AS jt
  FROM (SELECT * FROM top_fields UNION ALL SELECT * FROM record_fields)
)
SELECT field_path, min(modification_time) AS first_seen, count(DISTINCT path) AS doc_count,
       coalesce(list_sort(list_distinct(list(jt) FILTER (WHERE jt IS NOT NULL))), []) AS json_types
FROM typed GROUP BY field_path
"""

STATION_NAME_MISMATCHES_SQL = f"""
WITH l AS (SELECT DISTINCT state, city, station FROM {_LIVE}),
r AS (SELECT DISTINCT state, city, station_location AS station FROM station_registry)
SELECT l.state AS live_state, l.city AS live_city, l.station AS live_station,
       r.state AS registry_state, r.city AS registry_city, r.station AS registry_station
FROM l JOIN r
  ON lower(regexp_replace(l.state, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.state, '^\\s+|\\s+$', '', 'g'))
 AND lower(regexp_replace(l.city, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.city, '^\\s+|\\s+$', '', 'g'))
 AND lower(regexp_replace(l.station, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.station, '^\\s+|\\s+$', '', 'g'))
WHERE NOT (l.state IS NOT DISTINCT FROM r.state AND l.city IS NOT DISTINCT FROM r.city
           AND l.station IS NOT DISTINCT FROM r.station)
"""

# Latest version of each path, every records element typed, no rules.
BATCH_FLATTEN_PREVIEW_SQL = f"""
WITH latest AS (
  SELECT path, modification_time, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) AS v FROM landing_files
  ) WHERE v = 1 AND {_IS_OBJECT_GUARDED}
), recs AS (
  SELECT path, unnest(CAST(json_extract(content, '$.records') AS JSON[])) AS r
  FROM latest WHERE json_type(content, '$.records') = 'ARRAY'
), flat AS (
  SELECT path,
    json_extract_string(r, '$.country') AS country, json_extract_string(r, '$.state') AS state,
    json_extract_string(r, '$.city') AS city, json_extract_string(r, '$.station') AS station,
    json_extract_string(r, '$.latitude') AS latitude, json_extract_string(r, '$.longitude') AS longitude,
    json_extract_string(r, '$.last_update') AS last_update, json_extract_string(r, '$.pollutant_id') AS pollutant_id,
    json_extract_string(r, '$.min_value') AS min_value, json_extract_string(r, '$.max_value') AS max_value,
    json_extract_string(r, '$.avg_value') AS avg_value
  FROM recs
)
SELECT country, state, city, station, {_number('latitude')} AS latitude, {_number('longitude')} AS longitude,
       last_update, pollutant_id, {_number('min_value')} AS pollutant_min, {_number('max_value')} AS pollutant_max,
       {_number('avg_value')} AS pollutant_avg, path AS source_file
FROM flat
"""

STATION_READING_HEAVY_HITTERS_SQL = f"""
SELECT state, city, station, count(*) AS approx_count FROM ({UNIFIED_SQL})
GROUP BY ALL ORDER BY approx_count DESC, state NULLS FIRST, city NULLS FIRST, station NULLS FIRST LIMIT 20
"""

# Index of exported documents: first versions that are objects with records.
LANDING_JSON_EXPORT_SQL = f"""
SELECT path AS source_path, strftime(modification_time, '%Y') AS year, strftime(modification_time, '%m') AS month,
       strftime(modification_time, '%d') AS day, strftime(modification_time, '%Y%m%d_%H%M%S') AS file_stamp,
       CAST(json_array_length(content, '$.records') AS INTEGER) AS record_count
FROM ({FIRST_DOCUMENTS_SQL})
WHERE json_type(content, '$.records') = 'ARRAY' AND json_array_length(content, '$.records') > 0
"""

BRONZE_STATIONS_SQL = """
SELECT file_name, state, city, station_location, source_file, landed_at FROM station_registry
"""

CITY_DAILY_REVISIONS_SQL = f"""
WITH s AS (SELECT *, CAST(observation_time AS DATE) AS date, CAST(landed_at AS DATE) AS landed FROM {_LIVE_LANDED}),
versions AS (SELECT DISTINCT state, city, date, landed AS published_on FROM s),
figures AS (
  SELECT v.state, v.city, v.date, v.published_on, avg(pollutant_avg) AS mean, max(pollutant_max) AS peak,
         count(station) AS active_stations_count
  FROM versions v JOIN s ON s.state IS NOT DISTINCT FROM v.state AND s.city IS NOT DISTINCT FROM v.city
    AND s.date IS NOT DISTINCT FROM v.date AND s.landed <= v.published_on
  GROUP BY ALL
)
SELECT state, city, date, published_on,
       lead(published_on) OVER (PARTITION BY state, city, date ORDER BY published_on) AS replaced_on,
       {round2('mean')} AS city_daily_avg, {round2('peak')} AS city_daily_max, active_stations_count
FROM figures
"""

FEED_QUALITY_WATCH_SQL = f"""
WITH r AS (SELECT *, CAST(landed_at AS DATE) AS landing_date FROM ({LIVE_READINGS_SQL})),
counts AS (
  SELECT 'valid_station' AS rule, landing_date, count(*) AS checked, count(*) FILTER (WHERE station IS NULL) AS failed
  FROM r GROUP BY ALL
  UNION ALL
  SELECT 'valid_pollutant', landing_date, count(*), count(*) FILTER (WHERE pollutant_id IS NULL) FROM r GROUP BY ALL
  UNION ALL
  SELECT 'valid_coordinates', landing_date, count(*), count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL)
  FROM r GROUP BY ALL
),
shares AS (SELECT *, failed / checked AS failed_share FROM counts)
SELECT d.rule, d.landing_date, d.checked, d.failed, d.failed_share, avg(h.failed_share) AS usual_share,
       count(h.rule) >= 7 AND d.failed_share > avg(h.failed_share) + 3 * stddev_pop(h.failed_share) + 0.000001 AS is_unusual
FROM shares d LEFT JOIN shares h
  ON h.rule = d.rule AND h.landing_date BETWEEN d.landing_date - 28 AND d.landing_date - 1
GROUP BY d.rule, d.landing_date, d.checked, d.failed, d.failed_share
"""

STRICT_CAST_MEASURES_SQL = f"""
SELECT column_name, bad_text, count(*) AS reading_count, count(DISTINCT path) AS file_count
FROM (UNPIVOT (SELECT path, latitude, longitude, min_value, max_value, avg_value FROM ({LIVE_FLAT_SQL}))
      ON latitude, longitude, min_value, max_value, avg_value INTO NAME column_name VALUE bad_text)
WHERE {_number('bad_text')} IS NULL
GROUP BY ALL
"""
