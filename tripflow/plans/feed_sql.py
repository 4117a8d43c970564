"""DuckDB statements of the cleaning rules, used to check the Spark plans.

Each constant is one SQL query over the tables ``gps_feed``, ``meter_feed``
and ``zones`` registered as views. The shared common table expressions
spell the parsing rules of :mod:`tripflow.operators.cleaning` once.
"""

# Parsed GPS lines with status and reason.
GPS_PARSED_CTE = r"""
gps_fields AS (
  SELECT value, src_file, recv_ts, string_split(coalesce(value, ''), ',') AS f FROM gps_feed
),
gps_typed AS (
  SELECT value, src_file, recv_ts, len(f) AS n, f[1] AS plate,
    regexp_full_match(coalesce(f[2], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') AS lon_ok,
    regexp_full_match(coalesce(f[3], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') AS lat_ok,
    TRY_CAST(trim(f[2]) AS DOUBLE) AS lon_v,
    TRY_CAST(trim(f[3]) AS DOUBLE) AS lat_v,
    CASE WHEN regexp_full_match(substr(coalesce(f[4], ''), 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND substr(f[4], 12, 2) <= '23'
         THEN TRY_CAST(replace(substr(f[4], 1, 19), 'T', ' ') AS TIMESTAMP) END AS fix_ts
  FROM gps_fields
),
gps_parsed AS (
  SELECT value, src_file, recv_ts, plate,
    CASE WHEN lon_ok THEN lon_v END AS lon, CASE WHEN lat_ok THEN lat_v END AS lat, fix_ts,
    CASE WHEN n < 4 THEN 'too few fields'
         WHEN NOT lon_ok THEN 'longitude is not a number'
         WHEN NOT lat_ok THEN 'latitude is not a number'
         WHEN fix_ts IS NULL THEN 'invalid fix time'
         WHEN NOT isnan(lon_v) AND lon_v < 100 AND length(plate) < 7 THEN 'repaired plate shorter than 7 characters'
    END AS reason
  FROM gps_typed
),
gps_lines AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'bad'
                 WHEN isnan(lon) OR lon = 100 THEN 'dropped'
                 WHEN lon > 100 THEN 'normal'
                 ELSE 'repaired' END AS status
  FROM gps_parsed
),
gps_fixes AS (
  SELECT plate, lon, lat, fix_ts FROM gps_lines WHERE status = 'normal'
  UNION ALL
  SELECT substr(plate, 1, 7), lon * 10, lat * 10, fix_ts FROM gps_lines WHERE status = 'repaired'
),
fixes AS (SELECT DISTINCT plate, lon, lat, fix_ts FROM gps_fixes)
"""

# Parsed meter lines with status (lexical rule), numeric status and reason.
METER_PARSED_CTE = r"""
meter_fields AS (
  SELECT value, src_file, recv_ts, string_split(coalesce(value, ''), ',') AS f FROM meter_feed
),
meter_typed AS (
  SELECT value, src_file, recv_ts, len(f) AS n, f[1] AS plate,
    CASE WHEN regexp_full_match(substr(coalesce(f[2], ''), 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND substr(f[2], 12, 2) <= '23'
         THEN TRY_CAST(replace(substr(f[2], 1, 19), 'T', ' ') AS TIMESTAMP) END AS pickup_ts,
    CASE WHEN regexp_full_match(substr(coalesce(f[3], ''), 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND substr(f[3], 12, 2) <= '23'
         THEN TRY_CAST(replace(substr(f[3], 1, 19), 'T', ' ') AS TIMESTAMP) END AS dropoff_ts,
    CASE WHEN regexp_full_match(coalesce(f[4], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS unit_price_minor,
    CASE WHEN regexp_full_match(coalesce(f[5], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS distance_m,
    f[6] AS meter_time,
    CASE WHEN regexp_full_match(coalesce(f[7], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS fare_minor,
    CASE WHEN regexp_full_match(coalesce(f[8], ''), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS empty_distance_m,
    f[7] AS fare_text
  FROM meter_fields
),
meter_lines AS (
  SELECT *,
    CASE WHEN reason IS NOT NULL THEN 'bad' WHEN fare_text > '1000' THEN 'normal'
         WHEN fare_text < '1000' THEN 'repaired' ELSE 'dropped' END AS status,
    CASE WHEN reason IS NOT NULL THEN 'bad' WHEN fare_minor >= 1000 THEN 'normal'
         ELSE 'repaired' END AS numeric_status
  FROM (
    SELECT *,
      CASE WHEN n < 8 THEN 'too few fields'
           WHEN pickup_ts IS NULL THEN 'invalid pickup time'
           WHEN dropoff_ts IS NULL THEN 'invalid drop-off time'
           WHEN unit_price_minor IS NULL THEN 'unit price is not a number'
           WHEN distance_m IS NULL THEN 'distance is not a number'
           WHEN fare_minor IS NULL THEN 'fare is not a number'
           WHEN empty_distance_m IS NULL THEN 'empty distance is not a number'
      END AS reason
    FROM meter_typed
  )
),
repaired_trips AS (
  SELECT plate, pickup_ts, dropoff_ts,
    CASE WHEN status = 'repaired' THEN unit_price_minor * 100 ELSE unit_price_minor END AS unit_price_minor,
    CASE WHEN status = 'repaired' THEN distance_m * 1000 ELSE distance_m END AS distance_m,
    meter_time,
    CASE WHEN status = 'repaired' THEN fare_minor * 100 ELSE fare_minor END AS fare_minor,
    CASE WHEN status = 'repaired' THEN empty_distance_m * 1000 ELSE empty_distance_m END AS empty_distance_m
  FROM meter_lines WHERE status IN ('normal', 'repaired')
),
all_trips AS (SELECT DISTINCT * FROM repaired_trips)
"""

# Cleaned trips of the service day.
TRIPS_ON_DAY_CTE = r"""
trips AS (SELECT * FROM all_trips WHERE CAST(dropoff_ts AS DATE) = DATE '2014-05-25')
"""

# Cleaned trips of all three service dates.
TRIPS_ALL_DAYS_CTE = r"""
trips AS (SELECT * FROM all_trips
          WHERE CAST(dropoff_ts AS DATE) IN (DATE '2014-05-24', DATE '2014-05-25', DATE '2014-05-26'))
"""

# The nearest fix of each trip end, by brute force over the plate's fixes.
NEAREST_ENDS_CTE = r"""
ends AS (
  SELECT plate, pickup_ts AS t FROM trips UNION SELECT plate, dropoff_ts AS t FROM trips
),
ranked AS (
  SELECT e.plate, e.t, x.fix_ts, x.lon, x.lat,
    row_number() OVER (PARTITION BY e.plate, e.t
                       ORDER BY abs(date_diff('second', e.t, x.fix_ts)), x.fix_ts, x.lon, x.lat) AS rn
  FROM ends e JOIN fixes x ON x.plate = e.plate
),
matched AS (SELECT plate, t, fix_ts, lon, lat FROM ranked WHERE rn = 1)
"""

# The fix a binary search over the plate's ordered track visits last.
LAST_PROBE_ENDS_CTE = r"""
ends AS (
  SELECT plate, pickup_ts AS t FROM trips UNION SELECT plate, dropoff_ts AS t FROM trips
),
numbered AS (
  SELECT plate, fix_ts, lon, lat,
    row_number() OVER (PARTITION BY plate ORDER BY fix_ts, lon, lat) - 1 AS pos
  FROM fixes
),
track_len AS (SELECT plate, count(*) AS n FROM fixes GROUP BY plate),
search AS (
  SELECT e.plate, e.t, CAST(0 AS BIGINT) AS lo, CAST(k.n - 1 AS BIGINT) AS hi,
         CAST(-1 AS BIGINT) AS mid, false AS done
  FROM ends e JOIN track_len k ON k.plate = e.plate
  UNION ALL
  SELECT s.plate, s.t,
    CASE WHEN x.fix_ts < s.t THEN (s.lo + s.hi) // 2 + 1 ELSE s.lo END,
    CASE WHEN x.fix_ts > s.t THEN (s.lo + s.hi) // 2 - 1 ELSE s.hi END,
    (s.lo + s.hi) // 2,
    x.fix_ts = s.t
  FROM search s JOIN numbered x ON x.plate = s.plate AND x.pos = (s.lo + s.hi) // 2
  WHERE NOT s.done AND s.lo <= s.hi
),
matched AS (
  SELECT s.plate, s.t, x.fix_ts, x.lon, x.lat
  FROM search s JOIN numbered x ON x.plate = s.plate AND x.pos = s.mid
  WHERE s.mid >= 0 AND (s.done OR s.lo > s.hi)
)
"""

OD_FROM_MATCHED = r"""
od AS (
  SELECT t.plate, t.pickup_ts, p.lon AS pickup_lon, p.lat AS pickup_lat,
         t.dropoff_ts, d.lon AS dropoff_lon, d.lat AS dropoff_lat,
         t.distance_m / 1000 AS distance_km, t.fare_minor / 100 AS fare,
         date_diff('second', t.pickup_ts, t.dropoff_ts) AS duration_s,
         p.fix_ts AS pickup_fix_ts, d.fix_ts AS dropoff_fix_ts
  FROM trips t
  JOIN matched p ON p.plate = t.plate AND p.t = t.pickup_ts
  JOIN matched d ON d.plate = t.plate AND d.t = t.dropoff_ts
)
"""

OD_COLUMN_LIST = (
    "plate, pickup_ts, pickup_lon, pickup_lat, dropoff_ts, dropoff_lon, dropoff_lat, "
    "distance_km, fare, duration_s"
)


# Region box and hour bands of the daily report.
REGION_CTE = r"""
report AS (
  SELECT * FROM (
    SELECT od.*, 'pickup' AS side,
      CASE WHEN CAST(pickup_ts AS DATE) = DATE '2014-05-25' THEN
        CASE WHEN hour(pickup_ts) <= 5 THEN '00_05' WHEN hour(pickup_ts) <= 9 THEN '06_09'
             WHEN hour(pickup_ts) <= 16 THEN '10_16' WHEN hour(pickup_ts) <= 20 THEN '17_20'
             ELSE '21_24' END END AS band
    FROM od WHERE pickup_lon BETWEEN 113.902 AND 113.99 AND pickup_lat BETWEEN 22.481 AND 22.555
    UNION ALL
    SELECT od.*, 'dropoff' AS side,
      CASE WHEN CAST(dropoff_ts AS DATE) = DATE '2014-05-25' THEN
        CASE WHEN hour(dropoff_ts) <= 5 THEN '00_05' WHEN hour(dropoff_ts) <= 9 THEN '06_09'
             WHEN hour(dropoff_ts) <= 16 THEN '10_16' WHEN hour(dropoff_ts) <= 20 THEN '17_20'
             ELSE '21_24' END END AS band
    FROM od WHERE dropoff_lon BETWEEN 113.902 AND 113.99 AND dropoff_lat BETWEEN 22.481 AND 22.555
  )
)
"""


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle km on a 6371 km sphere, as a DuckDB expression."""
    return (
        f"(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def zone_of_sql(lon: str, lat: str) -> str:
    """Smallest zone_id whose rectangle holds the point, as a DuckDB scalar subquery."""
    return (
        f"(SELECT min(z.zone_id) FROM zones z WHERE {lon} BETWEEN z.lon_min AND z.lon_max"
        f" AND {lat} BETWEEN z.lat_min AND z.lat_max)"
    )


def band_sql(ts: str) -> str:
    return (
        f"CASE WHEN CAST({ts} AS DATE) = DATE '2014-05-25' THEN CASE WHEN hour({ts}) <= 5 THEN '00_05'"
        f" WHEN hour({ts}) <= 9 THEN '06_09' WHEN hour({ts}) <= 16 THEN '10_16'"
        f" WHEN hour({ts}) <= 20 THEN '17_20' ELSE '21_24' END END"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(c.strip() for c in ctes) + "\n"
