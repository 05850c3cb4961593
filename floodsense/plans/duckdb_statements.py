"""The jobs' results stated as DuckDB SQL over the same tables.

Each constant is an independent statement of what one job returns, written
directly from the rules rather than from the Spark code, and is used by the
tests to check the Spark plans. The tables are registered as views under
their own names (``log_lines``, ``topic_records``, ``detector_settings``).
Times are returned as naive UTC timestamps.

DuckDB's time parser is laxer than Spark's (it takes ``+05:30``, one-digit
days and trailing blanks), so the accepted time shape is checked with a
regular expression first; the offset must lie within +-18:00.
"""

from __future__ import annotations

from floodsense.functions.parsing import ACCESS_LOG_PATTERN

_P = ACCESS_LOG_PATTERN
_MONTHS = "'jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'"


def _parsed(source: str, line: str, carry: str) -> str:
    """CTE body: one row per source row with event fields and reason."""
    return f"""
    SELECT {carry}, {line} AS line, regexp_extract({line}, '{_P}', 0) AS whole
    FROM {source}
    """


def _typed(matched: str, carry: str) -> str:
    return f"""
    SELECT {carry}, line, whole,
           regexp_extract(whole, '{_P}', 1) AS ip,
           regexp_extract(whole, '{_P}', 2) AS t,
           regexp_extract(whole, '{_P}', 3) AS request,
           regexp_extract(whole, '{_P}', 4) AS status_text,
           regexp_extract(whole, '{_P}', 5) AS size_text,
           regexp_extract(whole, '{_P}', 6) AS user_agent
    FROM {matched}
    """


def _checked(fields: str, carry: str) -> str:
    return f"""
    SELECT {carry}, line, ip, request, user_agent,
           CASE WHEN regexp_full_match(t, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
                 AND lower(substr(t, 4, 3)) IN ({_MONTHS})
                 AND CAST(substr(t, 25, 2) AS INTEGER) < 60
                 AND CAST(substr(t, 23, 2) AS INTEGER) * 60 + CAST(substr(t, 25, 2) AS INTEGER) <= 1080
                THEN make_timestamp(epoch_us(try_strptime(t, '%d/%b/%Y:%H:%M:%S %z'))) END AS ts,
           substr(t, 22, 5) AS tz_offset,
           TRY_CAST(status_text AS INTEGER) AS status,
           TRY_CAST(size_text AS BIGINT) AS bytes,
           whole
    FROM {fields}
    """


def _with_reason(checked: str, carry: str) -> str:
    return f"""
    SELECT {carry}, line, ip, ts, tz_offset, request, status, bytes, user_agent,
           CASE WHEN whole IS NULL OR whole = '' THEN 'no_match'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN status IS NULL OR bytes IS NULL THEN 'bad_number' END AS reason
    FROM {checked}
    """


def parse_ctes(source: str = "log_lines", line: str = "line",
               carry: str = "file_path, byte_offset, file_mtime", name: str = "parsed") -> str:
    """``name`` holds every source row with fields and reason; ``events`` the valid ones."""
    return f"""
    {name}_m AS ({_parsed(source, line, carry)}),
    {name}_f AS ({_typed(name + '_m', carry)}),
    {name}_c AS ({_checked(name + '_f', carry)}),
    {name} AS ({_with_reason(name + '_c', carry)})
    """


_LOG_CTES = parse_ctes() + ", events AS (SELECT * FROM parsed WHERE reason IS NULL)"

# Windows [end - 30 s, end) with end a multiple of 9 s: an event at second s
# lies in the windows ending at (s // 9 + k) * 9 for k = 1..4 with end - 30 <= s.
_SLIDING = """
    sliding AS (
      SELECT make_timestamp((e_s - 30) * 1000000) AS window_start,
             make_timestamp(e_s * 1000000) AS window_end, ip, count(*) AS requests
      FROM (SELECT ip, (epoch(ts)::BIGINT // 9 + k) * 9 AS e_s, epoch(ts)::BIGINT AS s
            FROM events, range(1, 5) AS r(k))
      WHERE e_s - 30 <= s
      GROUP BY ALL)
"""

_INTERVALS = """
    intervals AS (
      SELECT make_timestamp(b * 3000000) AS window_start,
             make_timestamp((b + 1) * 3000000) AS window_end, ip, count(*) AS requests
      FROM (SELECT ip, epoch(ts)::BIGINT // 3 AS b FROM events)
      GROUP BY ALL)
"""

PARSED_EVENTS_SQL = f"""
WITH {_LOG_CTES}
SELECT file_path, byte_offset, ip, ts, tz_offset, request, status, bytes, user_agent FROM events
"""

REJECTED_LINES_SQL = f"""
WITH {_LOG_CTES}
SELECT file_path, byte_offset, line, reason FROM parsed WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
WITH {_LOG_CTES}
SELECT file_path, count(*) AS total,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'no_match') AS no_match,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE reason IS NULL) / count(*) AS valid_share
FROM parsed GROUP BY file_path
"""

REREAD_ROWS_SQL = """
SELECT file_path, byte_offset, count(*) AS copies
FROM log_lines GROUP BY file_path, byte_offset HAVING count(*) > 1
"""

CLOCK_SKEW_SQL = f"""
WITH {_LOG_CTES}
SELECT file_path, byte_offset, ip, ts, make_timestamp(epoch_us(file_mtime)) AS file_mtime,
       CASE WHEN epoch_us(ts) > epoch_us(file_mtime) THEN 'ahead' ELSE 'behind' END AS skew,
       trunc((epoch_us(ts) - epoch_us(file_mtime)) / 1000000)::BIGINT AS seconds
FROM events
WHERE epoch_us(ts) > epoch_us(file_mtime) OR epoch_us(ts) < epoch_us(file_mtime) - 7200000000
"""

LINE_NUMBERS_SQL = """
SELECT file_path, byte_offset,
       (row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1)::BIGINT AS line_no, line
FROM (SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, line FROM log_lines)
"""

INTERVAL_IP_COUNTS_SQL = f"""
WITH {_LOG_CTES}, {_INTERVALS}
SELECT * FROM intervals
"""

SLIDING_IP_COUNTS_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT * FROM sliding
"""

LIFETIME_IP_COUNTS_SQL = f"""
WITH {_LOG_CTES}
SELECT ip, count(*) AS requests FROM events GROUP BY ip
"""

LIFETIME_COUNT_HISTORY_SQL = f"""
WITH {_LOG_CTES}, {_INTERVALS}
SELECT window_end AS tick, ip,
       sum(requests) OVER (PARTITION BY ip ORDER BY window_end)::BIGINT AS requests
FROM intervals
"""

WINDOWED_SUSPECTS_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT * FROM sliding WHERE requests > 40
"""

LIFETIME_SUSPECTS_SQL = f"""
WITH {_LOG_CTES}
SELECT ip, count(*) AS requests FROM events GROUP BY ip HAVING count(*) > 75
"""

_TICKS_3S = """
    bounds AS (SELECT min(epoch(ts)::BIGINT // 3) + 1 AS lo, max(epoch(ts)::BIGINT // 3) + 1 AS hi FROM events),
    ticks AS (SELECT t * 3 AS tick_s FROM bounds, range(lo, hi + 1) AS r(t)),
    per_ip_tick AS (
      SELECT ip, (epoch(ts)::BIGINT // 3 + 1) * 3 AS tick_s, count(*) AS n FROM events GROUP BY ALL),
    running AS (
      SELECT ip, tick_s, sum(n) OVER (PARTITION BY ip ORDER BY tick_s) AS total,
             lead(tick_s) OVER (PARTITION BY ip ORDER BY tick_s) AS next_s
      FROM per_ip_tick)
"""

LIFETIME_SUSPECT_HISTORY_SQL = f"""
WITH {_LOG_CTES}, {_TICKS_3S}
SELECT make_timestamp(t.tick_s * 1000000) AS tick, r.ip, r.total::BIGINT AS requests
FROM running r JOIN ticks t
  ON t.tick_s >= r.tick_s AND (r.next_s IS NULL OR t.tick_s < r.next_s)
WHERE r.total > 75
"""

ATTACK_STATUS_LIFETIME_SQL = f"""
WITH {_LOG_CTES}, {_TICKS_3S},
    crossings AS (SELECT ip, min(tick_s) AS tick_s FROM running WHERE total > 75 GROUP BY ip)
SELECT make_timestamp(t.tick_s * 1000000) AS tick,
       count(c.ip)::BIGINT AS suspects, count(c.ip) > 0 AS under_attack
FROM ticks t LEFT JOIN crossings c ON c.tick_s <= t.tick_s
GROUP BY t.tick_s
"""

ATTACK_STATUS_WINDOWED_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING},
    bounds AS (SELECT epoch(min(window_end))::BIGINT // 9 AS lo, epoch(max(window_end))::BIGINT // 9 AS hi FROM sliding),
    ticks AS (SELECT make_timestamp(k * 9 * 1000000) AS window_end FROM bounds, range(lo, hi + 1) AS r(k)),
    flagged AS (SELECT window_end, count(*) AS n FROM sliding WHERE requests > 40 GROUP BY window_end)
SELECT t.window_end, coalesce(f.n, 0)::BIGINT AS suspects, coalesce(f.n, 0) > 0 AS under_attack
FROM ticks t LEFT JOIN flagged f USING (window_end)
"""

SUSPECT_SUMMARY_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT ip, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS windows_flagged, max(requests) AS peak_requests
FROM sliding WHERE requests > 40 GROUP BY ip
"""

SUSPECT_EPISODES_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING},
    flagged AS (SELECT * FROM sliding WHERE requests > 40),
    marked AS (
      SELECT *, CASE WHEN epoch(window_end) - epoch(lag(window_end) OVER w) = 9 THEN 0 ELSE 1 END AS new_ep
      FROM flagged WINDOW w AS (PARTITION BY ip ORDER BY window_end)),
    numbered AS (SELECT *, sum(new_ep) OVER (PARTITION BY ip ORDER BY window_end) AS ep FROM marked)
SELECT ip, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, max(requests) AS peak_requests
FROM numbered GROUP BY ip, ep
"""

PEAK_WINDOW_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT ip, max(requests) AS peak_requests, arg_min(window_end, (-requests, window_end)) AS peak_window_end
FROM sliding GROUP BY ip
"""

DETECTOR_COMPARISON_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING},
    totals AS (SELECT ip, count(*) AS lifetime_requests FROM events GROUP BY ip),
    peaks AS (SELECT ip, max(requests) AS peak_window_requests FROM sliding GROUP BY ip)
SELECT ip, lifetime_requests, peak_window_requests,
       lifetime_requests > 40 AS flagged_lifetime, peak_window_requests > 40 AS flagged_windowed
FROM totals JOIN peaks USING (ip)
WHERE lifetime_requests > 40 OR peak_window_requests > 40
"""

LIMIT_SWEEP_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING},
    limits AS (SELECT unnest([5, 10, 20, 40, 80, 160, 320, 640, 1280])::BIGINT AS request_limit),
    totals AS (SELECT ip, count(*) AS n FROM events GROUP BY ip)
SELECT request_limit,
       (SELECT count(*) FROM sliding WHERE requests > request_limit) AS windowed_rows,
       (SELECT count(DISTINCT ip) FROM sliding WHERE requests > request_limit) AS windowed_ips,
       (SELECT count(*) FROM totals WHERE n > request_limit) AS lifetime_ips
FROM limits
"""

INTERVAL_TOTALS_SQL = f"""
WITH {_LOG_CTES}
SELECT make_timestamp(epoch(ts)::BIGINT // 3 * 3000000) AS window_start, count(*) AS requests,
       count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       sum(bytes)::BIGINT AS bytes_sent
FROM events GROUP BY 1
"""

HOURLY_SUMMARY_SQL = f"""
WITH {_LOG_CTES}
SELECT make_timestamp(epoch(ts)::BIGINT // 3600 * 3600000000) AS hour, count(*) AS requests,
       count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       sum(bytes)::BIGINT AS bytes_sent
FROM events GROUP BY 1
"""

SOURCE_ENTROPY_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT window_start, window_end, sum(requests)::BIGINT AS requests, count(*) AS distinct_ips,
       CASE WHEN count(*) = 1 THEN 0.0
            ELSE log2(sum(requests)) - sum(requests * log2(requests)) / sum(requests) END AS entropy
FROM sliding GROUP BY window_start, window_end
"""

_EVENT_WINDOWS = """
    event_windows AS (
        SELECT make_timestamp((epoch_us(ts) // 9000000 + k) * 9000000 - 30000000) AS window_start,
               make_timestamp((epoch_us(ts) // 9000000 + k) * 9000000) AS window_end, ip, ts, status
        FROM events, range(1, 5) AS r(k)
        WHERE (epoch_us(ts) // 9000000 + k) * 9000000 - 30000000 <= epoch_us(ts))
"""

STATUS_MIX_SQL = f"""
WITH {_LOG_CTES}, {_EVENT_WINDOWS}
SELECT window_start, window_end, count(*) AS requests,
       avg((status BETWEEN 100 AND 199)::INT) AS share_1xx,
       avg((status BETWEEN 200 AND 299)::INT) AS share_2xx,
       avg((status BETWEEN 300 AND 399)::INT) AS share_3xx,
       avg((status BETWEEN 400 AND 499)::INT) AS share_4xx,
       avg((status BETWEEN 500 AND 599)::INT) AS share_5xx,
       avg((status NOT BETWEEN 100 AND 599)::INT) AS share_other,
       avg((status = 429)::INT) AS share_429,
       avg((status = 503)::INT) AS share_503
FROM event_windows GROUP BY ALL
"""

NEW_SOURCES_SQL = f"""
WITH {_LOG_CTES}, {_EVENT_WINDOWS},
    firsts AS (SELECT ip, min(ts) AS first_ts FROM events GROUP BY ip)
SELECT window_start, window_end, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       count(DISTINCT ip) FILTER (WHERE ts = first_ts) AS new_ips,
       count(DISTINCT ip) FILTER (WHERE ts = first_ts) / count(DISTINCT ip) AS new_share
FROM event_windows JOIN firsts USING (ip) GROUP BY ALL
"""

ERROR_RESPONSES_SQL = f"""
WITH {_LOG_CTES},
    w AS (SELECT ip, status, (epoch(ts)::BIGINT // 9 + k) * 9 AS e_s, epoch(ts)::BIGINT AS s
          FROM events, range(1, 5) AS r(k))
SELECT make_timestamp((e_s - 30) * 1000000) AS window_start, make_timestamp(e_s * 1000000) AS window_end, ip,
       count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_share
FROM w WHERE e_s - 30 <= s
GROUP BY e_s, ip
HAVING count(*) > 20 AND count(*) FILTER (WHERE status >= 400) / count(*) > 0.5
"""

TRAFFIC_UPTICKS_SQL = f"""
WITH {_LOG_CTES},
    totals AS (SELECT epoch(ts)::BIGINT // 3 AS b, count(*) AS requests FROM events GROUP BY 1),
    scored AS (
      SELECT t.b, t.requests,
             coalesce((SELECT sum(p.requests) FROM totals p WHERE p.b >= t.b - 100 AND p.b < t.b), 0) / 100.0 AS baseline
      FROM totals t)
SELECT make_timestamp(b * 3000000) AS window_start, requests, baseline,
       requests > 3 * baseline AND requests > 30 AS uptick
FROM scored
"""

_GROUP_FLOODS = """
    w AS (SELECT {key} AS k, ip, (epoch(ts)::BIGINT // 9 + j) * 9 AS e_s, epoch(ts)::BIGINT AS s
          FROM {src}, range(1, 5) AS r(j))
SELECT make_timestamp((e_s - 30) * 1000000) AS window_start, make_timestamp(e_s * 1000000) AS window_end,
       k AS {name}, count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM w WHERE e_s - 30 <= s
GROUP BY e_s, k HAVING count(*) > 200
"""

SUBNET_FLOODS_SQL = f"""
WITH {_LOG_CTES},
    v4 AS (SELECT * FROM events
           WHERE regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){{3}}')),
""" + _GROUP_FLOODS.format(
    key="regexp_extract(ip, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) || '.0/24'", src="v4", name="subnet"
)

AGENT_FLOODS_SQL = f"""
WITH {_LOG_CTES},
""" + _GROUP_FLOODS.format(key="user_agent", src="events", name="user_agent")

_TOPIC_CTES = """
    delivered AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'weblog.access'),
    delivered_lines AS (
      SELECT partition, "offset", timestamp,
             CASE WHEN value IS NOT NULL THEN decode(value, 'replace') END AS line FROM delivered)
"""

TOPIC_EVENTS_SQL = f"""
WITH {_TOPIC_CTES}, {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")}
SELECT partition, "offset", make_timestamp(epoch_us(timestamp)) AS arrival,
       ip, ts, tz_offset, request, status, bytes, user_agent
FROM tparsed WHERE reason IS NULL
"""

ALL_SOURCES_WINDOWED_SQL = f"""
WITH {_LOG_CTES}, {_TOPIC_CTES},
    {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")},
    both_feeds AS (SELECT ip, ts FROM events UNION ALL SELECT ip, ts FROM tparsed WHERE reason IS NULL),
    w AS (SELECT ip, (epoch(ts)::BIGINT // 9 + k) * 9 AS e_s, epoch(ts)::BIGINT AS s
          FROM both_feeds, range(1, 5) AS r(k))
SELECT make_timestamp((e_s - 30) * 1000000) AS window_start, make_timestamp(e_s * 1000000) AS window_end,
       ip, count(*) AS requests
FROM w WHERE e_s - 30 <= s GROUP BY e_s, ip HAVING count(*) > 40
"""

ARRIVAL_VS_EVENT_SQL = f"""
WITH {_TOPIC_CTES},
    {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")},
    ev AS (SELECT ip, ts, epoch_us(timestamp) AS arr_us FROM tparsed WHERE reason IS NULL),
    by_event AS (
      SELECT (epoch(ts)::BIGINT // 9 + k) * 9 * 1000000 AS e_us, ip, count(*) AS n
      FROM ev, range(1, 5) AS r(k)
      WHERE (epoch(ts)::BIGINT // 9 + k) * 9 - 30 <= epoch(ts)::BIGINT GROUP BY ALL),
    by_arrival AS (
      SELECT (arr_us // 9000000 + k) * 9000000 AS e_us, ip, count(*) AS n
      FROM ev, range(1, 5) AS r(k)
      WHERE (arr_us // 9000000 + k) * 9000000 - 30000000 <= arr_us GROUP BY ALL)
SELECT make_timestamp(e_us) AS window_end, ip,
       coalesce(a.n, 0) AS arrival_requests, coalesce(e.n, 0) AS event_requests,
       coalesce(a.n, 0) > 40 AS by_arrival, coalesce(e.n, 0) > 40 AS by_event
FROM by_arrival a FULL OUTER JOIN by_event e USING (e_us, ip)
WHERE coalesce(a.n, 0) > 40 OR coalesce(e.n, 0) > 40
"""

WINDOWED_SUSPECT_TICKS_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT DISTINCT window_end, ip FROM sliding WHERE requests > 40
"""

WINDOWED_SUSPECT_IPS_SQL = f"""
WITH {_LOG_CTES}, {_SLIDING}
SELECT DISTINCT ip FROM sliding WHERE requests > 40
"""

LOADED_EVENTS_SQL = f"""
WITH {_LOG_CTES}
SELECT file_path, byte_offset, ip, ts, tz_offset, request, status, bytes, user_agent,
       CAST(ts AS DATE) AS event_date
FROM events
"""

# Streams over log files take one file per micro-batch in (mtime, path)
# order; the batch id is that rank. The watermark before batch b is the
# largest event second of earlier batches minus 30 s.
_FILE_BATCHES = """
    files AS (SELECT file_path, row_number() OVER (ORDER BY file_mtime, file_path) - 1 AS b
              FROM (SELECT DISTINCT file_path, file_mtime FROM log_lines)),
    ev AS (SELECT e.ip, e.ts, epoch(e.ts)::BIGINT AS s, f.b FROM events e JOIN files f USING (file_path)),
    bmax AS (SELECT b, max(s) AS mx FROM ev GROUP BY b),
    wm AS (SELECT f.b, (SELECT max(mx) FROM bmax WHERE bmax.b < f.b) - 30 AS wm FROM files f),
    pairs AS (
      SELECT ev.ip, ev.b, ev.s, (ev.s // 9 + k) * 9 AS e_s, wm.wm
      FROM ev JOIN wm USING (b), range(1, 5) AS r(k)
      WHERE (ev.s // 9 + k) * 9 - 30 <= ev.s)
"""

LATE_ROWS_SQL = f"""
WITH {_LOG_CTES}, {_FILE_BATCHES}
SELECT f.b AS batch_id, f.file_path,
       (SELECT count(*) FROM ev WHERE ev.b = f.b) AS events,
       (SELECT count(*) FROM pairs p WHERE p.b = f.b AND p.wm IS NOT NULL AND p.e_s <= p.wm) AS dropped
FROM files f
"""

WINDOWED_APPEND_SQL = f"""
WITH {_LOG_CTES}, {_FILE_BATCHES},
    final_wm AS (SELECT max(s) - 30 AS w FROM ev)
SELECT make_timestamp((e_s - 30) * 1000000) AS window_start, make_timestamp(e_s * 1000000) AS window_end,
       ip, count(*) AS requests
FROM pairs, final_wm
WHERE (wm IS NULL OR e_s > wm) AND e_s <= final_wm.w
GROUP BY e_s, ip HAVING count(*) > 40
"""

LIFETIME_UPDATES_SQL = f"""
WITH {_LOG_CTES}, {_FILE_BATCHES},
    per AS (SELECT b, ip, count(*) AS n FROM ev GROUP BY b, ip),
    run AS (SELECT b, ip, sum(n) OVER (PARTITION BY ip ORDER BY b) AS total FROM per)
SELECT b AS batch_id, ip, total::BIGINT AS requests FROM run WHERE total > 75
"""

WINDOWED_UPDATES_SQL = f"""
WITH {_LOG_CTES}, {_FILE_BATCHES},
    timed AS (SELECT b, ip, epoch_us(ts) AS us FROM ev),
    per AS (
      SELECT b, ip, us // 9000000 + k AS tick, count(*) AS n
      FROM timed, range(1, 5) AS r(k)
      WHERE (us // 9000000 + k) * 9000000 - 30000000 <= us GROUP BY ALL),
    run AS (SELECT b, ip, tick, sum(n) OVER (PARTITION BY ip, tick ORDER BY b) AS total FROM per)
SELECT b AS batch_id, make_timestamp(tick * 9000000 - 30000000) AS window_start,
       make_timestamp(tick * 9000000) AS window_end, ip, total::BIGINT AS requests
FROM run WHERE total > 40
"""

INCIDENT_EVIDENCE_SQL = f"""
WITH {_LOG_CTES},
    episodes AS ({SUSPECT_EPISODES_SQL}),
    inside AS (
      SELECT p.ip, episode_start, episode_end, request, status, bytes, user_agent
      FROM episodes p JOIN events e ON e.ip = p.ip AND e.ts >= episode_start AND e.ts < episode_end),
    often AS (SELECT ip, episode_start, request, count(*) AS n FROM inside GROUP BY ALL),
    top AS (SELECT ip, episode_start, first(request ORDER BY n DESC, request) AS top_request FROM often GROUP BY ALL)
SELECT ip, episode_start, episode_end, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       sum(bytes::DECIMAL(38, 0)) AS bytes_sent, count(DISTINCT request) AS distinct_requests,
       count(DISTINCT user_agent) AS distinct_agents, any_value(top_request) AS top_request
FROM inside JOIN top USING (ip, episode_start) GROUP BY ip, episode_start, episode_end
"""

LIFETIME_TOTALS_MERGE_SQL = f"""
WITH {_LOG_CTES}, {_FILE_BATCHES}
SELECT ip, count(*) AS requests, min(ts) AS first_seen, max(ts) AS last_seen, max(b) AS last_batch
FROM ev GROUP BY ip
"""

WINDOWED_ARRIVAL_SQL = f"""
WITH {_TOPIC_CTES},
    {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")},
    ev AS (SELECT ip, epoch_us(timestamp) AS arr_us FROM tparsed WHERE reason IS NULL)
SELECT make_timestamp((arr_us // 9000000 + k) * 9000000 - 30000000) AS window_start,
       make_timestamp((arr_us // 9000000 + k) * 9000000) AS window_end, ip, count(*) AS requests
FROM ev, range(1, 5) AS r(k)
WHERE (arr_us // 9000000 + k) * 9000000 - 30000000 <= arr_us
GROUP BY ALL HAVING count(*) > 40
"""

LIVE_ATTACK_STATUS_SQL = f"""
WITH {_TOPIC_CTES},
    {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")},
    ev AS (SELECT ip, epoch_us(timestamp) AS us FROM tparsed WHERE reason IS NULL),
    counts AS (
      SELECT us // 9000000 + k AS tick, ip, count(*) AS n FROM ev, range(1, 5) AS r(k)
      WHERE (us // 9000000 + k) * 9000000 - 30000000 <= us GROUP BY ALL),
    bounds AS (SELECT min(tick) AS lo, max(tick) AS hi FROM counts),
    ticks AS (SELECT k AS tick FROM bounds, range(lo, hi + 1) AS r(k)),
    flagged AS (SELECT tick, count(*) AS n FROM counts WHERE n > 40 GROUP BY tick)
SELECT make_timestamp(t.tick * 9000000) AS window_end, coalesce(f.n, 0)::BIGINT AS suspects, coalesce(f.n, 0) > 0 AS under_attack
FROM ticks t LEFT JOIN flagged f USING (tick)
"""

CONFIGURED_RUNS_SQL = f"""
WITH {_TOPIC_CTES},
    {parse_ctes("delivered_lines", "line", 'partition, "offset", timestamp', "tparsed")},
    ev AS (SELECT ip, epoch_us(ts) AS ts_us, epoch_us(timestamp) AS arr_us FROM tparsed WHERE reason IS NULL),
    runs AS (
      SELECT * REPLACE (coalesce(window_seconds, 30) AS window_seconds, coalesce(slide_seconds, 9) AS slide_seconds,
                        coalesce(clock, 'arrival') AS clock)
      FROM detector_settings WHERE enabled),
    lifetime AS (
      SELECT r.detector_id, NULL::TIMESTAMP AS window_start, NULL::TIMESTAMP AS window_end, ev.ip, count(*) AS requests
      FROM runs r, ev
      WHERE lower(trim(r.kind)) = 'lifetime' AND r.topic = 'weblog.access'
      GROUP BY r.detector_id, r.request_limit, ev.ip HAVING count(*) > r.request_limit),
    expanded AS (
      SELECT r.detector_id, r.request_limit, r.window_seconds * 1000000 AS len, ev.ip, e_us,
             CASE WHEN lower(r.clock) = 'arrival' THEN ev.arr_us ELSE ev.ts_us END AS t_us
      FROM runs r, ev,
           range(1, CAST(ceil(r.window_seconds / r.slide_seconds) AS BIGINT) + 2) AS k(j),
           LATERAL (SELECT ((CASE WHEN lower(r.clock) = 'arrival' THEN ev.arr_us ELSE ev.ts_us END)
                            // (r.slide_seconds * 1000000) + j) * r.slide_seconds * 1000000 AS e_us)
      WHERE lower(trim(r.kind)) = 'windowed' AND r.topic = 'weblog.access'),
    windowed AS (
      SELECT detector_id, make_timestamp(e_us - len) AS window_start, make_timestamp(e_us) AS window_end,
             ip, count(*) AS requests
      FROM expanded WHERE e_us - len <= t_us
      GROUP BY detector_id, request_limit, len, e_us, ip HAVING count(*) > request_limit)
SELECT * FROM lifetime UNION ALL SELECT * FROM windowed
"""
