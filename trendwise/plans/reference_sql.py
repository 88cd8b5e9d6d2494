"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is an independent formulation, run over the landed tables
registered as views under their names, and compared with the Spark job in
the tests. They use a different method where one exists (a self-join on the
previous window instead of double-width panes, ``count(DISTINCT)`` instead
of two-step counting), and epoch arithmetic for window bounds.
"""

from __future__ import annotations

# Rule white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\v\\f\\r]"
_NWS = "[^ \\t\\n\\v\\f\\r]"


def _jlower(x: str) -> str:
    """Lower-casing as the JVM does it: dotted capital I gives i + combining dot,
    and a capital sigma ending a word gives the final form."""
    return (f"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
            f"'(\\p{{L}}\\p{{M}}*)Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))")


POSTS_CTE = """
posts AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY uri ORDER BY created_at ASC NULLS LAST,
           author_did ASC NULLS LAST, text ASC NULLS LAST, seq, ingested_at) AS rn_
    FROM post_feed) WHERE rn_ = 1
)"""

STOPS_CTE = f"""
stops AS (
  SELECT DISTINCT lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS w FROM stopwords
)"""

TOKENS_CTE = f"""
toks AS (
  SELECT uri, author_did, created_at,
         unnest(t) AS tok, unnest(range(0, len(t))) AS position
  FROM (SELECT uri, author_did, created_at,
               regexp_extract_all(
                 regexp_replace(text, 'https?://{_NWS}*|{_NWS}*@{_NWS}*', ' ', 'g'),
                 '[\\p{{L}}\\p{{M}}\\p{{N}}_]+') AS t
        FROM posts WHERE text IS NOT NULL)
),
passed AS (
  SELECT *, {_jlower('tok')} AS ltok,
         length(tok) >= 3 AND regexp_matches(tok, '\\p{{L}}')
           AND {_jlower('tok')} NOT IN (SELECT w FROM stops) AS ok
  FROM toks
),
occ AS (
  SELECT uri, position::BIGINT AS position, author_did, created_at,
         tok AS keyword, ltok AS normalized_keyword
  FROM passed WHERE ok
)"""

EXTRACT_KEYWORDS = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}
SELECT uri, position, author_did, created_at, keyword, normalized_keyword FROM occ
"""


def _window_counts(size_us: int, slide_us: int) -> str:
    k = size_us // slide_us
    return f"""
win AS (
  SELECT o.*, (epoch_us(created_at) // {slide_us} - j) * {slide_us} AS ws
  FROM occ o, range(0, {k}) r(j) WHERE created_at IS NOT NULL
),
counts AS (
  SELECT ws, normalized_keyword, count(*) AS c, count(DISTINCT author_did) AS ua,
         min(keyword) AS kw
  FROM win GROUP BY ws, normalized_keyword
)"""


KEYWORD_COUNTS = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)}
SELECT kw AS keyword, c AS count, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       ua AS unique_authors, normalized_keyword
FROM counts
"""

KEYWORD_COUNTS_TUMBLING = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(3_600_000_000, 3_600_000_000)}
SELECT kw AS keyword, c AS count, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 3600000000) AT TIME ZONE 'UTC' AS window_end,
       ua AS unique_authors, normalized_keyword
FROM counts
"""

UNIQUE_AUTHORS = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)}
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       normalized_keyword, ua AS unique_authors
FROM counts
"""


def _scored(size_us: int) -> str:
    return f"""
scored AS (
  SELECT a.ws, a.normalized_keyword, a.c, coalesce(b.c, 0) AS p, a.ua,
         100.0 * (a.c - coalesce(b.c, 0)) / greatest(coalesce(b.c, 0), 1)::DOUBLE AS growth,
         CASE WHEN a.c > coalesce(b.c, 0) THEN (a.c - coalesce(b.c, 0))::DOUBLE ELSE 0.0 END AS d
  FROM counts a LEFT JOIN counts b
    ON b.normalized_keyword = a.normalized_keyword AND b.ws = a.ws - {size_us}
),
conf AS (
  SELECT *, d * d / (d * d + c::DOUBLE + p::DOUBLE) AS confidence FROM scored
)"""


GROWTH_RATE = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)},
{_scored(600_000_000)}
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       normalized_keyword, c AS count, p AS previous_count, growth AS growth_rate
FROM scored
"""

CONFIDENCE_SCORE = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)},
{_scored(600_000_000)}
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, normalized_keyword,
       c AS count, p AS previous_count, confidence AS confidence_score
FROM conf
"""


def _alerts(size_us: int, slide_us: int, cov_lo_us: int, cov_hi_us: int,
            coverage: bool = True) -> str:
    cov = (f"AND ws - {size_us} >= {cov_lo_us} AND ws + {size_us} <= {cov_hi_us}"
           if coverage else "")
    return f"""
{_window_counts(size_us, slide_us)}, {_scored(size_us)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY confidence DESC, growth DESC,
                                c DESC, normalized_keyword ASC) AS rnk
  FROM conf
  WHERE c >= 5 AND ua >= 3 AND growth >= 50 AND confidence >= 0.8 {cov}
),
top AS (SELECT * FROM ranked WHERE rnk <= 10),
hits AS (
  SELECT DISTINCT w.ws, w.normalized_keyword, w.uri, w.created_at
  FROM win w JOIN top t ON t.ws = w.ws AND t.normalized_keyword = w.normalized_keyword
),
samples AS (
  SELECT ws, normalized_keyword, list(uri ORDER BY created_at, uri)[1:3] AS sample_posts
  FROM hits GROUP BY ws, normalized_keyword
)"""


_ALERT_SELECT = """
SELECT t.normalized_keyword AS keyword, t.c AS frequency, t.growth AS growth_rate,
       t.confidence AS confidence_score,
       make_timestamp(t.ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(t.ws + {size}) AT TIME ZONE 'UTC' AS window_end,
       s.sample_posts, t.ua AS unique_authors, t.rnk AS rank
FROM top t JOIN samples s USING (ws, normalized_keyword)
"""

# Coverage of the feed: 2026-03-02T00:00Z to 2026-03-16T00:00Z, in epoch microseconds.
_COV_LO, _COV_HI = 1_772_409_600_000_000, 1_773_619_200_000_000

DETECT_TRENDS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
                 f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                 + _ALERT_SELECT.format(size=600_000_000))

DETECT_TRENDS_DAILY = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
                       f"{_alerts(86_400_000_000, 21_600_000_000, _COV_LO, _COV_HI)}"
                       + _ALERT_SELECT.format(size=86_400_000_000))

SAMPLE_POSTS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
                f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                """
SELECT make_timestamp(t.ws) AT TIME ZONE 'UTC' AS window_start,
       t.normalized_keyword AS keyword, s.sample_posts
FROM top t JOIN samples s USING (ws, normalized_keyword)
""")

RANK_TRENDS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
               f"{_alerts(600_000_000, 300_000_000, 0, 0, coverage=False)}"
               """
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       normalized_keyword AS keyword, c AS frequency, growth AS growth_rate,
       confidence AS confidence_score, ua AS unique_authors, rnk AS rank
FROM top
""")


_POST_COLS = "uri, author_did, text, created_at, language, reply_to, mentions, hashtags"

CONFORM_POSTS = """
SELECT uri, author_did, text, created_at, language, reply_to,
       coalesce(mentions, []::VARCHAR[]) AS mentions, coalesce(hashtags, []::VARCHAR[]) AS hashtags
FROM post_feed
"""

INGEST_POSTS = f"SELECT {_POST_COLS}, seq, ingested_at FROM post_feed"

DEDUPE_POSTS = f"WITH {POSTS_CTE} SELECT {_POST_COLS}, seq, ingested_at FROM posts"

QUARANTINE_BAD_CLOCKS = f"""
SELECT {_POST_COLS}, seq, ingested_at,
       CASE WHEN created_at IS NULL THEN 'null_time' ELSE 'future_time' END AS reason
FROM post_feed
WHERE created_at IS NULL OR created_at > ingested_at + INTERVAL 5 MINUTE
"""

_HASHTAGS = ("list_filter(regexp_extract_all(coalesce(text, ''), "
             f"'(?:^|{_WS})#([\\p{{L}}\\p{{M}}\\p{{N}}_]+)', 1), "
             "lambda x, i: list_position(regexp_extract_all(coalesce(text, ''), "
             f"'(?:^|{_WS})#([\\p{{L}}\\p{{M}}\\p{{N}}_]+)', 1), x) = i)")

EXTRACT_HASHTAGS = f"WITH {POSTS_CTE} SELECT uri, {_HASHTAGS} AS hashtags FROM posts"

CURRENT_HANDLES_CTE = f"""
lookup AS (
  SELECT handle, did, updated_at FROM (
    SELECT lower(regexp_replace(handle, '^{_WS}+|{_WS}+$', '', 'g')) AS handle, did, updated_at,
           row_number() OVER (PARTITION BY lower(regexp_replace(handle, '^{_WS}+|{_WS}+$', '', 'g'))
                              ORDER BY updated_at DESC, did ASC) AS rn_
    FROM handles) WHERE rn_ = 1
)"""

CURRENT_HANDLES = f"WITH {CURRENT_HANDLES_CTE} SELECT handle, did, updated_at FROM lookup"

MENTIONS_CTE = f"""
named AS (
  SELECT uri, lower(unnest(regexp_extract_all(coalesce(text, ''),
         '(?:^|{_WS})@([A-Za-z0-9.-]*[A-Za-z0-9])', 1))) AS handle
  FROM posts
),
resolved AS (
  SELECT n.uri, l.did FROM named n JOIN lookup l USING (handle)
  UNION ALL
  SELECT uri, unnest(mentions) AS did FROM posts
),
mention_lists AS (
  SELECT p.uri, coalesce(list_sort(list_distinct(list(r.did) FILTER (WHERE r.did IS NOT NULL))),
                         []::VARCHAR[]) AS mentions
  FROM posts p LEFT JOIN resolved r USING (uri) GROUP BY p.uri
)"""

EXTRACT_MENTIONS = (f"WITH {POSTS_CTE}, {CURRENT_HANDLES_CTE}, {MENTIONS_CTE} "
                    "SELECT uri, mentions FROM mention_lists")

LANGUAGE_CTE = f"""
profiles AS (
  SELECT DISTINCT lang, lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS w FROM stopwords
),
post_words AS (
  SELECT DISTINCT uri, {_jlower('w0')} AS w FROM (
    SELECT uri, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{M}}\\p{{N}}_]+')) AS w0
    FROM posts WHERE text IS NOT NULL)
),
lang_scores AS (
  SELECT uri, lang, count(*) AS s FROM post_words JOIN profiles USING (w) GROUP BY uri, lang
),
guess AS (
  SELECT uri, lang FROM (
    SELECT uri, lang, row_number() OVER (PARTITION BY uri ORDER BY s DESC, lang ASC) AS rn_
    FROM lang_scores) WHERE rn_ = 1
)"""

DETECT_LANGUAGE = (f"WITH {POSTS_CTE}, {LANGUAGE_CTE} "
                   "SELECT p.uri, coalesce(p.language, g.lang) AS language "
                   "FROM posts p LEFT JOIN guess g USING (uri)")

ENRICH_POSTS = (f"WITH {POSTS_CTE}, {CURRENT_HANDLES_CTE}, {MENTIONS_CTE}, {LANGUAGE_CTE} "
                f"""
SELECT p.uri, p.author_did, p.text, p.created_at, coalesce(p.language, g.lang) AS language,
       p.reply_to, m.mentions, {_HASHTAGS.replace('coalesce(text', 'coalesce(p.text')} AS hashtags
FROM posts p LEFT JOIN guess g USING (uri) JOIN mention_lists m USING (uri)
""")

EXTRACT_PHRASES = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}
SELECT a.uri, a.position::BIGINT AS position, a.author_did, a.created_at,
       a.tok || ' ' || b.tok AS keyword, {_jlower("a.tok || ' ' || b.tok")} AS normalized_keyword
FROM passed a JOIN passed b ON b.uri = a.uri AND b.position = a.position + 1
WHERE a.ok AND b.ok
"""

NORMALIZE_KEYWORDS = f"""
SELECT keyword, nk AS normalized_keyword FROM (
  SELECT DISTINCT keyword,
         regexp_replace({_jlower(f"regexp_replace(keyword, '^(#|{_WS})+|{_WS}+$', '', 'g')")},
                        '{_WS}+', ' ', 'g') AS nk
  FROM count_records WHERE keyword IS NOT NULL)
WHERE length(nk) > 0
"""

_COUNT_RULE = """CASE
  WHEN NOT coalesce(count >= 0, false) THEN 'K1'
  WHEN NOT coalesce(unique_authors >= 0, false) THEN 'K2'
  WHEN NOT coalesce(window_start < window_end, false) THEN 'K3'
  WHEN normalized_keyword IS NULL OR normalized_keyword = '' THEN 'K4' END"""

_ALERT_RULE = """CASE
  WHEN NOT coalesce(frequency >= 0, false) THEN 'T1'
  WHEN NOT coalesce(confidence_score >= 0 AND confidence_score <= 1
                    AND lower(confidence_score::VARCHAR) NOT LIKE '%nan%', false) THEN 'T2'
  WHEN NOT coalesce(unique_authors >= 0, false) THEN 'T3'
  WHEN NOT coalesce(rank >= 1, false) THEN 'T4'
  WHEN NOT coalesce(window_start < window_end, false) THEN 'T5' END"""

VALIDATE_KEYWORD_COUNTS = f"SELECT *, {_COUNT_RULE} AS violation FROM count_records"

VALIDATE_TREND_ALERTS = f"SELECT *, {_ALERT_RULE} AS violation FROM alert_records"

ARCHIVE_QUALITY_REPORT = f"""
SELECT table_name, outcome, count(*) AS rows FROM (
  SELECT 'count_records' AS table_name, coalesce({_COUNT_RULE}, 'valid') AS outcome FROM count_records
  UNION ALL
  SELECT 'alert_records', coalesce({_ALERT_RULE}, 'valid') FROM alert_records)
GROUP BY table_name, outcome
"""

TREND_HISTORY = f"""
WITH valid AS (SELECT DISTINCT * FROM alert_records WHERE {_ALERT_RULE} IS NULL)
SELECT keyword, count(DISTINCT (window_start, window_end)) AS alerts,
       min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       min(rank) AS best_rank, max(frequency) AS peak_frequency,
       max(CASE WHEN lower(growth_rate::VARCHAR) NOT LIKE '%nan%' THEN growth_rate END) AS max_growth_rate
FROM valid GROUP BY keyword
"""

DEDUPE_MESSAGES = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value
                               ORDER BY "timestamp", partition, "offset") AS rn_
  FROM post_messages WHERE key IS NOT NULL) WHERE rn_ = 1
UNION ALL
SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM post_messages WHERE key IS NULL
"""

RECONCILE_ARCHIVED_COUNTS = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE},
arch AS (SELECT DISTINCT * FROM count_records WHERE {_COUNT_RULE} IS NULL),
win AS (SELECT DISTINCT window_start, window_end, normalized_keyword FROM arch),
rec AS (
  SELECT w.window_start, w.window_end, w.normalized_keyword,
         count(o.uri) AS rc, count(DISTINCT o.author_did) AS ra
  FROM win w LEFT JOIN occ o ON o.normalized_keyword = w.normalized_keyword
       AND o.created_at >= w.window_start AND o.created_at < w.window_end
  GROUP BY w.window_start, w.window_end, w.normalized_keyword
)
SELECT a.window_start, a.window_end, a.normalized_keyword, a.keyword,
       a.count AS archived_count, a.unique_authors AS archived_authors,
       r.rc AS recomputed_count, r.ra AS recomputed_authors,
       a.count = r.rc AND a.unique_authors = r.ra AS matches
FROM arch a JOIN rec r USING (window_start, window_end, normalized_keyword)
"""

MERGE_COUNTS_INTO_ARCHIVE = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)},
fresh AS (
  SELECT kw AS keyword, c AS count, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
         make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
         ua AS unique_authors, normalized_keyword
  FROM counts
),
target AS (SELECT DISTINCT * FROM count_records WHERE {_COUNT_RULE} IS NULL),
best AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, window_end, normalized_keyword
                                 ORDER BY count DESC, unique_authors DESC, keyword ASC) AS rn_
    FROM target) WHERE rn_ = 1
)
SELECT * FROM fresh
UNION ALL
SELECT b.* FROM best b WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.window_start = b.window_start AND f.window_end = b.window_end
    AND f.normalized_keyword = b.normalized_keyword)
"""

_JSON_STR = "('VARCHAR', 'NULL')"
_JSON_LIST_OK = ("(json_type(v, '$.{f}') IS NULL OR json_type(v, '$.{f}') = 'NULL' OR "
                 "(json_type(v, '$.{f}') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                 "json_type(v, '$.{f}[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)))")

CONSUME_POSTS = f"""
WITH m AS (
  SELECT *, try(decode(value)) AS raw_ FROM post_messages
),
j AS (
  SELECT *, CASE WHEN raw_ IS NOT NULL AND json_valid(raw_) AND json_type(raw_) = 'OBJECT'
                 THEN raw_::JSON END AS v
  FROM m
),
typed AS (
  SELECT *,
    (json_type(v, '$.uri') IS NULL OR json_type(v, '$.uri') = 'NULL'
     OR json_type(v, '$.author_did') IS NULL OR json_type(v, '$.author_did') = 'NULL'
     OR json_type(v, '$.created_at') IS NULL OR json_type(v, '$.created_at') = 'NULL') AS missing_,
    (coalesce(json_type(v, '$.uri'), 'NULL') NOT IN {_JSON_STR}
     OR coalesce(json_type(v, '$.author_did'), 'NULL') NOT IN {_JSON_STR}
     OR coalesce(json_type(v, '$.created_at'), 'NULL') NOT IN {_JSON_STR}
     OR coalesce(json_type(v, '$.text'), 'NULL') NOT IN {_JSON_STR}
     OR coalesce(json_type(v, '$.language'), 'NULL') NOT IN {_JSON_STR}
     OR coalesce(json_type(v, '$.reply_to'), 'NULL') NOT IN {_JSON_STR}
     OR NOT {_JSON_LIST_OK.format(f='mentions')}
     OR NOT {_JSON_LIST_OK.format(f='hashtags')}) AS bad_type_,
    CASE WHEN regexp_matches(json_extract_string(v, '$.created_at'),
              '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})$')
         THEN try_cast(json_extract_string(v, '$.created_at') AS TIMESTAMPTZ) END AS ts_
  FROM j
)
SELECT json_extract_string(v, '$.uri') AS uri, json_extract_string(v, '$.author_did') AS author_did,
       json_extract_string(v, '$.text') AS text, ts_ AS created_at,
       json_extract_string(v, '$.language') AS language,
       json_extract_string(v, '$.reply_to') AS reply_to,
       coalesce(CAST(json_extract(v, '$.mentions') AS VARCHAR[]), []::VARCHAR[]) AS mentions,
       coalesce(CAST(json_extract(v, '$.hashtags') AS VARCHAR[]), []::VARCHAR[]) AS hashtags,
       partition, "offset"
FROM typed
WHERE value IS NOT NULL AND v IS NOT NULL AND NOT missing_ AND NOT bad_type_ AND ts_ IS NOT NULL
"""


_CLEAN = """
SELECT DISTINCT metric, job, instance, ts, value FROM metric_samples WHERE lower(value::VARCHAR) NOT LIKE '%nan%'"""

COUNTER_RATE = f"""
WITH s AS ({_CLEAN} AND suffix(metric, '_total')),
d AS (
  SELECT *, lag(ts) OVER w AS prev_ts,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS delta
  FROM s WINDOW w AS (PARTITION BY metric, job, instance ORDER BY ts)
)
SELECT a.metric, a.job, a.instance, a.ts, a.value,
       CASE WHEN count(*) >= 2 THEN
         coalesce(sum(CASE WHEN b.prev_ts >= a.ts - INTERVAL 5 MINUTE THEN b.delta END), 0.0)
         / ((epoch_us(a.ts) - epoch_us(min(b.ts))) / 1e6) END AS rate
FROM d a JOIN d b ON b.metric = a.metric AND b.job = a.job AND b.instance = a.instance
     AND b.ts >= a.ts - INTERVAL 5 MINUTE AND b.ts <= a.ts
GROUP BY a.metric, a.job, a.instance, a.ts, a.value
"""

GAUGE_SERIES = f"""
WITH s AS ({_CLEAN} AND metric <> 'up' AND NOT suffix(metric, '_total')),
st AS (SELECT *, make_timestamp(epoch_us(ts) // 300000000 * 300000000) AT TIME ZONE 'UTC' AS step_start FROM s)
SELECT metric, job, instance, step_start, max(ts) AS ts, arg_max(value, ts) AS value,
       count(DISTINCT ts) AS samples
FROM st GROUP BY metric, job, instance, step_start
"""

_HOURS = """
hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                TIMESTAMPTZ '2026-03-16 00:00:00+00', INTERVAL 1 HOUR)) AS as_of
)"""

_MINUTES_OF = """
minutes AS (
  SELECT DISTINCT make_timestamp(m * 60000000) AT TIME ZONE 'UTC' AS as_of FROM (
    SELECT unnest(generate_series(epoch_us(ts) // 60000000, epoch_us(ts) // 60000000 + 5)) AS m
    FROM s)
)"""

SERVICE_HEALTH = f"""
WITH s AS ({_CLEAN} AND metric = 'up'
           AND regexp_full_match(job, 'kafka|flink.*|redis|minio|feed-producer|trend-processor')),
{_HOURS}
SELECT h.as_of, s.job, s.instance, max(s.ts) AS ts, arg_max(s.value, s.ts) AS value,
       CASE WHEN arg_max(s.value, s.ts) < 1 THEN 'red' ELSE 'green' END AS status
FROM hours h JOIN s ON s.ts > h.as_of - INTERVAL 5 MINUTE AND s.ts <= h.as_of
GROUP BY h.as_of, s.job, s.instance
"""

REDIS_MEMORY_USAGE = f"""
WITH s AS ({_CLEAN} AND metric = 'redis_memory_used_bytes'), {_MINUTES_OF}
SELECT m.as_of, s.job, s.instance, arg_max(s.value, s.ts) AS bytes
FROM minutes m JOIN s ON s.ts > m.as_of - INTERVAL 5 MINUTE AND s.ts <= m.as_of
GROUP BY m.as_of, s.job, s.instance
"""

_RUNNING = f"""
s AS ({_CLEAN} AND metric = 'flink_jobmanager_numRunningJobs'), {_HOURS},
per_series AS (
  SELECT h.as_of, s.job, s.instance, arg_max(s.value, s.ts) AS value
  FROM hours h JOIN s ON s.ts > h.as_of - INTERVAL 5 MINUTE AND s.ts <= h.as_of
  GROUP BY h.as_of, s.job, s.instance
)"""

FLINK_RUNNING_JOBS = f"""
WITH {_RUNNING}
SELECT as_of, count(*) AS reporting, sum(value) AS running_jobs FROM per_series GROUP BY as_of
"""

_KAFKA_RATE = """
d AS (
  SELECT *, lag(ts) OVER w AS prev_ts,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS delta
  FROM s WINDOW w AS (PARTITION BY job, instance ORDER BY ts)
),
rates AS (
  SELECT i.as_of, d.job, d.instance,
         coalesce(sum(CASE WHEN d.prev_ts > i.as_of - INTERVAL 5 MINUTE THEN d.delta END), 0.0)
         / ((epoch_us(max(d.ts)) - epoch_us(min(d.ts))) / 1e6) AS rate
  FROM {instants} i JOIN d ON d.ts > i.as_of - INTERVAL 5 MINUTE AND d.ts <= i.as_of
  GROUP BY i.as_of, d.job, d.instance HAVING count(*) >= 2
)"""

KAFKA_MESSAGE_RATE = f"""
WITH s AS ({_CLEAN} AND metric = 'kafka_server_brokertopicmetrics_messagesinpersec_total'),
{_MINUTES_OF}, {_KAFKA_RATE.format(instants='minutes')}
SELECT as_of, job, instance, rate FROM rates
"""

SYSTEM_OVERVIEW_DASHBOARD = f"""
WITH sj AS ({_CLEAN} AND metric = 'flink_jobmanager_numRunningJobs'), {_HOURS},
per_series AS (
  SELECT h.as_of, s.job, s.instance, arg_max(s.value, s.ts) AS value
  FROM hours h JOIN sj s ON s.ts > h.as_of - INTERVAL 5 MINUTE AND s.ts <= h.as_of
  GROUP BY h.as_of, s.job, s.instance
),
s AS ({_CLEAN} AND metric = 'kafka_server_brokertopicmetrics_messagesinpersec_total'),
{_KAFKA_RATE.format(instants='hours')},
up AS ({_CLEAN} AND metric = 'up'
       AND regexp_full_match(job, 'kafka|flink.*|redis|minio|feed-producer|trend-processor')),
mem AS ({_CLEAN} AND metric = 'redis_memory_used_bytes')
SELECT 'health' AS panel, h.as_of, u.job, u.instance, arg_max(u.value, u.ts) AS value
FROM hours h JOIN up u ON u.ts > h.as_of - INTERVAL 5 MINUTE AND u.ts <= h.as_of
GROUP BY h.as_of, u.job, u.instance
UNION ALL SELECT 'message_rate', as_of, job, instance, rate FROM rates
UNION ALL
SELECT 'memory', h.as_of, m.job, m.instance, arg_max(m.value, m.ts)
FROM hours h JOIN mem m ON m.ts > h.as_of - INTERVAL 5 MINUTE AND m.ts <= h.as_of
GROUP BY h.as_of, m.job, m.instance
UNION ALL SELECT 'running_jobs', as_of, job, instance, value FROM per_series
"""

PROCESSING_TIME_HISTOGRAM = """
WITH obs AS (SELECT stage, seconds FROM stage_timings WHERE seconds IS NOT NULL AND lower(seconds::VARCHAR) NOT LIKE '%nan%'),
bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0,
                          7.5, 10.0, 'infinity'::DOUBLE]) AS le),
totals AS (SELECT stage, count(*) AS total_count, sum(seconds) AS total_sum FROM obs GROUP BY stage)
SELECT t.stage, b.le, (SELECT count(*) FROM obs o WHERE o.stage = t.stage AND o.seconds <= b.le)
       AS cumulative_count, t.total_count, t.total_sum
FROM totals t, bounds b
"""

THROUGHPUT_TOTALS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
                     f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}, "
                     """
hourly AS (
  SELECT 'posts_processed' AS metric,
         make_timestamp(epoch_us(ingested_at) // 3600000000 * 3600000000) AT TIME ZONE 'UTC' AS interval_start,
         count(*) AS count
  FROM post_feed GROUP BY 2
  UNION ALL
  SELECT 'trends_detected',
         make_timestamp((ws + 600000000) // 3600000000 * 3600000000) AT TIME ZONE 'UTC', count(*)
  FROM top GROUP BY 2
)
SELECT metric, interval_start, count,
       sum(count) OVER (PARTITION BY metric ORDER BY interval_start)::BIGINT AS cumulative
FROM hourly
""")


LANGUAGE_ACCURACY = f"""
WITH posts AS (SELECT doc_id AS uri, text, lang FROM documents WHERE lang IS NOT NULL),
{LANGUAGE_CTE.replace('SELECT DISTINCT uri,', 'SELECT DISTINCT uri,')}
SELECT p.lang, count(*) AS documents, count(g.lang) AS detected,
       count(*) FILTER (WHERE lower(g.lang) = lower(p.lang)) AS correct,
       count(*) FILTER (WHERE lower(g.lang) = lower(p.lang)) / count(*) AS accuracy
FROM posts p LEFT JOIN guess g USING (uri) GROUP BY p.lang
"""

TOP_HASHTAGS_DAILY = f"""
WITH {POSTS_CTE},
uses AS (
  SELECT DISTINCT uri, author_did, CAST(created_at AS DATE) AS day, lower(tag) AS tag FROM (
    SELECT uri, author_did, created_at,
           unnest(regexp_extract_all(coalesce(text, ''), '(?:^|{_WS})#([\\p{{L}}\\p{{M}}\\p{{N}}_]+)', 1)) AS tag
    FROM posts WHERE created_at IS NOT NULL)
),
per_tag AS (SELECT day, tag, count(*) AS posts, count(DISTINCT author_did) AS authors FROM uses GROUP BY day, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, authors DESC, tag ASC) AS rank FROM per_tag)
SELECT day, rank, tag, posts, authors FROM ranked WHERE rank <= 10
"""

_DECODED_POSTS_CTE = CONSUME_POSTS.replace("WITH m AS (", "m AS (", 1).rsplit("SELECT json_extract_string", 1)
_MESSAGE_POSTS = f"""
{_DECODED_POSTS_CTE[0]},
decoded AS (SELECT json_extract_string{_DECODED_POSTS_CTE[1]}),
posts AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY uri ORDER BY created_at, author_did,
           text ASC NULLS LAST, partition, "offset") AS rn_ FROM decoded) WHERE rn_ = 1
)"""

TREND_PROCESSOR = (f"WITH {_MESSAGE_POSTS}, {STOPS_CTE}, {TOKENS_CTE}, "
                       f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                       + _ALERT_SELECT.format(size=600_000_000))


TOP_MENTIONS_DAILY = (f"WITH {POSTS_CTE}, {CURRENT_HANDLES_CTE}, {MENTIONS_CTE} " + """,
uses AS (
  SELECT DISTINCT p.uri, p.author_did, CAST(p.created_at AS DATE) AS day, unnest(m.mentions) AS did
  FROM posts p JOIN mention_lists m USING (uri) WHERE p.created_at IS NOT NULL
),
per_did AS (SELECT day, did, count(*) AS posts, count(DISTINCT author_did) AS authors
            FROM uses GROUP BY day, did),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, authors DESC, did ASC)
           AS rank FROM per_did)
SELECT day, rank, did, posts, authors FROM ranked WHERE rank <= 10
""")


# A hashtag: '#' at the start or after white space, then a run of word characters.
_TAG_PATTERN = "(?:^|" + _WS + ")#([\\p{L}\\p{M}\\p{N}_]+)"
_HASHTAG_OCC = f"""
occ AS (
  SELECT DISTINCT uri, author_did, created_at, tag AS keyword, tag AS normalized_keyword FROM (
    SELECT uri, author_did, created_at,
           {_jlower("unnest(regexp_extract_all(coalesce(text, ''), '" + _TAG_PATTERN + "', 1))")} AS tag
    FROM posts)
)"""

DETECT_HASHTAG_TRENDS = (f"WITH {POSTS_CTE}, {_HASHTAG_OCC}, "
                         f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                         + _ALERT_SELECT.format(size=600_000_000))

_PHRASE_OCC = TOKENS_CTE.replace("occ AS (", "word_occ AS (") + f""",
occ AS (
  SELECT uri, author_did, created_at, keyword, normalized_keyword FROM word_occ
  UNION ALL
  SELECT a.uri, a.author_did, a.created_at, a.tok || ' ' || b.tok,
         {_jlower("a.tok || ' ' || b.tok")}
  FROM passed a JOIN passed b ON b.uri = a.uri AND b.position = a.position + 1
  WHERE a.ok AND b.ok
)"""

DETECT_PHRASE_TRENDS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {_PHRASE_OCC}, "
                        f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                        + _ALERT_SELECT.format(size=600_000_000))


CURRENT_TRENDS = f"""
WITH valid AS (SELECT DISTINCT * FROM alert_records WHERE {_ALERT_RULE} IS NULL),
recent AS (
  SELECT * FROM valid
  WHERE window_end > TIMESTAMPTZ '2026-03-10 06:00:00+00' AND window_end <= TIMESTAMPTZ '2026-03-10 12:00:00+00'
)
SELECT keyword, frequency, growth_rate, confidence_score, window_start, window_end, sample_posts,
       unique_authors, rank
FROM recent WHERE window_end = (SELECT max(window_end) FROM recent)
"""

WRITE_LAKE_COUNTS = f"""
WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, {_window_counts(600_000_000, 300_000_000)}
SELECT CAST(make_timestamp(ws) AS DATE) AS window_date, count(*) AS rows, sum(c)::BIGINT AS occurrences
FROM counts GROUP BY 1
"""

WRITE_LAKE_ALERTS = (f"WITH {POSTS_CTE}, {STOPS_CTE}, {TOKENS_CTE}, "
                     f"{_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
                     """
SELECT CAST(make_timestamp(ws) AS DATE) AS window_date, count(*) AS alerts,
       count(DISTINCT ws) AS windows
FROM top GROUP BY 1
""")


def _grouped_alerts(size_us: int, slide_us: int, cov_lo_us: int, cov_hi_us: int) -> str:
    """As ``_alerts`` with every step also keyed by ``lang``."""
    return (_alerts(size_us, slide_us, cov_lo_us, cov_hi_us)
            .replace("SELECT ws, normalized_keyword, count(*) AS c",
                     "SELECT lang, ws, normalized_keyword, count(*) AS c")
            .replace("FROM win GROUP BY ws, normalized_keyword", "FROM win GROUP BY lang, ws, normalized_keyword")
            .replace("SELECT a.ws, a.normalized_keyword, a.c", "SELECT a.lang, a.ws, a.normalized_keyword, a.c")
            .replace("ON b.normalized_keyword = a.normalized_keyword AND b.ws",
                     "ON b.lang = a.lang AND b.normalized_keyword = a.normalized_keyword AND b.ws")
            .replace("PARTITION BY ws ORDER BY confidence", "PARTITION BY lang, ws ORDER BY confidence")
            .replace("SELECT DISTINCT w.ws, w.normalized_keyword, w.uri", "SELECT DISTINCT w.lang, w.ws, w.normalized_keyword, w.uri")
            .replace("FROM win w JOIN top t ON t.ws = w.ws", "FROM win w JOIN top t ON t.lang = w.lang AND t.ws = w.ws")
            .replace("SELECT ws, normalized_keyword, list(uri", "SELECT lang, ws, normalized_keyword, list(uri")
            .replace("FROM hits GROUP BY ws, normalized_keyword", "FROM hits GROUP BY lang, ws, normalized_keyword"))


_LANG_TOKENS = TOKENS_CTE.replace(
    "SELECT uri, author_did, created_at,\n         unnest(t)", "SELECT lang, uri, author_did, created_at,\n         unnest(t)"
).replace("  FROM (SELECT uri, author_did, created_at,\n               regexp_extract_all(",
          "  FROM (SELECT lang, uri, author_did, created_at,\n               regexp_extract_all("
).replace("FROM posts WHERE text IS NOT NULL)", "FROM lang_posts WHERE text IS NOT NULL)"
).replace("SELECT uri, position::BIGINT AS position", "SELECT lang, uri, position::BIGINT AS position")

DETECT_TRENDS_BY_LANGUAGE = (
    f"WITH {POSTS_CTE}, {LANGUAGE_CTE}, "
    """
lang_posts AS (
  SELECT p.*, coalesce(split_part(lower(coalesce(p.language, g.lang)), '-', 1), 'und') AS lang
  FROM posts p LEFT JOIN guess g USING (uri)
), """
    f"{STOPS_CTE}, {_LANG_TOKENS}, {_grouped_alerts(600_000_000, 300_000_000, _COV_LO, _COV_HI)}"
    """
SELECT t.lang, t.normalized_keyword AS keyword, t.c AS frequency, t.growth AS growth_rate,
       t.confidence AS confidence_score,
       make_timestamp(t.ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(t.ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       s.sample_posts, t.ua AS unique_authors, t.rnk AS rank
FROM top t JOIN samples s USING (lang, ws, normalized_keyword)
""")

# Windows in order of their start; one that starts after all earlier ones have ended opens an episode.
TREND_EPISODES = f"""
WITH a AS (SELECT keyword, window_start AS s, window_end AS e, max(frequency) AS f, min(rank) AS r
           FROM alert_records WHERE {_ALERT_RULE} IS NULL GROUP BY ALL),
  o AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY keyword ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                           true) AS opens FROM a),
  n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY keyword ORDER BY s, e) AS episode FROM o)
SELECT keyword, min(s) AS started_at, max(e) AS ended_at, count(*) AS windows, max(f) AS peak_frequency,
       arg_min(s, (-f, s)) AS peak_start, min(r) AS best_rank
FROM n GROUP BY keyword, episode
"""

# A run of failures is told by the number of good samples before it.
SERVICE_OUTAGES = f"""
WITH s AS ({_CLEAN} AND metric = 'up'
           AND regexp_full_match(job, 'kafka|flink.*|redis|minio|feed-producer|trend-processor')),
  u AS (SELECT DISTINCT job, instance, ts, value FROM s),
  g AS (SELECT *, lead(ts) OVER w AS next_ts, sum((value >= 1)::INT) OVER w AS good FROM u
        WINDOW w AS (PARTITION BY job, instance ORDER BY ts)),
  r AS (SELECT job, instance, min(ts) AS down_at, last(next_ts ORDER BY ts) AS up_at, count(*) AS failed_scrapes
        FROM g WHERE value < 1 GROUP BY job, instance, good)
SELECT *, (epoch_us(up_at) - epoch_us(down_at)) / 1000000.0 AS seconds FROM r
"""
