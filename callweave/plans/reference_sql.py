"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a standalone query over views named after the landed tables
(``call_lines``, ``home_locations``, ``district_lines``, ``edge_exports``,
``mobility_lines``, ``migration_labels``).  The tests run them in DuckDB and
compare the results with the Spark jobs row for row.  They are written
straight from the definitions, the slow and obvious way, and share nothing
with the Spark plans but the definitions.

PageRank is stated with a recursive CTE over (group, id, delta).
"""

from __future__ import annotations

# Parsed inputs and the located network, shared by most queries below.
BASE = r"""
WITH call_f AS (
  SELECT file_name, line_no, month, line,
         string_split(regexp_replace(line, '\r$', ''), '|') AS f
  FROM call_lines
), calls AS (
  SELECT file_name, line_no, month, f[1] AS caller, f[2] AS callee,
         f[3] AS call_date, f[4] AS call_time, CAST(len(f) AS INTEGER) AS n_fields
  FROM call_f WHERE len(f) >= 4
), home_f AS (
  SELECT file_name, line_no, month, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM home_locations
), homes AS (
  SELECT DISTINCT month, f[1] AS id, f[3] AS district, f[4] AS province
  FROM home_f WHERE len(f) >= 4
), districts AS (
  SELECT DISTINCT f[2] AS district FROM (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM district_lines WHERE NOT contains(line, 'ID')) WHERE len(f) >= 2
), pair_counts AS (
  SELECT month, caller AS src, callee AS dst, count(*) AS calls
  FROM calls GROUP BY ALL
), received AS (
  SELECT month, dst AS src, src AS dst, calls FROM pair_counts
), both_dir AS (
  SELECT * FROM pair_counts UNION ALL SELECT * FROM received
), located_src AS (
  SELECT DISTINCT b.month, b.src, b.dst, b.calls, h.district AS src_district,
         h.province AS src_province
  FROM both_dir b JOIN homes h ON b.month = h.month AND b.src = h.id
), forward AS (
  SELECT DISTINCT s.month, s.src, s.dst, s.calls, s.src_district, s.src_province,
         h.district AS dst_district, h.province AS dst_province
  FROM located_src s JOIN homes h ON s.month = h.month AND s.dst = h.id
), network AS (
  SELECT month, src, dst, calls, src_district, src_province, dst_district, dst_province
  FROM forward
  UNION ALL
  SELECT month, dst, src, calls, dst_district, dst_province, src_district, src_province
  FROM forward
)
"""

PARSE_CALL_LINES = BASE + "SELECT * FROM calls"
REJECTED_CALL_LINES = BASE + """
SELECT file_name, line_no, month, line, CAST(len(f) AS INTEGER) AS n_fields
FROM call_f WHERE len(f) < 4"""
PARSE_HOME_LOCATIONS = BASE + "SELECT * FROM homes"
REJECTED_LOCATION_LINES = BASE + """
SELECT file_name, line_no, month, line, CAST(len(f) AS INTEGER) AS n_fields
FROM home_f WHERE len(f) < 4"""
DISTRICT_LIST = BASE + "SELECT * FROM districts"
CALL_LINE_FIELDS = BASE + "SELECT file_name, line_no, f AS fields FROM call_f"
COMMA_CALL_RECORDS = BASE + "SELECT file_name, line_no, array_to_string(f, ',') AS line FROM call_f"
LINES_WITH_FIELD = BASE + "SELECT file_name, line_no, line FROM call_f WHERE len(f) > 4"
LINES_WITHOUT_TOKEN = BASE + """
SELECT file_name, line_no, line FROM call_f
WHERE len(list_filter(f[2:], lambda x: contains(x, 'L99000230'))) = 0"""
PARSE_EDGE_EXPORTS = r"""
WITH e AS (
  SELECT file_name, line_no, string_split(replace(replace(line, '(', ''), ')', ''), ',') AS f
  FROM edge_exports
)
SELECT regexp_replace(file_name, '/part-[^/]*$', '') AS export,
       regexp_extract(file_name, 'exports/([0-9]{4})/', 1) AS month,
       file_name, line_no,
       regexp_replace(f[1], '\s+$', '') AS src, regexp_replace(f[2], '\s+$', '') AS dst
FROM e WHERE len(f) = 2"""

MONTHLY_PAIR_CALL_COUNTS = BASE + "SELECT * FROM pair_counts"
MONTHLY_RECEIVED_CALL_COUNTS = BASE + "SELECT * FROM received"
BOTH_DIRECTION_COUNTS = BASE + "SELECT * FROM both_dir"
LOCATED_SOURCES = BASE + "SELECT * FROM located_src"
FORWARD_LOCATED_EDGES = BASE + "SELECT * FROM forward"
CONTACT_NETWORK = BASE + "SELECT * FROM network"
CALLS_INTO_PROVINCE = BASE + "SELECT * FROM network WHERE dst_province = 'Centre'"
CALLS_OUTSIDE_PROVINCE = BASE + "SELECT * FROM network WHERE dst_province <> 'Centre'"
SAME_DISTRICT_CONTACTS = BASE + "SELECT * FROM network WHERE src_district = dst_district"
WITHIN_DISTRICT_CONTACTS = BASE + """
SELECT * FROM network WHERE src_district = 'Mukora' AND dst_district = 'Mukora'"""
TOUCHING_DISTRICT_CONTACTS = BASE + """
SELECT * FROM network WHERE src_district = 'Mukora' OR dst_district = 'Mukora'"""
NETWORK_VERTICES = BASE + """
SELECT DISTINCT id FROM (
  SELECT src AS id FROM network WHERE month = '0604' AND (src_district = 'Mukora' OR dst_district = 'Mukora')
  UNION ALL
  SELECT dst FROM network WHERE month = '0604' AND (src_district = 'Mukora' OR dst_district = 'Mukora'))"""
DISTRICT_NETWORK_EDGE_COUNT = BASE + """
SELECT m.month, count(n.src) AS edge_rows
FROM (SELECT DISTINCT month FROM call_lines) m
LEFT JOIN (SELECT * FROM network WHERE src_district = 'Mukora' OR dst_district = 'Mukora') n
  ON n.month = m.month
GROUP BY m.month"""
DISTRICT_NETWORK_EDGE_LIST = BASE + """
SELECT src, dst FROM network
WHERE month = '0604' AND (src_district = 'Mukora' OR dst_district = 'Mukora')"""
MONTHLY_DISTRICT_EDGE_LISTS = BASE + """
SELECT month, src, dst FROM network WHERE src_district = 'Mukora' OR dst_district = 'Mukora'"""
PER_DISTRICT_INTERNAL_EDGE_LISTS = BASE + """
SELECT n.month, n.src_district AS district, n.src, n.dst FROM network n
JOIN districts d ON n.src_district = d.district AND n.dst_district = d.district"""
MEAN_INCOMING_CALLS = BASE + """
SELECT month, dst AS id, avg(calls) AS mean_incoming_calls, count(*) AS incoming_rows
FROM network GROUP BY month, dst"""
NETWORK_PAIR_PROFILE = BASE + """
, u AS (
  SELECT p.month, p.src, p.dst, p.calls AS n_ab, coalesce(q.calls, 0) AS n_ba
  FROM pair_counts p LEFT JOIN pair_counts q
    ON p.month = q.month AND p.src = q.dst AND p.dst = q.src
  WHERE p.src <= p.dst OR q.src IS NULL
)
SELECT month,
       count(*) FILTER (WHERE src = dst) AS self_pairs,
       count(*) FILTER (WHERE src <> dst AND n_ba = 0) AS one_way_pairs,
       count(*) FILTER (WHERE src <> dst AND n_ba > 0 AND n_ab = n_ba) AS reciprocal_equal_pairs,
       count(*) FILTER (WHERE src <> dst AND n_ba > 0 AND n_ab <> n_ba) AS reciprocal_unequal_pairs
FROM u GROUP BY month"""

CONTACT_DEGREES = BASE + """
SELECT month, id, count(DISTINCT other) AS degree FROM (
  SELECT month, caller AS id, callee AS other FROM calls
  UNION ALL SELECT month, callee, caller FROM calls)
GROUP BY month, id"""
DEGREE_DISTRIBUTION = BASE + """
SELECT month, degree, count(*) AS subscribers FROM (
  SELECT month, id, count(DISTINCT other) AS degree FROM (
    SELECT month, caller AS id, callee AS other FROM calls
    UNION ALL SELECT month, callee, caller FROM calls)
  GROUP BY month, id)
GROUP BY month, degree"""
UNDIRECTED_CONTACTS = BASE + """
SELECT month, first.caller AS src, first.callee AS dst FROM (
  SELECT month, arg_min({'caller': caller, 'callee': callee}, (file_name, line_no)) AS first
  FROM calls GROUP BY month, least(caller, callee), greatest(caller, callee))"""
DISTRICT_CALL_MATRIX = BASE + """
, cells AS (
  SELECT DISTINCT p.month, p.src, p.dst, p.calls, a.district AS src_district, b.district AS dst_district
  FROM pair_counts p
  JOIN homes a ON a.month = p.month AND a.id = p.src
  JOIN homes b ON b.month = p.month AND b.id = p.dst
)
SELECT month, src_district, dst_district, count(*) AS pairs, sum(calls) AS calls
FROM cells GROUP BY ALL"""
HOME_DISTRICT_MOVES = BASE + """
, single AS (
  SELECT month, id, min(district) AS district FROM homes
  GROUP BY month, id HAVING count(DISTINCT district) = 1
)
SELECT cur.month, cur.id, prev.district AS from_district, cur.district AS to_district
FROM single cur JOIN single prev
  ON prev.id = cur.id
 AND prev.month = strftime(strptime('20' || cur.month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%y%m')
WHERE prev.district <> cur.district"""
LATE_CALL_LINES = BASE + """
, d AS (
  SELECT file_name, line_no, month,
         CASE WHEN regexp_full_match(call_date, '[0-9]{6}')
              THEN try_strptime('20' || call_date, '%Y%m%d')::DATE END AS call_date,
         try_strptime('20' || regexp_extract(file_name, 'cdr-([0-9]{6})-', 1), '%Y%m%d')::DATE AS file_date
  FROM calls
)
SELECT file_name, line_no, call_date, file_date,
       CAST(date_diff('day', call_date, file_date) AS INTEGER) AS days_late,
       strftime(call_date, '%y%m') <> month AS crosses_month
FROM d WHERE call_date < file_date"""
REPEATED_CALL_LINES = """
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM call_lines GROUP BY file_name, line HAVING count(*) > 1"""
UNLOCATED_PARTIES = BASE + """
, ids AS (
  SELECT month, caller AS id, 1 AS made, 0 AS recv FROM calls
  UNION ALL SELECT month, callee, 0, 1 FROM calls
)
SELECT month, id, sum(made)::BIGINT AS calls_made, sum(recv)::BIGINT AS calls_received
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM homes h WHERE h.month = i.month AND h.id = i.id)
GROUP BY month, id"""
MULTI_HOME_SUBSCRIBERS = BASE + """
SELECT month, id, count(*) AS locations, list_sort(list(DISTINCT district)) AS districts
FROM homes GROUP BY month, id HAVING count(*) >= 2"""
UNKNOWN_LOCATION_DISTRICTS = BASE + """
SELECT month, district, count(*) AS rows, count(DISTINCT id) AS subscribers
FROM homes WHERE district NOT IN (SELECT district FROM districts)
GROUP BY month, district"""

CLEAN_EDGE_EXPORTS = r"""
SELECT file_name, line_no,
       replace(replace(replace(replace(line, '(', ''), ')', ''), 'L', ''), ',', chr(9)) AS line
FROM edge_exports WHERE regexp_matches(file_name, '(^|/)EdgeList[^/]*\.csv/')"""
_CLEAN_SPLIT = r"""
WITH c AS (
  SELECT file_name, line_no,
         replace(replace(replace(replace(line, '(', ''), ')', ''), 'L', ''), ',', chr(9)) AS line
  FROM edge_exports WHERE regexp_matches(file_name, '(^|/)EdgeList[^/]*\.csv/')
), s AS (
  SELECT regexp_replace(file_name, '/part-[^/]*$', '') AS export, file_name, line_no,
         string_split(line, chr(9)) AS f FROM c
), e AS (
  SELECT export, file_name, line_no, regexp_replace(f[1], '\s+$', '') AS src,
         regexp_replace(f[2], '\s+$', '') AS dst FROM s WHERE len(f) = 2
)
"""
UNDIRECTED_EXPORT_EDGES = _CLEAN_SPLIT + """
SELECT export, first.src AS src, first.dst AS dst FROM (
  SELECT export, arg_min({'src': src, 'dst': dst}, (file_name, line_no)) AS first
  FROM e GROUP BY export, least(src, dst), greatest(src, dst))"""
EXPORT_SUBSCRIBER_DEGREES = _CLEAN_SPLIT + """
SELECT export, id, count(DISTINCT other) AS degree FROM (
  SELECT export, src AS id, dst AS other FROM e UNION ALL SELECT export, dst, src FROM e)
GROUP BY export, id"""
DEGREE_CSV_LINES = _CLEAN_SPLIT + """
SELECT export, id, id || ',' || CAST(count(DISTINCT other) AS VARCHAR) AS line FROM (
  SELECT export, src AS id, dst AS other FROM e UNION ALL SELECT export, dst, src FROM e)
GROUP BY export, id"""
CONSOLIDATE_MOBILITY_PRODUCTS = r"""
SELECT regexp_extract(file_name, '^cog/([0-9]{4})-Mobility-([A-Za-z]+)/part-[^/]*$', 1) AS month,
       regexp_extract(file_name, '^cog/([0-9]{4})-Mobility-([A-Za-z]+)/part-[^/]*$', 2) AS product,
       file_name, line_no, line
FROM mobility_lines
WHERE regexp_extract(file_name, '^cog/([0-9]{4})-Mobility-([A-Za-z]+)/part-[^/]*$', 2) IN
  ('DailyModal', 'DailyModalEvening', 'HourlyEveningModal', 'HourlyModal', 'MonthlyModal',
   'MonthlyModalEvening')"""
TRIM_COG_EXTRACTS = r"""
WITH m AS (
  SELECT regexp_extract(file_name, '^cog/([0-9]{4})-Mobility-([A-Za-z]+)/part-[^/]*$', 1) AS month,
         regexp_extract(file_name, '^cog/([0-9]{4})-Mobility-([A-Za-z]+)/part-[^/]*$', 2) AS product,
         file_name, line_no, replace(replace(line, '(', ''), ')', '') AS line
  FROM mobility_lines
)
SELECT month, product, file_name, line_no,
       array_to_string(string_split(line, ',')[1:10], ',') AS line
FROM m WHERE product IN ('HourlyCOG', 'HourlyEveningCOG')"""
STRIP_MOBILITY_PARENTHESES = """
SELECT file_name, line_no, replace(replace(line, '(', ''), ')', '') AS line FROM mobility_lines"""

# PageRank over an edge CTE ``edges(g, src, dst)``; ``g`` is a text group key.
_PAGERANK = """
, trans AS (
  SELECT e.g, e.src, e.dst, count(*) / any_value(o.out_n) AS w
  FROM edges e JOIN (SELECT g, src, count(*) AS out_n FROM edges GROUP BY g, src) o
    ON o.g = e.g AND o.src = e.src
  GROUP BY e.g, e.src, e.dst
), verts AS (
  SELECT DISTINCT g, src AS id FROM edges UNION SELECT DISTINCT g, dst FROM edges
), rounds AS (
  SELECT g, id, CAST(0.15 AS DOUBLE) AS delta, 0 AS k FROM verts
  UNION ALL
  SELECT t.g, t.dst AS id, CAST(0.85 AS DOUBLE) * sum(r.delta * t.w) AS delta, any_value(r.k) + 1
  FROM rounds r JOIN trans t ON t.g = r.g AND t.src = r.id
  WHERE r.delta > 1e-4
  GROUP BY t.g, t.dst
), ranks AS (
  SELECT g, id, sum(delta) AS pagerank FROM rounds GROUP BY g, id
), means AS (
  SELECT g, dst AS id, avg(calls) AS mean_incoming_calls FROM edge_rows GROUP BY g, dst
)
"""

# Recursive form of the shared prefix, for the PageRank statements.
RBASE = BASE.replace("WITH call_f", "WITH RECURSIVE call_f", 1)

_FLAGSHIP_EDGES = """
, edge_rows AS (
  SELECT month AS g, src, dst, calls FROM network
  WHERE month = '0604' AND (src_district = 'Mukora' OR dst_district = 'Mukora')
), edges AS (SELECT g, src, dst FROM edge_rows)
"""
_MONTHLY_EDGES = """
, edge_rows AS (
  SELECT month AS g, src, dst, calls FROM network
  WHERE src_district = 'Mukora' OR dst_district = 'Mukora'
), edges AS (SELECT g, src, dst FROM edge_rows)
"""
DISTRICT_NETWORK_SCORES = RBASE + _FLAGSHIP_EDGES + _PAGERANK + """
SELECT r.id, r.pagerank, m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""
MONTHLY_DISTRICT_SCORES = RBASE + _MONTHLY_EDGES + _PAGERANK + """
SELECT r.g AS month, r.id, r.pagerank, m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""
MEAN_NEIGHBOR_PAGERANK = RBASE + _FLAGSHIP_EDGES + _PAGERANK + """
SELECT e.dst AS id, avg(r.pagerank) AS mean_neighbor_pagerank
FROM edges e JOIN ranks r ON r.g = e.g AND r.id = e.src GROUP BY e.dst"""
PROVINCE_INBOUND_PAGERANK = RBASE + """
, edge_rows AS (SELECT month AS g, src, dst, calls FROM network WHERE dst_province = 'Centre'),
  edges AS (SELECT g, src, dst FROM edge_rows)
""" + _PAGERANK + """
SELECT r.g AS month, r.id, r.pagerank, m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""
HOME_DISTRICT_PAGERANK = RBASE + """
, edge_rows AS (SELECT month AS g, src, dst, calls FROM network WHERE src_district = dst_district),
  edges AS (SELECT g, src, dst FROM edge_rows)
""" + _PAGERANK + """
SELECT r.g AS month, r.id, r.pagerank, m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""

PAIR_COUNTS_UPSERT = BASE + """
SELECT src, dst, sum(calls) AS calls, count(*) AS months, min(month) AS first_month,
       max(month) AS last_month
FROM pair_counts GROUP BY src, dst"""
CURRENT_HOME_LOCATION = BASE + """
SELECT h.id, h.district, h.province, h.month FROM homes h
JOIN (SELECT id, max(month) AS month FROM homes GROUP BY id) l ON l.id = h.id AND l.month = h.month"""

_SCORES_BY_MONTH = """
SELECT r.g AS month, r.id, r.pagerank, m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""


def _ranked(edge_filter: str) -> str:
    """Monthly PageRank and mean incoming calls of network rows passing a filter."""
    return RBASE + f"""
, edge_rows AS (SELECT month AS g, src, dst, calls FROM network WHERE {edge_filter}),
  edges AS (SELECT g, src, dst FROM edge_rows)
""" + _PAGERANK


OUTSIDE_PROVINCE_PAGERANK = _ranked("dst_province <> 'Centre'") + _SCORES_BY_MONTH
CONTACT_PAGERANK = _ranked("TRUE") + _SCORES_BY_MONTH
PER_DISTRICT_INTERNAL_SCORES = RBASE + """
, edge_rows AS (
  SELECT n.month || '|' || n.src_district AS g, n.src, n.dst, n.calls FROM network n
  JOIN districts d ON n.src_district = d.district AND n.dst_district = d.district
), edges AS (SELECT g, src, dst FROM edge_rows)
""" + _PAGERANK + """
SELECT split_part(r.g, '|', 1) AS month, substr(r.g, 6) AS district, r.id, r.pagerank,
       m.mean_incoming_calls
FROM ranks r LEFT JOIN means m ON m.g = r.g AND m.id = r.id"""

_MONTHLY = _ranked("src_district = 'Mukora' OR dst_district = 'Mukora'") + """
, scores AS (""" + _SCORES_BY_MONTH + """)
, degrees AS (
  SELECT month, id, count(DISTINCT other) AS degree FROM (
    SELECT month, caller AS id, callee AS other FROM calls
    UNION ALL SELECT month, callee, caller FROM calls)
  GROUP BY month, id)
, prev_month AS (
  SELECT DISTINCT month,
         strftime(strptime('20' || month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%y%m') AS prev
  FROM scores)
"""
PAGERANK_WITH_DEGREE = _MONTHLY + """
SELECT s.month, s.id, s.pagerank, d.degree FROM scores s
JOIN degrees d ON d.month = s.month AND d.id = s.id"""
DISTRICT_PAGERANK_SUMMARY = _MONTHLY + """
, placed AS (
  SELECT DISTINCT s.month, h.district, s.id, s.pagerank FROM scores s
  JOIN homes h ON h.month = s.month AND h.id = s.id)
SELECT month, district, count(*) AS subscribers, sum(pagerank) AS rank_sum,
       avg(pagerank) AS rank_mean, max(pagerank) AS rank_max
FROM placed GROUP BY month, district"""
TOP_PAGERANK_SUBSCRIBERS = _MONTHLY + """
SELECT month, CAST(rank_pos AS INTEGER) AS rank_pos, id, pagerank FROM (
  SELECT month, id, pagerank,
         row_number() OVER (PARTITION BY month ORDER BY pagerank DESC, id) AS rank_pos
  FROM scores) WHERE rank_pos <= 10"""
MONTHLY_PAGERANK_CHANGE = _MONTHLY + """
SELECT cur.month, cur.id, prev.pagerank AS prev_pagerank, cur.pagerank FROM scores cur
JOIN prev_month p ON p.month = cur.month
JOIN scores prev ON prev.month = p.prev AND prev.id = cur.id"""
PAGERANK_BY_MIGRATION_STATUS = _MONTHLY + """
, answered AS (SELECT * FROM migration_labels WHERE status IS NOT NULL)
, latest AS (
  SELECT subscriber, month, min(status) AS lo, max(status) AS hi FROM answered a
  WHERE surveyed_at = (SELECT max(surveyed_at) FROM answered b
                       WHERE b.subscriber = a.subscriber AND b.month = a.month)
  GROUP BY subscriber, month)
SELECT l.month, l.lo AS status, count(*) AS subscribers, avg(s.pagerank) AS mean_prev_pagerank
FROM latest l
JOIN scores s ON s.id = l.subscriber
 AND s.month = strftime(strptime('20' || l.month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%y%m')
WHERE l.lo = l.hi
GROUP BY l.month, l.lo"""

CAPITAL_CONTACT_SHARE = BASE + """
, at_capital AS (
  SELECT month, id, max(CASE WHEN district = 'Mukora' THEN 1 ELSE 0 END) AS capital_home
  FROM homes GROUP BY month, id
), contacts AS (
  SELECT DISTINCT month, caller AS id, callee AS contact FROM calls WHERE caller <> callee
  UNION
  SELECT DISTINCT month, callee, caller FROM calls WHERE caller <> callee
)
SELECT c.month, c.id, count(*) AS located_contacts, sum(a.capital_home)::BIGINT AS capital_contacts,
       sum(a.capital_home) / count(*) AS capital_contact_share
FROM contacts c JOIN at_capital a ON a.month = c.month AND a.id = c.contact
GROUP BY c.month, c.id"""

RECIPROCITY_BY_DISTRICT = BASE + """
, pairs AS (
  SELECT month, least(src, dst) AS a, greatest(src, dst) AS b, count(*) = 2 AS reciprocal
  FROM pair_counts WHERE src <> dst GROUP BY month, least(src, dst), greatest(src, dst)
), located AS (
  SELECT * FROM pairs WHERE (month, a) IN (SELECT (month, id) FROM homes)
                        AND (month, b) IN (SELECT (month, id) FROM homes)
), placed AS (
  SELECT p.*, h.district FROM located p JOIN homes h ON h.month = p.month AND h.id = p.a
  UNION
  SELECT p.*, h.district FROM located p JOIN homes h ON h.month = p.month AND h.id = p.b
)
SELECT month, district, count(*) AS pairs, count(*) FILTER (reciprocal) AS reciprocal_pairs,
       count(*) FILTER (reciprocal) / count(*) AS reciprocal_share
FROM placed GROUP BY month, district"""

_MONTH_BEFORE = "strftime(strptime('20' || m.month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%y%m')"

MOVER_CONTACT_TURNOVER = BASE + ", moves AS (" + HOME_DISTRICT_MOVES + f"""
), steps AS (SELECT m.*, {_MONTH_BEFORE} AS prev FROM moves m
), contacts AS (
  SELECT month, caller AS id, callee AS contact FROM calls WHERE caller <> callee
  UNION
  SELECT month, callee, caller FROM calls WHERE caller <> callee
), placed AS (
  SELECT DISTINCT c.*, h.district FROM contacts c
  JOIN homes h ON h.month = c.month AND h.id = c.contact
)
SELECT month, id, from_district, to_district,
  (SELECT count(*) FROM contacts c WHERE c.month = prev AND c.id = s.id) AS contacts_before,
  (SELECT count(*) FROM contacts c WHERE c.month = s.month AND c.id = s.id) AS contacts_after,
  (SELECT count(*) FROM contacts c JOIN contacts d ON d.id = c.id AND d.contact = c.contact
   WHERE c.month = prev AND d.month = s.month AND c.id = s.id) AS contacts_kept,
  (SELECT count(*) FROM placed c
   WHERE c.month = prev AND c.id = s.id AND district = from_district) AS origin_before,
  (SELECT count(*) FROM placed c
   WHERE c.month = prev AND c.id = s.id AND district = to_district) AS destination_before,
  (SELECT count(*) FROM placed c
   WHERE c.month = s.month AND c.id = s.id AND district = from_district) AS origin_after,
  (SELECT count(*) FROM placed c
   WHERE c.month = s.month AND c.id = s.id AND district = to_district) AS destination_after
FROM steps s"""

DISTRICT_MIGRATION_FLOWS = ("WITH ranks AS (" + CONTACT_PAGERANK + "), moves AS ("
                            + HOME_DISTRICT_MOVES + f"""
), answered AS (SELECT * FROM migration_labels WHERE status IS NOT NULL
), latest AS (
  SELECT subscriber, month, min(status) AS status FROM answered a
  WHERE surveyed_at = (SELECT max(surveyed_at) FROM answered b
                       WHERE b.subscriber = a.subscriber AND b.month = a.month)
  GROUP BY subscriber, month HAVING min(status) = max(status)
)
SELECT m.month, from_district, to_district, count(*) AS movers, count(pagerank) AS ranked_movers,
       coalesce(sum(pagerank), 0) AS weighted_flow
FROM moves m
JOIN latest l ON l.month = m.month AND l.subscriber = m.id AND l.status <> 'stayed'
LEFT JOIN ranks r ON r.id = m.id AND r.month = {_MONTH_BEFORE}
GROUP BY m.month, from_district, to_district""")

PAGERANK_STABILITY = "WITH change AS (" + MONTHLY_PAGERANK_CHANGE + """
), pairs AS (SELECT id, round(prev_pagerank, 9) AS p, round(pagerank, 9) AS q FROM change
), placed AS (
  SELECT id,
    rank() OVER (PARTITION BY id ORDER BY p) + count(*) OVER (PARTITION BY id, p) / 2 AS x,
    rank() OVER (PARTITION BY id ORDER BY q) + count(*) OVER (PARTITION BY id, q) / 2 AS y
  FROM pairs
)
SELECT id, count(*) AS month_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS rank_correlation
FROM placed GROUP BY id"""

HOME_LOCATIONS_FROM_CALLS = BASE + """
, used AS (
  SELECT month, f[1] AS id, f[6] AS cell, count(*) AS n FROM call_f
  WHERE len(f) >= 6 AND f[6] <> '' GROUP BY ALL
), modal AS (
  SELECT *, sum(n) OVER (PARTITION BY month, id) AS calls,
         row_number() OVER (PARTITION BY month, id ORDER BY n DESC, cell) AS place FROM used
), named AS (
  SELECT f[2] AS cell, f[3] AS district, f[4] AS province, count(*) AS n
  FROM home_f WHERE len(f) >= 4 GROUP BY ALL
), places AS (
  SELECT *, row_number() OVER (PARTITION BY cell ORDER BY n DESC, district, province) AS place
  FROM named
)
SELECT m.month, m.id, m.cell AS modal_cell, p.district, p.province, m.n AS cell_calls,
       m.calls::BIGINT AS calls
FROM modal m LEFT JOIN places p ON p.cell = m.cell AND p.place = 1 WHERE m.place = 1"""

ALL = {
    "reciprocity_by_district": RECIPROCITY_BY_DISTRICT,
    "mover_contact_turnover": MOVER_CONTACT_TURNOVER,
    "district_migration_flows": DISTRICT_MIGRATION_FLOWS,
    "pagerank_stability": PAGERANK_STABILITY,
    "home_locations_from_calls": HOME_LOCATIONS_FROM_CALLS,
    "parse_call_lines": PARSE_CALL_LINES,
    "rejected_call_lines": REJECTED_CALL_LINES,
    "parse_home_locations": PARSE_HOME_LOCATIONS,
    "rejected_location_lines": REJECTED_LOCATION_LINES,
    "district_list": DISTRICT_LIST,
    "call_line_fields": CALL_LINE_FIELDS,
    "comma_call_records": COMMA_CALL_RECORDS,
    "lines_with_field": LINES_WITH_FIELD,
    "lines_without_token": LINES_WITHOUT_TOKEN,
    "parse_edge_exports": PARSE_EDGE_EXPORTS,
    "monthly_pair_call_counts": MONTHLY_PAIR_CALL_COUNTS,
    "monthly_received_call_counts": MONTHLY_RECEIVED_CALL_COUNTS,
    "both_direction_counts": BOTH_DIRECTION_COUNTS,
    "located_sources": LOCATED_SOURCES,
    "forward_located_edges": FORWARD_LOCATED_EDGES,
    "contact_network": CONTACT_NETWORK,
    "calls_into_province": CALLS_INTO_PROVINCE,
    "calls_outside_province": CALLS_OUTSIDE_PROVINCE,
    "same_district_contacts": SAME_DISTRICT_CONTACTS,
    "within_district_contacts": WITHIN_DISTRICT_CONTACTS,
    "touching_district_contacts": TOUCHING_DISTRICT_CONTACTS,
    "network_vertices": NETWORK_VERTICES,
    "district_network_edge_count": DISTRICT_NETWORK_EDGE_COUNT,
    "district_network_edge_list": DISTRICT_NETWORK_EDGE_LIST,
    "monthly_district_edge_lists": MONTHLY_DISTRICT_EDGE_LISTS,
    "per_district_internal_edge_lists": PER_DISTRICT_INTERNAL_EDGE_LISTS,
    "mean_incoming_calls": MEAN_INCOMING_CALLS,
    "network_pair_profile": NETWORK_PAIR_PROFILE,
    "contact_degrees": CONTACT_DEGREES,
    "degree_distribution": DEGREE_DISTRIBUTION,
    "undirected_contacts": UNDIRECTED_CONTACTS,
    "district_call_matrix": DISTRICT_CALL_MATRIX,
    "home_district_moves": HOME_DISTRICT_MOVES,
    "late_call_lines": LATE_CALL_LINES,
    "repeated_call_lines": REPEATED_CALL_LINES,
    "unlocated_parties": UNLOCATED_PARTIES,
    "multi_home_subscribers": MULTI_HOME_SUBSCRIBERS,
    "unknown_location_districts": UNKNOWN_LOCATION_DISTRICTS,
    "clean_edge_exports": CLEAN_EDGE_EXPORTS,
    "undirected_export_edges": UNDIRECTED_EXPORT_EDGES,
    "export_subscriber_degrees": EXPORT_SUBSCRIBER_DEGREES,
    "degree_csv_lines": DEGREE_CSV_LINES,
    "consolidate_mobility_products": CONSOLIDATE_MOBILITY_PRODUCTS,
    "trim_cog_extracts": TRIM_COG_EXTRACTS,
    "strip_mobility_parentheses": STRIP_MOBILITY_PARENTHESES,
    "capital_contact_share": CAPITAL_CONTACT_SHARE,
    "pair_counts_upsert": PAIR_COUNTS_UPSERT,
    "current_home_location": CURRENT_HOME_LOCATION,
    "district_network_scores": DISTRICT_NETWORK_SCORES,
    "monthly_district_scores": MONTHLY_DISTRICT_SCORES,
    "mean_neighbor_pagerank": MEAN_NEIGHBOR_PAGERANK,
    "province_inbound_pagerank": PROVINCE_INBOUND_PAGERANK,
    "home_district_pagerank": HOME_DISTRICT_PAGERANK,
    "outside_province_pagerank": OUTSIDE_PROVINCE_PAGERANK,
    "contact_pagerank": CONTACT_PAGERANK,
    "per_district_internal_scores": PER_DISTRICT_INTERNAL_SCORES,
    "pagerank_with_degree": PAGERANK_WITH_DEGREE,
    "district_pagerank_summary": DISTRICT_PAGERANK_SUMMARY,
    "top_pagerank_subscribers": TOP_PAGERANK_SUBSCRIBERS,
    "monthly_pagerank_change": MONTHLY_PAGERANK_CHANGE,
    "pagerank_by_migration_status": PAGERANK_BY_MIGRATION_STATUS,
}
