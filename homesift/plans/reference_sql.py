"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each constant is a complete query over views named like the input tables
(``listings_daily``, ``buyer_requests``, ``chat_messages``, ``reply_chunks``,
``session_turns``). They are written independently of the Spark plans, with the textbook
form (explode, group, join; one filter per criterion), so that the tests can compare the two.
"""

from __future__ import annotations

_SNAPSHOTS_FROM = r"""
snaps AS (
  SELECT DISTINCT * EXCLUDE (ingested_at),
         TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([ T]|$)', 1) AS DATE) AS day
  FROM SOURCE
),
priced AS (SELECT * FROM snaps WHERE price IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY day DESC NULLS LAST, snapshot_id DESC) AS rn
    FROM priced WHERE pid IS NOT NULL)
  WHERE rn = 1
),
school_rows AS (
  SELECT pid, s.pos AS position, s.e AS e
  FROM latest,
       LATERAL (SELECT generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS e
                FROM (SELECT CAST(great_schools_rating AS JSON[]) AS l)) s
  WHERE json_valid(great_schools_rating) AND json_type(CAST(great_schools_rating AS JSON)) = 'ARRAY'
),
schools AS (
  SELECT pid, position,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e, '$.level') = 'VARCHAR' THEN e ->> '$.level' END AS level,
         CASE WHEN json_type(e, '$.rating') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.rating' AS INTEGER) END AS rating,
         CASE WHEN json_type(e, '$.distance') = 'VARCHAR' THEN e ->> '$.distance' END AS distance
  FROM school_rows
),
school_aggs AS (
  SELECT pid, max(rating) AS max_rating, min(distance) AS min_distance,
         min(TRY_CAST(distance AS DOUBLE)) AS min_distance_num
  FROM schools GROUP BY pid
),
curated AS (
  SELECT l.pid, address, baths, beds, home_type, sqft, price, rent, city, state, zip,
         postingIsRental, description, great_schools_rating, day AS date,
         max_rating, min_distance, min_distance_num
  FROM latest l JOIN school_aggs a ON a.pid = l.pid
)"""
_SNAPSHOTS = _SNAPSHOTS_FROM.replace("SOURCE", "listings_daily")

CURATED_LISTINGS = f"WITH {_SNAPSHOTS}\nSELECT * FROM curated"

# Curation over the rows ingested before 2026-04-01 00:00 UTC (the end of 2026-03-31).
CURATED_LISTINGS_AS_OF_2026_03_31 = "WITH {}\nSELECT * FROM curated".format(_SNAPSHOTS_FROM.replace(
    "SOURCE",
    "(SELECT * FROM listings_daily WHERE ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')"))

RAW_LISTINGS = "SELECT * FROM listings_daily"

DISTINCT_SNAPSHOTS = "SELECT DISTINCT * FROM listings_daily"

LISTING_COLUMNS = """SELECT pid, address, baths, beds, home_type, sqft, price, rent, city, state, zip,
       postingIsRental, description, great_schools_rating, date FROM listings_daily"""

PRICED_SNAPSHOTS = f"""WITH {_SNAPSHOTS}
SELECT snapshot_id, pid, address, city, state, price, day FROM priced"""

LATEST_SNAPSHOTS = f"""WITH {_SNAPSHOTS}
SELECT pid, snapshot_id, day, price, great_schools_rating FROM latest"""

SCHOOL_ROWS = f"""WITH {_SNAPSHOTS}
SELECT pid, CAST(position AS INTEGER) AS position, name, level, rating, distance,
       TRY_CAST(distance AS DOUBLE) AS distance_num
FROM schools"""

MAX_SCHOOL_RATINGS = f"WITH {_SNAPSHOTS}\nSELECT pid, max_rating FROM curated"

MIN_SCHOOL_DISTANCES = f"""WITH {_SNAPSHOTS}
SELECT pid, min_distance, min_distance_num,
       CASE WHEN min_distance IS NOT NULL AND min_distance_num IS NOT NULL
            THEN TRY_CAST(min_distance AS DOUBLE) IS DISTINCT FROM min_distance_num END AS differs
FROM curated"""

CURATION_REJECTS = f"""WITH {_SNAPSHOTS},
counts AS (SELECT pid, count(DISTINCT snapshot_id) AS snapshots FROM listings_daily GROUP BY pid),
judged AS (
  SELECT c.pid, c.snapshots,
         CASE WHEN c.pid IS NULL THEN 'no_pid'
              WHEN l.pid IS NULL THEN 'no_price'
              WHEN l.great_schools_rating IS NULL THEN 'no_schools'
              WHEN NOT json_valid(l.great_schools_rating)
                   OR json_type(CAST(l.great_schools_rating AS JSON)) <> 'ARRAY' THEN 'bad_schools'
              WHEN json_array_length(CAST(l.great_schools_rating AS JSON)) = 0 THEN 'no_schools'
              ELSE 'schools' END AS reason
  FROM counts c LEFT JOIN latest l ON l.pid = c.pid
)
SELECT pid, reason, snapshots FROM judged WHERE reason <> 'schools'"""

LATEST_DAY_TIES = f"""WITH {_SNAPSHOTS},
dated AS (SELECT * FROM priced WHERE pid IS NOT NULL AND day IS NOT NULL),
top AS (SELECT pid, max(day) AS day FROM dated GROUP BY pid)
SELECT d.pid, d.day, count(DISTINCT snapshot_id) AS snapshots, count(DISTINCT price) AS prices,
       max(snapshot_id) AS chosen_snapshot_id
FROM dated d JOIN top t ON t.pid = d.pid AND t.day = d.day
GROUP BY d.pid, d.day HAVING count(DISTINCT snapshot_id) >= 2"""

PRICE_CHANGES = f"""WITH {_SNAPSHOTS},
daily AS (
  SELECT pid, day, arg_max(price, snapshot_id) AS price
  FROM priced WHERE pid IS NOT NULL AND day IS NOT NULL GROUP BY pid, day),
moves AS (
  SELECT pid, day, lag(day) OVER (PARTITION BY pid ORDER BY day) AS previous_day,
         lag(price) OVER (PARTITION BY pid ORDER BY day) AS previous_price, price
  FROM daily)
SELECT pid, day, previous_day, previous_price, price, price - previous_price AS change
FROM moves WHERE previous_day IS NOT NULL AND price <> previous_price"""

TOWN_VOCABULARY = f"""WITH {_SNAPSHOTS}
SELECT state, city, count(*) AS listings FROM curated GROUP BY state, city"""

LISTING_DETAILS = f"""WITH {_SNAPSHOTS}
SELECT pid, 'Here are the details for the home at ' || coalesce(address, 'None') || ':'
  || chr(10) || 'City: ' || coalesce(city, 'None')
  || chr(10) || 'State: ' || coalesce(state, 'None')
  || chr(10) || 'Price: ' || coalesce(CAST(price AS VARCHAR), 'None')
  || chr(10) || 'Beds: ' || coalesce(CAST(beds AS VARCHAR), 'None')
  || chr(10) || 'Baths: ' || coalesce(CAST(baths AS VARCHAR), 'None')
  || chr(10) || 'Sqft: ' || coalesce(CAST(sqft AS VARCHAR), 'None')
  || chr(10) || 'Description: ' || coalesce(description, 'None') AS details
FROM curated"""

# Matching, one filter per criterion as a single request would apply it.
_PAIRS = r"""
req AS (SELECT request_id, budget, state, city, beds, baths, sqft FROM buyer_requests),
pairs AS (
  SELECT r.request_id, c.pid, c.address, c.price, c.city, c.state, c.beds, c.baths, c.sqft,
         c.description
  FROM req r JOIN curated c
    ON c.price >= 30000
   AND (r.budget IS NULL OR c.price <= r.budget)
   AND (r.state IS NULL OR c.state = r.state)
   AND (r.city IS NULL OR r.city = 'null' OR c.city = r.city)
   AND (r.beds IS NULL OR c.beds = r.beds)
   AND (r.baths IS NULL OR c.baths = r.baths)
   AND (r.sqft IS NULL OR c.sqft >= r.sqft)
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, address ORDER BY price, pid) AS rn FROM pairs)
  WHERE rn = 1
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY price, pid) AS INTEGER) AS position
  FROM firsts
),
top AS (SELECT * FROM ranked WHERE position <= 20),
lines AS (
  SELECT request_id, position,
         'Address: ' || coalesce(address, 'None') || ', City: ' || coalesce(city, 'None')
         || ', State: ' || coalesce(state, 'None') || ', Price: ' || coalesce(CAST(price AS VARCHAR), 'None')
         || ', Beds: ' || coalesce(CAST(beds AS VARCHAR), 'None') || ', Baths: ' || coalesce(CAST(baths AS VARCHAR), 'None')
         || ', Sqft: ' || coalesce(CAST(sqft AS VARCHAR), 'None') AS line
  FROM top
),
texts AS (
  SELECT r.request_id, CAST(count(l.line) AS INTEGER) AS lines,
         coalesce(string_agg(l.line, chr(10) ORDER BY l.position), '') AS text
  FROM req r LEFT JOIN lines l ON l.request_id = r.request_id GROUP BY r.request_id
)"""

REQUEST_PAIRS = f"WITH {_SNAPSHOTS}, {_PAIRS}\nSELECT request_id, pid, address, price FROM pairs"

REQUEST_ADDRESSES = f"WITH {_SNAPSHOTS}, {_PAIRS}\nSELECT request_id, address, pid, price FROM firsts"

REQUEST_SHORTLISTS = f"""WITH {_SNAPSHOTS}, {_PAIRS}
SELECT request_id, position, pid, address, city, state, price, beds, baths, sqft, description FROM top"""

REQUEST_MATCH_COUNTS = f"""WITH {_SNAPSHOTS}, {_PAIRS},
n_pairs AS (SELECT request_id, count(*) AS pairs FROM pairs GROUP BY request_id),
n_addr AS (SELECT request_id, count(*) AS addresses FROM firsts GROUP BY request_id)
SELECT r.request_id, coalesce(p.pairs, 0) AS pairs, coalesce(a.addresses, 0) AS addresses,
       CAST(least(coalesce(a.addresses, 0), 20) AS INTEGER) AS shortlist_size
FROM req r LEFT JOIN n_pairs p USING (request_id) LEFT JOIN n_addr a USING (request_id)"""

REQUESTS_WITHOUT_MATCH = f"""WITH {_SNAPSHOTS}, {_PAIRS}
SELECT request_id, budget, state, city, beds, baths, sqft FROM req
WHERE request_id NOT IN (SELECT request_id FROM pairs)"""

LISTING_LINES = f"WITH {_SNAPSHOTS}, {_PAIRS}\nSELECT request_id, position, line FROM lines"

SHORTLIST_TEXTS = f"WITH {_SNAPSHOTS}, {_PAIRS}\nSELECT request_id, lines, text FROM texts"

_FOUND = "'Based on your preferences, here are some recommended properties:' || chr(10) || text"
_SORRY = ("'Sorry, no properties match your preferences at the moment. "
          "Please try adjusting your criteria.'")

REQUEST_RESPONSES = f"""WITH {_SNAPSHOTS}, {_PAIRS}
SELECT request_id, lines > 0 AS found,
       CASE WHEN lines > 0 THEN {_FOUND} || chr(10) || chr(10) || 'Type an address to learn more:'
            ELSE {_SORRY} END AS response
FROM texts"""

CURATED_SEARCH_ANSWERS = f"""WITH {_SNAPSHOTS}, {_PAIRS}
SELECT request_id, lines AS matches,
       CASE WHEN lines > 0 THEN {_FOUND} ELSE {_SORRY} END AS response
FROM texts"""

TWO_BED_UNDER_400K = f"""WITH {_SNAPSHOTS},
pairs AS (SELECT * FROM curated WHERE price >= 30000 AND price <= 400000 AND beds = 2),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY price, pid) AS rn FROM pairs)
  WHERE rn = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY price, pid) AS INTEGER) AS position,
         pid, address, city, state, price, beds, baths, sqft
  FROM firsts)
WHERE position <= 20"""

SNAPSHOT_SHORTLISTS = f"""WITH {_SNAPSHOTS},
req AS (SELECT request_id, budget, state, city, beds, baths, sqft FROM buyer_requests),
pairs AS (
  SELECT r.request_id, s.*
  FROM req r JOIN snaps s
    ON s.price >= 30000
   AND (r.budget IS NULL OR s.price <= r.budget)
   AND (r.state IS NULL OR s.state = r.state)
   AND (r.city IS NULL OR r.city = 'null' OR s.city = r.city)
   AND (r.beds IS NULL OR s.beds = r.beds)
   AND (r.baths IS NULL OR s.baths = r.baths)
   AND (r.sqft IS NULL OR s.sqft >= r.sqft)
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, address
                                 ORDER BY price, pid NULLS FIRST, snapshot_id DESC) AS rn FROM pairs)
  WHERE rn = 1
)
SELECT * FROM (
  SELECT request_id,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY price, pid NULLS FIRST, snapshot_id DESC) AS INTEGER) AS position,
         snapshot_id, pid, address, city, state, price, beds, baths, sqft, description
  FROM firsts)
WHERE position <= 20"""

STALE_SNAPSHOT_MATCHES = f"""WITH {_SNAPSHOTS},
req AS (SELECT request_id, budget, state, city, beds, baths, sqft FROM buyer_requests)
SELECT r.request_id, s.snapshot_id, s.pid, s.price, l.price AS latest_price
FROM req r JOIN snaps s
  ON s.price >= 30000
 AND (r.budget IS NULL OR s.price <= r.budget)
 AND (r.state IS NULL OR s.state = r.state)
 AND (r.city IS NULL OR r.city = 'null' OR s.city = r.city)
 AND (r.beds IS NULL OR s.beds = r.beds)
 AND (r.baths IS NULL OR s.baths = r.baths)
 AND (r.sqft IS NULL OR s.sqft >= r.sqft)
JOIN latest l ON l.pid = s.pid
WHERE s.snapshot_id <> l.snapshot_id"""

# Replies.
_REPLIES = r"""
pieces AS (SELECT DISTINCT request_id, chunk_no, content FROM reply_chunks),
joined AS (SELECT request_id, string_agg(content, '' ORDER BY chunk_no) AS chunk_text
           FROM pieces GROUP BY request_id),
assembled AS (
  SELECT m.request_id, coalesce(m.reply, j.chunk_text) AS reply_text,
         CASE WHEN m.reply IS NOT NULL THEN 'whole' WHEN j.chunk_text IS NOT NULL THEN 'chunks'
              ELSE 'missing' END AS source
  FROM chat_messages m LEFT JOIN joined j ON j.request_id = m.request_id
),
stripped AS (
  SELECT request_id,
         regexp_replace(reply_text,
           '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g') AS stripped
  FROM assembled
)"""

ASSEMBLED_REPLIES = f"WITH {_REPLIES}\nSELECT request_id, reply_text, source FROM assembled"

STRIPPED_REPLIES = f"WITH {_REPLIES}\nSELECT request_id, stripped FROM stripped"

STRICT_JSON_TEXTS = f"""WITH {_REPLIES}
SELECT request_id, CASE WHEN starts_with(stripped, '{{') AND ends_with(stripped, '}}') THEN stripped END AS json_text,
       starts_with(stripped, '{{') AND ends_with(stripped, '}}') IS TRUE AS found
FROM stripped"""

LENIENT_JSON_TEXTS = f"""WITH {_REPLIES},
cut AS (
  SELECT request_id, stripped, strpos(stripped, '{{') AS a,
         length(stripped) - strpos(reverse(stripped), '}}') + 1 AS b,
         strpos(stripped, '}}') > 0 AS has_close
  FROM stripped)
SELECT request_id,
       CASE WHEN a > 0 AND has_close THEN CASE WHEN b >= a THEN substr(stripped, a, b - a + 1) ELSE '' END END AS json_text,
       coalesce(a > 0 AND has_close, false) AS found
FROM cut"""

CHUNK_INTEGRITY = r"""
WITH d AS (SELECT DISTINCT request_id, chunk_no, received_at FROM reply_chunks),
agg AS (
  SELECT request_id, count(DISTINCT chunk_no) AS chunks, max(chunk_no) AS max_chunk_no,
         min(chunk_no) AS min_chunk_no FROM reply_chunks GROUP BY request_id),
rows_ AS (SELECT request_id, count(*) AS n FROM reply_chunks GROUP BY request_id),
late AS (
  SELECT DISTINCT a.request_id FROM d a JOIN d b
    ON a.request_id = b.request_id AND a.chunk_no < b.chunk_no AND a.received_at > b.received_at)
SELECT agg.request_id, CAST(chunks AS INTEGER) AS chunks, CAST(rows_.n - chunks AS INTEGER) AS repeats,
       max_chunk_no, (min_chunk_no = 0 AND chunks = max_chunk_no + 1) AS gap_free,
       late.request_id IS NOT NULL AS out_of_order
FROM agg JOIN rows_ USING (request_id) LEFT JOIN late USING (request_id)"""

TURNS_UNTIL_QUIT = r"""
WITH t AS (SELECT DISTINCT session_id, turn_no, utterance, follow_up FROM session_turns),
q AS (SELECT *, coalesce(lower(follow_up) = 'quit', false) AS quits FROM t),
ends AS (SELECT session_id, min(turn_no) AS end_turn FROM q WHERE quits GROUP BY session_id)
SELECT q.session_id, q.turn_no, q.utterance, q.quits
FROM q LEFT JOIN ends e ON e.session_id = q.session_id
WHERE e.end_turn IS NULL OR q.turn_no <= e.end_turn"""

ACTIVE_LISTINGS = f"""
SELECT * FROM ({CURATED_LISTINGS}) c
WHERE NOT EXISTS (
  SELECT 1 FROM withdrawals w
  WHERE w.pid = c.pid AND (c.date IS NULL OR CAST(w.withdrawn_at AT TIME ZONE 'UTC' AS DATE) >= c.date))
"""

# Every set of criteria to drop is a number from 0 to 63, a bit for each name in alphabetical order.
RELAXED_REQUESTS = f"""WITH {_SNAPSHOTS},
asked AS (SELECT * REPLACE (nullif(city, 'null') AS city) FROM buyer_requests),
bits AS (SELECT *, (baths IS NULL)::INT + 2 * (beds IS NULL)::INT + 4 * (budget IS NULL)::INT + 8 * (city IS NULL)::INT
                   + 16 * (sqft IS NULL)::INT + 32 * (state IS NULL)::INT AS unset FROM asked),
options AS (SELECT *, bit_count(m::INT) AS size FROM bits, range(64) t(m) WHERE m & unset = 0),
counts AS (
  SELECT q.request_id, q.m, q.size, count(c.pid) AS pairs
  FROM options q LEFT JOIN curated c ON c.price >= 30000
    AND (q.baths IS NULL OR q.m & 1 > 0 OR c.baths = q.baths)
    AND (q.beds IS NULL OR q.m & 2 > 0 OR c.beds = q.beds)
    AND (q.budget IS NULL OR q.m & 4 > 0 OR c.price <= q.budget)
    AND (q.city IS NULL OR q.m & 8 > 0 OR c.city = q.city)
    AND (q.sqft IS NULL OR q.m & 16 > 0 OR c.sqft >= q.sqft)
    AND (q.state IS NULL OR q.m & 32 > 0 OR c.state = q.state)
  GROUP BY ALL
),
helping AS (SELECT *, min(size) OVER (PARTITION BY request_id) AS least FROM counts WHERE pairs > 0)
SELECT request_id, concat_ws(',', CASE WHEN m & 1 > 0 THEN 'baths' END, CASE WHEN m & 2 > 0 THEN 'beds' END,
         CASE WHEN m & 4 > 0 THEN 'budget' END, CASE WHEN m & 8 > 0 THEN 'city' END,
         CASE WHEN m & 16 > 0 THEN 'sqft' END, CASE WHEN m & 32 > 0 THEN 'state' END) AS dropped, pairs
FROM helping WHERE size = least AND least > 0"""

REQUEST_TRADEOFFS = f"""WITH {_SNAPSHOTS},
pairs AS (
  SELECT q.request_id, c.pid, c.address, c.price, c.sqft, c.min_distance_num
  FROM buyer_requests q JOIN curated c ON c.price >= 30000 AND (q.budget IS NULL OR c.price <= q.budget)
    AND (q.state IS NULL OR c.state = q.state) AND (nullif(q.city, 'null') IS NULL OR c.city = q.city)
    AND (q.beds IS NULL OR c.beds = q.beds) AND (q.baths IS NULL OR c.baths = q.baths)
    AND (q.sqft IS NULL OR c.sqft >= q.sqft)
  WHERE c.sqft IS NOT NULL AND c.min_distance_num IS NOT NULL
)
SELECT * FROM pairs p WHERE NOT EXISTS (
  SELECT 1 FROM pairs b WHERE b.request_id = p.request_id
    AND b.price <= p.price AND b.sqft >= p.sqft AND b.min_distance_num <= p.min_distance_num
    AND (b.price < p.price OR b.sqft > p.sqft OR b.min_distance_num < p.min_distance_num))"""

SIMILAR_HOMES = f"""WITH {_SNAPSHOTS},
homes AS (
  SELECT * FROM curated WHERE price >= 30000 AND beds IS NOT NULL AND baths IS NOT NULL AND sqft IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL
),
pairs AS (
  SELECT h.pid, o.pid AS similar_pid, o.address AS similar_address,
         CAST(abs(h.price - o.price) + 100 * abs(h.sqft - o.sqft) + 20000 * abs(h.beds - o.beds)
              + 20000 * abs(h.baths - o.baths) AS DOUBLE) AS difference
  FROM homes h JOIN homes o ON o.city = h.city AND o.state = h.state AND o.pid <> h.pid
)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY difference, similar_pid) AS INTEGER) AS position,
       similar_pid, similar_address, difference
FROM pairs QUALIFY position <= 10"""

DESCRIPTION_SEARCH = f"""WITH {_SNAPSHOTS},
homes AS (
  SELECT pid, address, list_transform(regexp_extract_all(description, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS words
  FROM curated WHERE price >= 30000 AND description IS NOT NULL
),
totals AS (SELECT count(*) AS n_homes, avg(len(words)) AS mean FROM homes),
found AS (SELECT pid, len(words) AS size, word, count(*) AS f FROM (SELECT pid, words, unnest(words) AS word FROM homes) GROUP BY ALL),
rarity AS (SELECT word, count(*) AS n FROM found GROUP BY word),
asked AS (
  SELECT DISTINCT request_id, lower(unnest(regexp_extract_all(utterance, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
  FROM chat_messages WHERE session_id IS NULL
),
scores AS (
  SELECT request_id, pid, round(sum(ln(1 + (n_homes - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
  FROM asked JOIN found USING (word) JOIN rarity USING (word), totals GROUP BY ALL
),
best AS (
  SELECT s.*, address FROM scores s JOIN homes USING (pid)
  QUALIFY row_number() OVER (PARTITION BY request_id, address ORDER BY score DESC, pid) = 1
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, pid) AS INTEGER) AS position, pid, address, score
FROM best QUALIFY position <= 20"""

# Over a table of snapshots named by the placeholder.
MISTYPED_PRICES = """WITH {}
SELECT snapshot_id, pid, day, price, usual_price FROM (
  SELECT *, median(price) OVER w AS usual_price, count(*) OVER w AS n
  FROM priced WHERE pid IS NOT NULL AND day IS NOT NULL AND price > 0
  WINDOW w AS (PARTITION BY pid ORDER BY day, snapshot_id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
WHERE n >= 3 AND (price >= 8 * usual_price OR 8 * price <= usual_price)""".format(_SNAPSHOTS_FROM)

DAYS_ON_MARKET = f"""WITH {_SNAPSHOTS},
gone AS (SELECT DISTINCT pid, CAST(withdrawn_at AT TIME ZONE 'UTC' AS DATE) AS w FROM withdrawals WHERE pid IS NOT NULL),
seen AS (
  SELECT *, (SELECT min(w) FROM gone g WHERE g.pid = s.pid AND g.w >= s.day) AS next
  FROM snaps s WHERE pid IS NOT NULL AND day IS NOT NULL
),
periods AS (
  SELECT pid, next, coalesce(next, max(day)) - min(day) AS days,
         upper(trim(arg_min(struct_pack(s := state), struct_pack(d := day, i := -snapshot_id)).s)) AS state
  FROM seen GROUP BY pid, next
),
rows AS (
  SELECT state, days, count(next) AS withdrawn,
         CAST(sum(count(*)) OVER (PARTITION BY state ORDER BY days DESC) AS BIGINT) AS listed
  FROM periods GROUP BY state, days
)
SELECT state, CAST(days AS INTEGER) AS days, listed, withdrawn,
       product(1 - withdrawn / listed) OVER (PARTITION BY state ORDER BY days) AS still_listed
FROM rows WHERE withdrawn > 0"""

OVERDUE_REPLIES = """WITH received AS (
  SELECT m.request_id, m.sent_at + INTERVAL 5 MINUTE AS deadline, count(DISTINCT c.chunk_no) AS chunks,
         min(c.chunk_no) AS least, max(c.chunk_no) AS greatest
  FROM chat_messages m
  LEFT JOIN reply_chunks c ON c.request_id = m.request_id AND c.received_at <= m.sent_at + INTERVAL 5 MINUTE
  WHERE m.reply IS NULL
  GROUP BY ALL)
SELECT request_id, deadline, chunks::INT AS chunks, CASE WHEN chunks = 0 THEN 'missing' ELSE 'incomplete' END AS reason
FROM received WHERE chunks = 0 OR least <> 0 OR greatest <> chunks - 1"""
