"""Reference SQL of the jobs, for DuckDB over the raw tables registered under their names.

Every statement restates a job's result in plain SQL, independently of the Spark plans, so
tests can compare the two engines. Shared pieces (text folding, lexicon resolution, the two
segmentations, the inverted index, request validation, geography) are written once below
and combined into one self-contained statement per job.
"""

from __future__ import annotations

import re

from shoplens.functions.text import ASCII_FORMS, FULLWIDTH_FORMS


def _q(text: str) -> str:
    return text.replace("'", "''")


def _fold(x: str) -> str:
    return (
        f"lower(translate(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
        f"'{_q(FULLWIDTH_FORMS)}', '{_q(ASCII_FORMS)}'))"
    )


def _trim_ctrl(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _trim_space(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim_ctrl(x)} = '')"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str, radius: float) -> str:
    p1, p2 = f"radians(CAST({lat1} AS DOUBLE))", f"radians(CAST({lat2} AS DOUBLE))"
    dl = f"(radians(CAST({lon2} AS DOUBLE)) - radians(CAST({lon1} AS DOUBLE)))"
    h = f"(pow(sin(({p2} - {p1}) / 2), 2) + cos({p1}) * cos({p2}) * pow(sin({dl} / 2), 2))"
    return f"({2.0 * radius!r} * asin(least(1.0, sqrt({h}))))"


INDEX_R = 6371.0087714
SQL_R = 6378.137

LEXICON_CTES = """
lex AS (
  SELECT a.term, coalesce(a.canonical, a.term) AS resolved, b.category_id AS category_id
  FROM lexicon a LEFT JOIN lexicon b ON b.term = coalesce(a.canonical, a.term)
),
maxlen AS (SELECT max(length(term)) AS m FROM lexicon)"""


def _analysis(prefix: str, source: str) -> str:
    """CTEs {prefix}_fine(k, pos, token, term, category_id) and {prefix}_coarse(k, ord, token, term)."""
    p = prefix
    return f"""
{p}_src AS (SELECT k, txt FROM ({source}) s WHERE length(txt) > 0),
{p}_pos AS (SELECT k, txt, unnest(range(0, length(txt))) AS i FROM {p}_src),
{p}_words AS (
  SELECT k, i AS pos, regexp_extract(substring(txt, i + 1), '^[a-z0-9]+') AS tok FROM {p}_pos
  WHERE regexp_full_match(substring(txt, i + 1, 1), '[a-z0-9]')
    AND (i = 0 OR NOT regexp_full_match(substring(txt, i, 1), '[a-z0-9]'))
),
{p}_wordt AS (
  SELECT w.k, w.pos, w.tok AS token, coalesce(l.resolved, w.tok) AS term, l.category_id
  FROM {p}_words w LEFT JOIN lex l ON l.term = w.tok
),
{p}_hanc AS (
  SELECT k, pos, len, substring(txt, pos + 1, len) AS sub FROM (
    SELECT k, txt, i AS pos, unnest(range(1, (SELECT m FROM maxlen) + 1)) AS len FROM {p}_pos
  ) c
  WHERE length(substring(txt, pos + 1, len)) = len AND regexp_full_match(substring(txt, pos + 1, len), '\\p{{Han}}+')
),
{p}_hanm AS (
  SELECT h.k, h.pos, h.len, h.sub, l.term IS NOT NULL AS matched, coalesce(l.resolved, h.sub) AS term, l.category_id
  FROM {p}_hanc h LEFT JOIN lex l ON l.term = h.sub
),
{p}_fine AS (
  SELECT k, pos, token, term, category_id FROM {p}_wordt
  UNION ALL SELECT k, pos, sub, term, category_id FROM {p}_hanm WHERE len > 1 AND matched
  UNION ALL SELECT s.k, s.pos, s.sub, s.term, s.category_id FROM {p}_hanm s
    WHERE s.len = 1 AND (s.matched OR NOT EXISTS (
      SELECT 1 FROM {p}_hanm m WHERE m.k = s.k AND m.len > 1 AND m.matched AND m.pos <= s.pos AND s.pos < m.pos + m.len))
),
{p}_best AS (SELECT k, pos, max(len) AS len FROM {p}_hanm WHERE matched GROUP BY k, pos),
{p}_hanpos AS (SELECT k, pos FROM {p}_hanm WHERE len = 1),
{p}_starts AS (
  SELECT h.k, h.pos FROM {p}_hanpos h
  WHERE NOT EXISTS (SELECT 1 FROM {p}_hanpos q WHERE q.k = h.k AND q.pos = h.pos - 1)
),
{p}_walk AS (
  SELECT s.k, s.pos, coalesce(b.len, 1) AS len FROM {p}_starts s LEFT JOIN {p}_best b ON b.k = s.k AND b.pos = s.pos
  UNION ALL
  SELECT w.k, w.pos + w.len, coalesce(b.len, 1) FROM {p}_walk w
  JOIN {p}_hanpos h ON h.k = w.k AND h.pos = w.pos + w.len
  LEFT JOIN {p}_best b ON b.k = w.k AND b.pos = w.pos + w.len
),
{p}_coarse AS (
  SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY pos) AS INTEGER) AS ord, token, term FROM (
    SELECT k, pos, token, term FROM {p}_wordt
    UNION ALL SELECT w.k, w.pos, h.sub, h.term FROM {p}_walk w JOIN {p}_hanm h ON h.k = w.k AND h.pos = w.pos AND h.len = w.len
  ) t
)"""


REQUESTS_CTES = f"""
req AS (SELECT DISTINCT * FROM search_request),
accepted AS (
  SELECT * FROM req
  WHERE NOT (keyword IS NULL OR {_trim_space('keyword')} = '' OR latitude IS NULL OR longitude IS NULL)
)"""

NAME_SOURCE = f"SELECT id AS k, {_fold('name')} AS txt FROM shop"
KEYWORD_SOURCE = f"SELECT DISTINCT keyword AS k, {_fold('keyword')} AS txt FROM search_request WHERE keyword IS NOT NULL"

TAG_TOKEN = "'[^\\s\\p{Z}]+'"

INDEX_CTES = f"""
name_docs AS (
  SELECT k AS shop_id, term, CAST(count(*) AS INTEGER) AS tf, CAST(sum(count(*)) OVER (PARTITION BY k) AS INTEGER) AS dl
  FROM nm_fine GROUP BY k, term
),
tag_tok AS (SELECT id AS shop_id, unnest(regexp_extract_all(tags, {TAG_TOKEN})) AS term FROM shop),
tag_docs AS (
  SELECT shop_id, term, CAST(count(*) AS INTEGER) AS tf, CAST(sum(count(*)) OVER (PARTITION BY shop_id) AS INTEGER) AS dl
  FROM tag_tok GROUP BY shop_id, term
),
postings AS (
  SELECT 'name' AS field, shop_id, term, tf, dl FROM name_docs
  UNION ALL SELECT 'tags', shop_id, term, tf, dl FROM tag_docs
),
field_stats AS (
  SELECT field, count(*) AS n_docs, avg(CAST(dl AS DOUBLE)) AS avgdl
  FROM (SELECT DISTINCT field, shop_id, dl FROM postings) d GROUP BY field
),
term_stats AS (
  SELECT p.field, p.term, count(*) AS df, f.n_docs, f.avgdl
  FROM postings p JOIN field_stats f ON f.field = p.field GROUP BY p.field, p.term, f.n_docs, f.avgdl
)"""

BM25_CTES = """
kw_terms AS (SELECT k AS keyword, term, count(*) AS qtf FROM kw_coarse GROUP BY k, term),
kw_match AS (
  SELECT q.keyword, p.shop_id,
    sum(q.qtf * ln(1 + (s.n_docs - s.df + 0.5) / (s.df + 0.5))
        * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS bm25,
    CAST(count(*) AS INTEGER) AS matched
  FROM kw_terms q
  JOIN term_stats s ON s.field = 'name' AND s.term = q.term
  JOIN postings p ON p.field = 'name' AND p.term = q.term
  GROUP BY q.keyword, p.shop_id
),
intents AS (
  SELECT DISTINCT k AS keyword, term AS token, category_id FROM kw_fine WHERE category_id IS NOT NULL
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(p.strip("\n") for p in parts) + "\n"


_SEARCH_BASE = (LEXICON_CTES, _analysis("nm", NAME_SOURCE), _analysis("kw", KEYWORD_SOURCE), INDEX_CTES, BM25_CTES,
                REQUESTS_CTES)


def _eligible(boost: float) -> str:
    km = _hav("r.latitude", "r.longitude", "d.latitude", "d.longitude", INDEX_R)
    return f"""
docs AS (
  SELECT s.id AS shop_id, s.category_id AS shop_category_id, s.price_per_man, CAST(s.remark_score AS DOUBLE) AS rating,
    CAST(e.remark_score AS DOUBLE) AS seller_rating, s.latitude, s.longitude, s.tags,
    regexp_extract_all(s.tags, {TAG_TOKEN}) AS tag_tokens
  FROM shop s JOIN category c ON c.id = s.category_id JOIN seller e ON e.id = s.seller_id
  WHERE e.disabled_flag = 0
),
req_intents AS (
  SELECT a.request_id, i.category_id, count(*) AS n FROM accepted a JOIN intents i ON i.keyword = a.keyword
  GROUP BY a.request_id, i.category_id
),
recalled AS (
  SELECT request_id, shop_id, max(text_score) AS text_score FROM (
    SELECT a.request_id, m.shop_id, m.bm25 AS text_score FROM accepted a JOIN kw_match m ON m.keyword = a.keyword
    UNION ALL
    SELECT ri.request_id, d.shop_id, 0.0 FROM req_intents ri JOIN docs d ON d.shop_category_id = ri.category_id
  ) u GROUP BY request_id, shop_id
),
eligible AS (
  SELECT r.request_id, d.shop_id, r.orderby, {km} AS km, d.price_per_man, d.tag_tokens,
    0.1 * x.text_score + 1 + CASE WHEN r.category_id IS NOT NULL THEN 1 ELSE 0 END
    + CASE WHEN r.tags IS NOT NULL THEN
        ln(1 + (ts.n_docs - ts.df + 0.5) / (ts.df + 0.5))
        * len(list_filter(d.tag_tokens, lambda t: t = r.tags)) * 2.2
        / (len(list_filter(d.tag_tokens, lambda t: t = r.tags)) + 1.2 * (0.25 + 0.75 * len(d.tag_tokens) / ts.avgdl))
      ELSE 0 END
    + 9 * pow(0.5, pow(greatest(0.0, {km}) / 100, 2)) + 0.2 * d.rating + 0.1 * d.seller_rating
    + {boost!r} * coalesce(ri.n, 0) AS blended
  FROM recalled x
  JOIN accepted r ON r.request_id = x.request_id
  JOIN docs d ON d.shop_id = x.shop_id
  LEFT JOIN req_intents ri ON ri.request_id = x.request_id AND ri.category_id = d.shop_category_id
  LEFT JOIN term_stats ts ON ts.field = 'tags' AND ts.term = r.tags
  WHERE (r.category_id IS NULL OR r.category_id = d.shop_category_id)
    AND (r.tags IS NULL OR list_contains(d.tag_tokens, r.tags))
),
scored AS (
  SELECT request_id, shop_id, tag_tokens, CAST(floor(km * 1000) AS BIGINT) AS distance_m,
    CASE WHEN orderby IS NOT NULL THEN CAST(price_per_man AS DOUBLE) ELSE blended END AS score,
    CASE WHEN orderby IS NOT NULL THEN CAST(price_per_man AS DOUBLE) ELSE -round(blended, 9) END AS rank_key
  FROM eligible
)"""


def _top_hits() -> str:
    return """
SELECT request_id, rank, shop_id, distance_m, score FROM (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rank_key, shop_id) AS INTEGER) AS rank,
    shop_id, distance_m, score FROM scored
) t WHERE rank <= 10"""


SHOP_SEARCH_SQL = _with(*_SEARCH_BASE, _eligible(0.0)) + _top_hits()
SHOP_SEARCH_CATEGORY_BOOST_SQL = _with(*_SEARCH_BASE, _eligible(3.0)) + _top_hits()
SEARCH_TAG_FACETS_SQL = _with(*_SEARCH_BASE, _eligible(0.0)) + """
SELECT request_id, rank, tag, num FROM (
  SELECT request_id, tag, num,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY num DESC, tag) AS INTEGER) AS rank
  FROM (
    SELECT request_id, tag, count(*) AS num FROM (
      SELECT DISTINCT request_id, shop_id, unnest(tag_tokens) AS tag FROM scored
    ) x GROUP BY request_id, tag
  ) c
) t WHERE rank <= 10"""

SEGMENT_NAMES_FINE_SQL = _with(LEXICON_CTES, _analysis("nm", NAME_SOURCE)) + """
SELECT k AS shop_id, CAST(pos AS INTEGER) AS position, token FROM nm_fine"""

SEGMENT_KEYWORDS_COARSE_SQL = _with(LEXICON_CTES, _analysis("kw", KEYWORD_SOURCE)) + """
SELECT r.request_id, c.ord, c.token
FROM (SELECT DISTINCT request_id, keyword FROM search_request) r JOIN kw_coarse c ON c.k = r.keyword"""

TAG_TOKENS_SQL = f"""
SELECT shop_id, term AS token, CAST(count(*) AS INTEGER) AS tf
FROM (SELECT id AS shop_id, unnest(regexp_extract_all(tags, {TAG_TOKEN})) AS term FROM shop) t
GROUP BY shop_id, term"""

TERM_POSTINGS_SQL = _with(LEXICON_CTES, _analysis("nm", NAME_SOURCE), INDEX_CTES) + """
SELECT field, shop_id, term, tf, dl FROM postings"""

TERM_STATISTICS_SQL = _with(LEXICON_CTES, _analysis("nm", NAME_SOURCE), INDEX_CTES) + """
SELECT field, term, df, n_docs, avgdl FROM term_stats"""

NAME_MATCH_BM25_SQL = _with(*_SEARCH_BASE) + """
SELECT r.request_id, m.shop_id, m.bm25, m.matched
FROM (SELECT DISTINCT request_id, keyword FROM req) r JOIN kw_match m ON m.keyword = r.keyword"""

SEARCH_NAME_PLAIN_SQL = _with(*_SEARCH_BASE) + """
SELECT request_id, rank, shop_id, score FROM (
  SELECT a.request_id, m.shop_id, m.bm25 AS score,
    CAST(row_number() OVER (PARTITION BY a.request_id ORDER BY round(m.bm25, 9) DESC, m.shop_id) AS INTEGER) AS rank
  FROM accepted a JOIN kw_match m ON m.keyword = a.keyword
) t WHERE rank <= 10"""

INFER_REQUEST_CATEGORIES_SQL = _with(LEXICON_CTES, _analysis("kw", KEYWORD_SOURCE)) + """
SELECT DISTINCT r.request_id, f.term AS token, f.category_id
FROM (SELECT DISTINCT request_id, keyword FROM search_request) r
JOIN kw_fine f ON f.k = r.keyword WHERE f.category_id IS NOT NULL"""

INTENT_RECALL_EXPANSION_SQL = _with(*_SEARCH_BASE) + """
, r AS (SELECT DISTINCT request_id, keyword FROM req),
u AS (
  SELECT r.request_id, m.shop_id, m.bm25 AS text_score, true AS by_name, false AS by_intent
  FROM r JOIN kw_match m ON m.keyword = r.keyword
  UNION ALL
  SELECT DISTINCT r.request_id, s.id, 0.0, false, true
  FROM r JOIN intents i ON i.keyword = r.keyword JOIN shop s ON s.category_id = i.category_id
)
SELECT request_id, shop_id, max(text_score) AS text_score, bool_or(by_name) AS by_name, bool_or(by_intent) AS by_intent
FROM u GROUP BY request_id, shop_id"""

VALIDATE_SEARCH_REQUESTS_SQL = f"""
SELECT request_id, NOT bad AS accepted, CASE WHEN bad THEN 10005 END::INTEGER AS err_code FROM (
  SELECT DISTINCT request_id,
    (keyword IS NULL OR {_trim_space('keyword')} = '' OR latitude IS NULL OR longitude IS NULL) AS bad
  FROM search_request
) t"""

_SUBSTRING_MATCHES = f"""
WITH {REQUESTS_CTES.strip()},
m AS (
  SELECT a.request_id, s.id AS shop_id, a.orderby, s.price_per_man, s.tags, s.remark_score,
    CAST(ceil(1 + 1000 * {_hav('a.latitude', 'a.longitude', 's.latitude', 's.longitude', SQL_R)}) AS BIGINT) AS distance,
    {_hav('a.latitude', 'a.longitude', 's.latitude', 's.longitude', INDEX_R)} AS index_km
  FROM accepted a JOIN shop s ON contains(lower(s.name), lower(a.keyword))
  WHERE (a.category_id IS NULL OR a.category_id = s.category_id) AND (a.tags IS NULL OR a.tags = s.tags)
),
ms AS (
  SELECT *, CASE WHEN distance = 1 THEN NULL ELSE 0.95 / log10(distance) END
    + 0.05 * CAST(remark_score AS DOUBLE) / 5 AS score FROM m
)
"""

SEARCH_SUBSTRING_SQL = _SUBSTRING_MATCHES + """
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY
    CASE WHEN coalesce(orderby = 1, false) THEN price_per_man END ASC NULLS LAST,
    CASE WHEN NOT coalesce(orderby = 1, false) THEN round(score, 9) END DESC NULLS LAST, shop_id) AS INTEGER) AS rank,
  shop_id, distance, score
FROM ms"""

SEARCH_TAG_STRING_GROUPS_SQL = _SUBSTRING_MATCHES + """
SELECT request_id, tags, count(*) AS num FROM ms GROUP BY request_id, tags"""

REQUEST_SHOP_DISTANCES_SQL = _SUBSTRING_MATCHES + """
SELECT request_id, shop_id, index_km, CAST(floor(1000 * index_km) AS BIGINT) AS index_m,
  pow(0.5, pow(index_km / 100, 2)) AS gauss, distance AS sql_m, score AS sql_score
FROM ms"""

RECOMMEND_NEARBY_SQL = f"""
WITH o AS (SELECT DISTINCT request_id, latitude, longitude FROM search_request
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT o.request_id, s.id AS shop_id, s.remark_score,
    CAST(ceil(1 + 1000 * {_hav('o.latitude', 'o.longitude', 's.latitude', 's.longitude', SQL_R)}) AS BIGINT) AS distance
  FROM o, shop s
),
ps AS (SELECT *, CASE WHEN distance = 1 THEN NULL ELSE 0.95 / log10(distance) END
                + 0.05 * CAST(remark_score AS DOUBLE) / 5 AS score FROM p)
SELECT request_id, rank, shop_id, distance, score FROM (
  SELECT request_id, shop_id, distance, score,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC NULLS LAST, shop_id) AS INTEGER) AS rank
  FROM ps
) t WHERE rank <= 20"""

NEARBY_WITHIN_RADIUS_SQL = f"""
WITH o AS (SELECT DISTINCT request_id, latitude, longitude, radius_m FROM nearby_request
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND radius_m IS NOT NULL),
p AS (
  SELECT o.request_id, o.radius_m, s.id AS shop_id, s.remark_score,
    CAST(ceil(1 + 1000 * {_hav('o.latitude', 'o.longitude', 's.latitude', 's.longitude', SQL_R)}) AS BIGINT) AS distance
  FROM o, shop s
),
ps AS (SELECT *, CASE WHEN distance = 1 THEN NULL ELSE 0.95 / log10(distance) END
                + 0.05 * CAST(remark_score AS DOUBLE) / 5 AS score FROM p WHERE distance <= radius_m)
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC NULLS LAST, shop_id) AS INTEGER) AS rank,
  shop_id, distance, score
FROM ps"""

ADMIN_DASHBOARD_COUNTS_SQL = """
SELECT (SELECT count(*) FROM app_user) AS user_count, (SELECT count(*) FROM shop) AS shop_count,
  (SELECT count(*) FROM category) AS category_count, (SELECT count(*) FROM seller) AS seller_count"""

CATEGORY_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sort DESC, id) AS INTEGER) AS pos, id, name, icon_url, sort FROM category"""

SHOP_ADMIN_PAGE_SQL = """
WITH p AS (SELECT id, name, seller_id, category_id, row_number() OVER (ORDER BY id) AS pos FROM shop)
SELECT CAST(p.pos AS BIGINT) AS pos, p.id, p.name,
  CASE WHEN s.id IS NULL THEN NULL ELSE struct_pack(id := s.id, name := s.name, disabled_flag := s.disabled_flag) END AS seller,
  CASE WHEN c.id IS NULL THEN NULL ELSE struct_pack(id := c.id, name := c.name) END AS category,
  (SELECT count(*) FROM shop) AS total_rows, CAST(ceil((SELECT count(*) FROM shop) / 20) AS BIGINT) AS total_pages
FROM p LEFT JOIN seller s ON s.id = p.seller_id LEFT JOIN category c ON c.id = p.category_id
WHERE p.pos <= 20"""

SELLER_ADMIN_PAGE_SQL = """
SELECT CAST(pos AS BIGINT) AS pos, id, name, remark_score, disabled_flag,
  (SELECT count(*) FROM seller) AS total_rows, CAST(ceil((SELECT count(*) FROM seller) / 20) AS BIGINT) AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM seller) t WHERE pos <= 20"""

ENRICH_SHOPS_SQL = """
SELECT p.id, p.name, p.remark_score, p.price_per_man, p.latitude, p.longitude,
  CASE WHEN s.id IS NULL THEN NULL ELSE
    struct_pack(id := s.id, name := s.name, remark_score := s.remark_score, disabled_flag := s.disabled_flag) END AS seller,
  CASE WHEN c.id IS NULL THEN NULL ELSE struct_pack(id := c.id, name := c.name, sort := c.sort) END AS category
FROM shop p LEFT JOIN seller s ON s.id = p.seller_id LEFT JOIN category c ON c.id = p.category_id"""

TRIM_SHOP_STRINGS_SQL = "SELECT id, " + ", ".join(
    f"{_trim_ctrl(c)} AS {c}" for c in ("name", "tags", "start_time", "end_time", "address", "icon_url")
) + " FROM shop"

LEGACY_PASSWORD_DIGEST_SQL = f"""
SELECT DISTINCT signup_id, to_base64(unhex(md5({_trim_ctrl('password')}))) AS digest
FROM signup WHERE password IS NOT NULL"""

_FIELD_CHECKS = ", ".join(
    [f"CASE WHEN {_blank(c)} THEN '{c}' END" for c in ("name", "start_time", "end_time", "address", "icon_url")]
    + [f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ("price_per_man", "latitude", "longitude", "category_id", "seller_id")]
)

VALIDATE_SHOP_FIELDS_SQL = f"""
SELECT submission_id, msg IS NULL AS valid, msg AS err_msg FROM (
  SELECT DISTINCT submission_id, nullif(concat_ws(',', {_FIELD_CHECKS}), '') AS msg FROM shop_submission
) t"""

CHECK_SHOP_REFERENCES_SQL = """
SELECT submission_id, CASE WHEN reason IS NOT NULL THEN 10005 END::INTEGER AS err_code, reason FROM (
  SELECT DISTINCT b.submission_id,
    CASE WHEN s.id IS NULL THEN 'seller missing' WHEN s.disabled_flag = 1 THEN 'seller disabled'
         WHEN c.id IS NULL THEN 'category missing' END AS reason
  FROM shop_submission b LEFT JOIN seller s ON s.id = b.seller_id LEFT JOIN category c ON c.id = b.category_id
  WHERE b.seller_id IS NOT NULL AND b.category_id IS NOT NULL
) t"""

SEARCH_DOCUMENT_REBUILD_SQL = """
SELECT s.id, s.name, s.tags, CAST(s.latitude AS VARCHAR) || ',' || CAST(s.longitude AS VARCHAR) AS location,
  CAST(s.remark_score AS DOUBLE) AS remark_score, s.price_per_man, s.category_id, c.name AS category_name, s.seller_id,
  CAST(e.remark_score AS DOUBLE) AS seller_remark_score, e.disabled_flag AS seller_disabled_flag
FROM shop s JOIN category c ON c.id = s.category_id JOIN seller e ON e.id = s.seller_id"""

CATALOGUE_SNAPSHOT_SQL = """
SELECT id, created_at, updated_at, name, remark_score, price_per_man, latitude, longitude, category_id, tags,
  start_time, end_time, address, seller_id, icon_url FROM shop"""

_VALID_RATING = "user_id IS NOT NULL AND shop_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0 AND 5"

RATINGS_INGEST_SQL = f"SELECT user_id, shop_id, rating FROM behavior WHERE {_VALID_RATING}"

RATINGS_EXPORT_CSV_SQL = f"""
SELECT '"' || CAST(user_id AS VARCHAR) || '","' || CAST(shop_id AS VARCHAR) || '","' || CAST(rating AS VARCHAR) || '"'
  AS line FROM behavior WHERE {_VALID_RATING}"""

DISTINCT_RATING_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS ord, user_id FROM (
  SELECT DISTINCT user_id FROM behavior WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 5
) t"""

_KEPT_CLICKS = f"""
kept AS (
  SELECT user_id, age, upper({_trim_space('gender')}) AS gender, shop_id, remark_score, price_per_man, is_click
  FROM click_sample
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND age IS NOT NULL AND remark_score IS NOT NULL
    AND price_per_man IS NOT NULL AND is_click IN (0, 1) AND upper({_trim_space('gender')}) IN ('M', 'F')
),
scale AS (SELECT min(remark_score) AS lo, max(remark_score) AS hi FROM kept)"""


def _features(age: str, gender: str, rating: str, price: str) -> str:
    ind = "CASE WHEN {} THEN 1.0 ELSE 0.0 END"
    parts = [
        ind.format(f"{age} < 25"), ind.format(f"{age} >= 25 AND {age} < 35"), ind.format(f"{age} >= 35 AND {age} < 50"),
        ind.format(f"{age} >= 50"), ind.format(f"{gender} = 'M'"), ind.format(f"{gender} = 'F'"),
        f"CASE WHEN hi = lo THEN 0.0 ELSE (CAST({rating} AS DOUBLE) - lo) / (hi - lo) END",
        ind.format(f"{price} < 50"), ind.format(f"{price} >= 50 AND {price} < 100"),
        ind.format(f"{price} >= 100 AND {price} < 200"), ind.format(f"{price} >= 200"),
    ]
    return "CAST([" + ", ".join(parts) + "] AS DOUBLE[])"


CLICK_SAMPLE_INGEST_SQL = "WITH " + _KEPT_CLICKS.strip() + """
SELECT user_id, age, gender, shop_id, remark_score, price_per_man, is_click FROM kept"""

CLICK_FEATURE_ENCODING_SQL = "WITH " + _KEPT_CLICKS.strip() + f"""
SELECT user_id, shop_id, {_features('age', 'gender', 'remark_score', 'price_per_man')} AS features,
  CAST(is_click AS DOUBLE) AS label FROM kept, scale"""

FEATURE_FILE_ROUNDTRIP_SQL = "WITH " + _KEPT_CLICKS.strip() + f"""
SELECT {_features('age', 'gender', 'remark_score', 'price_per_man')} AS features, CAST(is_click AS DOUBLE) AS label
FROM kept, scale"""

_RECALL = f"""
items AS (
  SELECT user_id, i, CAST({_trim_space('item')} AS VARCHAR) AS item FROM (
    SELECT user_id, unnest(string_split(shop_ids, ',')) AS item, unnest(range(1, len(string_split(shop_ids, ',')) + 1)) AS i
    FROM recommend
  ) t
),
clean AS (
  SELECT user_id, CAST(item AS BIGINT) AS shop_id, min(i) AS i FROM items
  WHERE regexp_full_match(item, '[+-]?[0-9]+') GROUP BY user_id, CAST(item AS BIGINT)
),
lists AS (SELECT user_id, shop_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY i) AS INTEGER) AS pos FROM clean),
own_users AS (SELECT DISTINCT user_id FROM lists),
recall AS (
  SELECT u.id AS user_id, l.pos, l.shop_id, 'own' AS source FROM app_user u JOIN lists l ON l.user_id = u.id
  UNION ALL
  SELECT u.id, l.pos, l.shop_id, 'default' FROM app_user u JOIN lists l ON l.user_id = 9999999
  WHERE u.id NOT IN (SELECT user_id FROM own_users)
)"""

RECALL_WITH_FALLBACK_SQL = "WITH " + _RECALL.strip() + "\nSELECT user_id, pos, shop_id, source FROM recall"

CLICK_PROBABILITY_FIXED_MODEL_SQL = "WITH " + _KEPT_CLICKS.strip() + "," + _RECALL.strip() + f""",
ages AS (
  SELECT user_id, age FROM (
    SELECT user_id, age, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, age) AS n
    FROM click_sample WHERE age IS NOT NULL GROUP BY user_id, age
  ) t WHERE n = 1
),
cand AS (
  SELECT r.user_id, r.shop_id, r.pos AS recall_pos,
    {_features('a.age', "CASE u.gender WHEN 1 THEN 'M' WHEN 2 THEN 'F' END", 's.remark_score', 's.price_per_man')} AS x
  FROM recall r JOIN shop s ON s.id = r.shop_id LEFT JOIN app_user u ON u.id = r.user_id
  LEFT JOIN ages a ON a.user_id = r.user_id, scale
),
scored AS (SELECT user_id, shop_id, recall_pos, 1 / (1 + exp(-(x[7] - x[11]))) AS probability FROM cand)
SELECT user_id, shop_id, recall_pos, probability,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, recall_pos) AS INTEGER) AS rank
FROM scored"""

REFERENCE = {
    "admin_dashboard_counts": ADMIN_DASHBOARD_COUNTS_SQL,
    "category_listing": CATEGORY_LISTING_SQL,
    "shop_admin_page": SHOP_ADMIN_PAGE_SQL,
    "seller_admin_page": SELLER_ADMIN_PAGE_SQL,
    "enrich_shops": ENRICH_SHOPS_SQL,
    "trim_shop_strings": TRIM_SHOP_STRINGS_SQL,
    "legacy_password_digest": LEGACY_PASSWORD_DIGEST_SQL,
    "validate_shop_fields": VALIDATE_SHOP_FIELDS_SQL,
    "check_shop_references": CHECK_SHOP_REFERENCES_SQL,
    "search_document_rebuild": SEARCH_DOCUMENT_REBUILD_SQL,
    "catalogue_snapshot": CATALOGUE_SNAPSHOT_SQL,
    "ratings_ingest": RATINGS_INGEST_SQL,
    "ratings_export_csv": RATINGS_EXPORT_CSV_SQL,
    "distinct_rating_users": DISTINCT_RATING_USERS_SQL,
    "click_sample_ingest": CLICK_SAMPLE_INGEST_SQL,
    "click_feature_encoding": CLICK_FEATURE_ENCODING_SQL,
    "feature_file_roundtrip": FEATURE_FILE_ROUNDTRIP_SQL,
    "recall_with_fallback": RECALL_WITH_FALLBACK_SQL,
    "click_probability_fixed_model": CLICK_PROBABILITY_FIXED_MODEL_SQL,
    "validate_search_requests": VALIDATE_SEARCH_REQUESTS_SQL,
    "click_sample_file_roundtrip": CLICK_SAMPLE_INGEST_SQL,
    "tag_tokens": TAG_TOKENS_SQL,
    "segment_names_fine": SEGMENT_NAMES_FINE_SQL,
    "segment_keywords_coarse": SEGMENT_KEYWORDS_COARSE_SQL,
    "term_postings": TERM_POSTINGS_SQL,
    "term_statistics": TERM_STATISTICS_SQL,
    "name_match_bm25": NAME_MATCH_BM25_SQL,
    "search_name_plain": SEARCH_NAME_PLAIN_SQL,
    "infer_request_categories": INFER_REQUEST_CATEGORIES_SQL,
    "intent_recall_expansion": INTENT_RECALL_EXPANSION_SQL,
    "shop_search": SHOP_SEARCH_SQL,
    "shop_search_category_boost": SHOP_SEARCH_CATEGORY_BOOST_SQL,
    "search_tag_facets": SEARCH_TAG_FACETS_SQL,
}


# -- change log ---------------------------------------------------------------------------------
FLAT_CTES = f"""
ce AS (SELECT DISTINCT ON (seq) * FROM change_entry ORDER BY seq),
ce_rows AS (
  SELECT seq, executed_at, schema_name, table_name, event_type,
    unnest(range(1, len(rows) + 1)) AS row_idx, unnest(rows) AS r FROM ce
),
ce_img AS (
  SELECT seq, CAST(row_idx AS INTEGER) AS row_idx, executed_at, schema_name, table_name, event_type,
    CASE WHEN r.after IS NOT NULL AND len(r.after) > 0 THEN r.after ELSE r.before END AS im,
    CASE WHEN r.after IS NOT NULL AND len(r.after) > 0 THEN 'after' ELSE 'before' END AS side
  FROM ce_rows
),
flat AS (
  SELECT *, CASE WHEN regexp_full_match({_trim_space("(list_filter(im, lambda x: x.name = 'id'))[-1].value")}, '[+-]?[0-9]+')
    THEN TRY_CAST({_trim_space("(list_filter(im, lambda x: x.name = 'id'))[-1].value")} AS BIGINT) END AS id
  FROM ce_img
),
routed AS (
  SELECT * FROM flat WHERE schema_name = 'shopdb' AND table_name IN ('shop', 'seller', 'category') AND id IS NOT NULL
)"""


def image_text(column: str, image: str = "im") -> str:
    """The last value listed for ``column`` in an image, or null."""
    return f"(list_filter({image}, lambda x: x.name = '{column}'))[-1].value"


def parse_text(text: str, sql_type: str) -> str:
    """Image text parsed to ``sql_type`` the way the Spark jobs parse it; null when it does not."""
    t = _trim_space(text)
    if sql_type in ("BIGINT", "INTEGER"):
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END"
    if sql_type.startswith("DECIMAL"):
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({t} AS {sql_type}) END")
    if sql_type == "TIMESTAMP":
        return f"try_strptime({t}, '%Y-%m-%d %H:%M:%S')"
    return text


def default_value(sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return "''"
    if sql_type == "TIMESTAMP":
        return "CAST(NULL AS TIMESTAMP)"
    return f"CAST(0 AS {sql_type})"


SHOP_COLUMNS = [
    ("id", "BIGINT"), ("created_at", "TIMESTAMP"), ("updated_at", "TIMESTAMP"), ("name", "VARCHAR"),
    ("remark_score", "DECIMAL(2,1)"), ("price_per_man", "INTEGER"), ("latitude", "DECIMAL(10,6)"),
    ("longitude", "DECIMAL(10,6)"), ("category_id", "INTEGER"), ("tags", "VARCHAR"), ("start_time", "VARCHAR"),
    ("end_time", "VARCHAR"), ("address", "VARCHAR"), ("seller_id", "BIGINT"), ("icon_url", "VARCHAR"),
]
SELLER_COLUMNS = [
    ("id", "BIGINT"), ("name", "VARCHAR"), ("created_at", "TIMESTAMP"), ("updated_at", "TIMESTAMP"),
    ("remark_score", "DECIMAL(2,1)"), ("disabled_flag", "INTEGER"),
]
CATEGORY_COLUMNS = [
    ("id", "INTEGER"), ("created_at", "TIMESTAMP"), ("updated_at", "TIMESTAMP"), ("name", "VARCHAR"),
    ("icon_url", "VARCHAR"), ("sort", "INTEGER"),
]


def applied_table_cte(table: str, columns: list[tuple[str, str]], name: str) -> str:
    """CTE ``name``: ``table`` after the latest routed image per id; deletes drop the row."""
    cols = []
    for col, typ in columns:
        if col == "id":
            cols.append(f"CAST(coalesce(j.id, j._lid) AS {typ}) AS id")
            continue
        new = parse_text(image_text(col), typ)
        cols.append(
            f"CASE WHEN j._lid IS NULL THEN j.{col} ELSE coalesce({new}, "
            f"CASE WHEN j.id IS NULL THEN {default_value(typ)} ELSE j.{col} END) END AS {col}"
        )
    return f"""
{name}_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_idx DESC) AS n
                 FROM routed WHERE table_name = '{table}') t WHERE n = 1
),
{name} AS (
  SELECT {", ".join(cols)} FROM (
    SELECT b.*, l.id AS _lid, l.event_type AS _event, l.im FROM {table} b FULL OUTER JOIN {name}_latest l ON l.id = b.id
  ) j WHERE j._event IS NULL OR j._event <> 'DELETE'
)"""


def _documents(shop: str, category: str, seller: str) -> str:
    return f"""
SELECT s.id, s.name, s.tags, CAST(s.latitude AS VARCHAR) || ',' || CAST(s.longitude AS VARCHAR) AS location,
  CAST(s.remark_score AS DOUBLE) AS remark_score, s.price_per_man, s.category_id, c.name AS category_name, s.seller_id,
  CAST(e.remark_score AS DOUBLE) AS seller_remark_score, e.disabled_flag AS seller_disabled_flag
FROM {shop} s JOIN {category} c ON c.id = s.category_id JOIN {seller} e ON e.id = s.seller_id"""


AFFECTED_DOCUMENTS_SQL = _with(FLAT_CTES) + f"""
, docs AS ({_documents("shop", "category", "seller")})
SELECT * FROM docs d
WHERE d.seller_id IN (SELECT id FROM routed WHERE table_name = 'seller')
   OR d.category_id IN (SELECT id FROM routed WHERE table_name = 'category')
   OR d.id IN (SELECT id FROM routed WHERE table_name = 'shop')"""

_APPLIED = (
    FLAT_CTES,
    applied_table_cte("shop", SHOP_COLUMNS, "new_shop"),
    applied_table_cte("seller", SELLER_COLUMNS, "new_seller"),
    applied_table_cte("category", CATEGORY_COLUMNS, "new_category"),
)

APPLY_CHANGE_IMAGES_SQL = _with(*_APPLIED) + "\nSELECT " + ", ".join(c for c, _ in SHOP_COLUMNS) + " FROM new_shop"

REFRESH_SEARCH_DOCUMENTS_SQL = _with(*_APPLIED) + _documents("new_shop", "new_category", "new_seller")



_RESOLVED_TERMS = "SELECT k AS keyword, term, count(*) AS qtf FROM kw_coarse GROUP BY k, term"
_TYPED_TERMS = "SELECT k AS keyword, token AS term, count(*) AS qtf FROM kw_coarse GROUP BY k, token"

UNANSWERED_KEYWORDS_SQL = _with(*_SEARCH_BASE, _eligible(0.0)) + f"""
, asked AS (
  SELECT request_id, keyword, {_trim_space(f"lower(translate(keyword, '{_q(FULLWIDTH_FORMS)}', '{_q(ASCII_FORMS)}'))")} AS folded,
    request_id NOT IN (SELECT request_id FROM scored) AS failed
  FROM accepted
),
matched AS (
  SELECT keyword, shop_id FROM kw_match
  UNION SELECT i.keyword, s.id FROM intents i JOIN shop s ON s.category_id = i.category_id
),
found AS (SELECT keyword, count(*) AS n FROM matched GROUP BY keyword)
SELECT a.folded AS keyword, count(*) AS requests, count(*) FILTER (failed) AS unanswered, coalesce(max(f.n), 0) AS recalled
FROM asked a LEFT JOIN found f ON f.keyword = a.keyword GROUP BY a.folded HAVING count(*) FILTER (failed) > 0"""

_ELIGIBLE_COUNTS = "SELECT request_id, count(DISTINCT shop_id) AS n FROM scored GROUP BY request_id"
SEARCH_SYNONYM_EXPANSION_SQL = f"""
WITH typed AS ({_with(*[p.replace(_RESOLVED_TERMS, _TYPED_TERMS) for p in (*_SEARCH_BASE, _eligible(0.0))])}
  SELECT request_id, shop_id, row_number() OVER (PARTITION BY request_id ORDER BY rank_key, shop_id) AS rank FROM scored
),
both_sides AS ({_with(*_SEARCH_BASE, _eligible(0.0))} {_ELIGIBLE_COUNTS}),
{REQUESTS_CTES}
SELECT a.request_id, coalesce(t.shop_ids, []) AS shop_ids, coalesce(t.n, 0) AS recalled, coalesce(b.n, 0) AS recalled_both
FROM accepted a
LEFT JOIN (SELECT request_id, list(shop_id ORDER BY rank) FILTER (rank <= 10) AS shop_ids, count(*) AS n FROM typed GROUP BY request_id) t
  ON t.request_id = a.request_id
LEFT JOIN both_sides b ON b.request_id = a.request_id"""


def _over_new_tables(sql: str) -> str:
    return re.sub(r"\b(FROM|JOIN) (shop|seller|category)\b", r"\1 new_\2", sql)


SEARCH_AFTER_CHANGES_SQL = _with(*_APPLIED, *[_over_new_tables(p) for p in (*_SEARCH_BASE, _eligible(0.0))]) + _top_hits()

REFERENCE.update({
    "search_after_changes": SEARCH_AFTER_CHANGES_SQL,
    "unanswered_keywords": UNANSWERED_KEYWORDS_SQL,
    "search_synonym_expansion": SEARCH_SYNONYM_EXPANSION_SQL,
    "affected_documents": AFFECTED_DOCUMENTS_SQL,
    "apply_change_images": APPLY_CHANGE_IMAGES_SQL,
    "refresh_search_documents": REFRESH_SEARCH_DOCUMENTS_SQL,
})


# -- bulk writes ------------------------------------------------------------------------------
INGEST_SHOPS_SQL = f"""
WITH subs AS (SELECT *, nullif(concat_ws(',', {_FIELD_CHECKS}), '') AS msg FROM (SELECT DISTINCT * FROM shop_submission) d),
checked AS (
  SELECT b.*,
    CASE WHEN b.seller_id IS NULL OR b.category_id IS NULL THEN NULL
         WHEN s.id IS NULL THEN 'seller missing' WHEN s.disabled_flag = 1 THEN 'seller disabled'
         WHEN c.id IS NULL THEN 'category missing' END AS reason,
    s.name AS seller_name, c.name AS category_name
  FROM subs b LEFT JOIN seller s ON s.id = b.seller_id LEFT JOIN category c ON c.id = b.category_id
),
ok AS (SELECT *, row_number() OVER (ORDER BY submitted_at, submission_id) AS n FROM checked WHERE msg IS NULL AND reason IS NULL)
SELECT submission_id, (SELECT coalesce(max(id), 0) FROM shop) + n AS id, {_trim_ctrl('name')} AS name, price_per_man,
  latitude, longitude, category_id, coalesce({_trim_ctrl('tags')}, '') AS tags, {_trim_ctrl('start_time')} AS start_time,
  {_trim_ctrl('end_time')} AS end_time, {_trim_ctrl('address')} AS address, seller_id, {_trim_ctrl('icon_url')} AS icon_url,
  CAST(0 AS DECIMAL(2,1)) AS remark_score, seller_name, category_name
FROM ok"""

INGEST_USERS_SQL = f"""
WITH s AS (
  SELECT DISTINCT signup_id, submitted_at, {_trim_ctrl('telphone')} AS telphone, {_trim_ctrl('password')} AS password,
    {_trim_ctrl('nick_name')} AS nick_name, gender FROM signup
),
f AS (
  SELECT *, ({_blank('telphone')} OR {_blank('password')} OR {_blank('nick_name')} OR gender IS NULL) AS blank FROM s
),
g AS (
  SELECT f.*, telphone IN (SELECT telphone FROM app_user) AS taken,
    CASE WHEN NOT blank THEN row_number() OVER (PARTITION BY CASE WHEN NOT blank THEN telphone END
                                                ORDER BY submitted_at, signup_id) END AS k
  FROM f
),
e AS (SELECT *, CASE WHEN blank THEN 10005 WHEN taken OR k > 1 THEN 20001 END AS err FROM g),
ok AS (SELECT *, row_number() OVER (ORDER BY submitted_at, signup_id) AS n FROM e WHERE err IS NULL)
SELECT signup_id, CAST(NULL AS INTEGER) AS err_code, (SELECT coalesce(max(id), 0) FROM app_user) + n AS id, telphone,
  to_base64(unhex(md5(password))) AS password, nick_name, gender FROM ok
UNION ALL
SELECT signup_id, CAST(err AS INTEGER), NULL, NULL, NULL, NULL, NULL FROM e WHERE err IS NOT NULL"""

# -- ratings and clicks carried back ------------------------------------------------------------
_CLICKED = "SELECT DISTINCT user_id, shop_id FROM click_sample WHERE is_click = 1"

DEFAULT_RECOMMENDATION_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY users DESC, shop_id) AS INTEGER) AS pos, shop_id, users FROM (
  SELECT shop_id, count(*) AS users FROM ({_CLICKED}) c WHERE shop_id IN (SELECT id FROM shop) GROUP BY shop_id
) n ORDER BY pos LIMIT 20"""

RECOMMENDATION_QUALITY_SQL = "WITH " + _RECALL.strip() + f""",
clicked AS ({_CLICKED}),
clicks AS (SELECT user_id, count(*) AS n FROM clicked GROUP BY user_id),
shown AS (
  SELECT r.source, r.user_id, r.pos, r.shop_id, k.n, c.shop_id IS NOT NULL AS hit
  FROM recall r JOIN clicks k ON k.user_id = r.user_id
  LEFT JOIN clicked c ON c.user_id = r.user_id AND c.shop_id = r.shop_id
),
cuts AS (SELECT unnest([5, 10, 20]) AS k),
per_user AS (
  SELECT s.source, c.k, s.user_id, s.n, count(*) FILTER (s.hit AND s.pos <= c.k) AS hits,
    coalesce(sum(1 / log2(s.pos + 1)) FILTER (s.hit AND s.pos <= c.k), 0) AS gained
  FROM shown s CROSS JOIN cuts c GROUP BY s.source, c.k, s.user_id, s.n
),
variety AS (SELECT s.source, c.k, count(DISTINCT s.shop_id) AS shops FROM shown s JOIN cuts c ON s.pos <= c.k GROUP BY s.source, c.k)
SELECT p.source, CAST(p.k AS INTEGER) AS k, count(*) AS users, any_value(v.shops) AS shops, avg(CASE WHEN p.hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(CAST(p.hits AS DOUBLE) / p.k) AS precision, avg(CAST(p.hits AS DOUBLE) / p.n) AS recall,
  avg(p.gained / list_sum(list_transform(range(1, least(p.k, p.n) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
FROM per_user p JOIN variety v ON v.source = p.source AND v.k = p.k GROUP BY p.source, p.k"""

REFRESH_REMARK_SCORES_SQL = """
WITH used AS (
  SELECT DISTINCT user_id, shop_id, rating FROM (SELECT * FROM behavior UNION ALL SELECT * FROM panel_rating) r
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
sums AS (SELECT shop_id, count(*) AS n, sum(rating) AS total FROM used GROUP BY shop_id),
scored AS (
  SELECT s.id, s.seller_id, coalesce(u.n, 0) AS ratings,
    coalesce((20 * u.total + u.n) // (2 * u.n), CAST(s.remark_score * 10 AS BIGINT)) AS tenths
  FROM shop s LEFT JOIN sums u ON u.shop_id = s.id
),
sellers AS (SELECT seller_id, (2 * sum(tenths) + count(*)) // (2 * count(*)) AS tenths FROM scored GROUP BY seller_id)
SELECT s.id, s.ratings, CAST(s.tenths / 10.0 AS DECIMAL(2,1)) AS remark_score, s.seller_id,
  CASE WHEN e.id IS NOT NULL THEN CAST(m.tenths / 10.0 AS DECIMAL(2,1)) END AS seller_remark_score
FROM scored s LEFT JOIN sellers m ON m.seller_id = s.seller_id LEFT JOIN seller e ON e.id = s.seller_id"""

CLICK_SAMPLES_FROM_RATINGS_SQL = f"""
WITH counted AS (SELECT user_id, age, count(*) AS n FROM click_sample WHERE age IS NOT NULL GROUP BY user_id, age),
ages AS (SELECT user_id, age FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, age) AS k FROM counted) c WHERE k = 1)
SELECT b.user_id, a.age, CASE u.gender WHEN 1 THEN 'M' ELSE 'F' END AS gender, b.shop_id, CAST(s.remark_score AS DOUBLE) AS remark_score,
  s.price_per_man, CAST(max(b.rating) > 0 AS INTEGER) AS is_click
FROM behavior b JOIN app_user u ON u.id = b.user_id JOIN ages a ON a.user_id = b.user_id JOIN shop s ON s.id = b.shop_id
WHERE {_VALID_RATING.replace("user_id", "b.user_id").replace("shop_id", "b.shop_id")} AND u.gender IN (1, 2)
GROUP BY b.user_id, a.age, u.gender, b.shop_id, s.remark_score, s.price_per_man"""

REFERENCE.update({
})

REFERENCE.update({"ingest_shops": INGEST_SHOPS_SQL, "ingest_users": INGEST_USERS_SQL})
