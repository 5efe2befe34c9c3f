"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each statement runs over the input tables registered as views under their
own names (``rating_events``, ``members``, ``movies``, ``model_runs``,
``user_factors``, ``item_factors``, ``orders``, ``lineitem``,
``embeddings``, ``rating_lines``). The tests compare the Spark jobs with
them. Statements are assembled from shared common-table expressions so each
rule (R, the split, the chosen model, rounding) is written once.
"""

from __future__ import annotations

# R: valid events, re-rates merged by maximum.
R = """r AS (
  SELECT user_id, item_id, max(rating) AS rating FROM rating_events
  WHERE user_id BETWEEN 0 AND 2147483647 AND item_id BETWEEN 0 AND 2147483647
    AND isfinite(rating) AND rating >= 1 AND rating <= 5
  GROUP BY user_id, item_id)"""

# The fixed hash split of R.
SPLIT = """s AS (
  SELECT *, CAST('0x' || substr(md5(concat_ws(':', 42, user_id, item_id)), 1, 8) AS BIGINT) % 100 < 80
    AS is_train FROM r),
train AS (SELECT user_id, item_id, rating FROM s WHERE is_train),
test AS (SELECT user_id, item_id, rating FROM s WHERE NOT is_train)"""

# The chosen model M (latest complete run) and its usable vectors.
MODEL = """m AS (
  SELECT model_id, rank FROM model_runs WHERE status = 'complete'
  ORDER BY trained_at DESC LIMIT 1),
uf AS (
  SELECT DISTINCT f.id, CAST(f.features AS DOUBLE[]) AS v FROM user_factors f JOIN m USING (model_id)
  WHERE f.features IS NOT NULL AND len(f.features) = m.rank
    AND list_bool_and(list_transform(f.features, lambda x: isfinite(x)))),
itf AS (
  SELECT DISTINCT f.id, CAST(f.features AS DOUBLE[]) AS v FROM item_factors f JOIN m USING (model_id)
  WHERE f.features IS NOT NULL AND len(f.features) = m.rank
    AND list_bool_and(list_transform(f.features, lambda x: isfinite(x))))"""

# Stand-in ratings from the order tables.
STANDIN = """sr AS (
  SELECT user_id, item_id, rating FROM (
    SELECT o_custkey AS user_id, l_partkey AS item_id,
           CAST(ceil(max(l_quantity) / 10) AS DOUBLE) AS rating
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
    GROUP BY 1, 2)
  WHERE rating BETWEEN 1 AND 5 AND user_id BETWEEN 0 AND 2147483647
    AND item_id BETWEEN 0 AND 2147483647)"""

# Stand-in model from the fixed embeddings.
EMB = """e AS (
  SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS v, coalesce(label, 0) AS label FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))),
eu AS (SELECT id, v FROM e WHERE id % 5 = 0),
ei AS (SELECT id, v, label FROM e WHERE id % 5 <> 0)"""


def _model(suffix: str, model_id: str) -> str:
    """Usable vectors of one named run, as ``uf<suffix>`` and ``itf<suffix>``."""
    out = []
    for side, table in (("uf", "user_factors"), ("itf", "item_factors")):
        out.append(f"""{side}{suffix} AS (
  SELECT DISTINCT f.id, CAST(f.features AS DOUBLE[]) AS v FROM {table} f JOIN model_runs mr USING (model_id)
  WHERE mr.model_id = '{model_id}' AND f.features IS NOT NULL AND len(f.features) = mr.rank
    AND list_bool_and(list_transform(f.features, lambda x: isfinite(x))))""")
    return ",\n".join(out)


def _round(x: str) -> str:
    return f"floor(({x}) * 1e6 + 0.5) / 1e6"


def _stats(source: str, by: str | None) -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""WITH {R}
SELECT {key}count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM {source} {group}"""


def _top_users(seen: str | None, subset: str = "", name: str = "top", suffix: str = "") -> str:
    """Top 10 items per user of M; ``seen`` is a relation of excluded pairs."""
    anti = f"WHERE NOT EXISTS (SELECT 1 FROM {seen} x WHERE x.user_id = u.id AND x.item_id = i.id)" \
        if seen else ""
    return f"""{name} AS (
  SELECT user_id, item_id, score, rank FROM (
    SELECT u.id AS user_id, i.id AS item_id, {_round('list_dot_product(u.v, i.v)')} AS score,
           CAST(row_number() OVER (PARTITION BY u.id ORDER BY {_round('list_dot_product(u.v, i.v)')} DESC,
                                   i.id) AS INTEGER) AS rank
    FROM uf{suffix} u {subset} CROSS JOIN itf{suffix} i {anti})
  WHERE rank <= 10)"""


def _cosine_top(src: str, scale: str = "1.0") -> str:
    return f"""sv AS (SELECT id, list_transform(v, lambda x: x * ({scale})) AS v FROM {src}),
nz AS (SELECT id, v, sqrt(list_dot_product(v, v)) AS n FROM sv WHERE sqrt(list_dot_product(v, v)) > 0),
pairs AS (
  SELECT a.id, b.id AS neighbor_id, {_round('list_dot_product(a.v, b.v) / (a.n * b.n)')} AS similarity
  FROM nz a JOIN nz b ON a.id <> b.id)
SELECT id, neighbor_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= 10"""


def _rating_cosine(src: str) -> str:
    return f"""nrm AS (SELECT item_id, sqrt(sum(rating * rating)) AS n FROM {src} GROUP BY item_id),
co AS (
  SELECT a.item_id AS id, b.item_id AS neighbor_id, sum(a.rating * b.rating) AS dot
  FROM {src} a JOIN {src} b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2),
sim AS (
  SELECT co.id, co.neighbor_id, {_round('co.dot / (na.n * nb.n)')} AS similarity
  FROM co JOIN nrm na ON na.item_id = co.id JOIN nrm nb ON nb.item_id = co.neighbor_id)
SELECT id, neighbor_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
  FROM sim) WHERE rank <= 10"""


def _metrics(pred: str) -> str:
    return f"""SELECT sqrt(avg(CASE WHEN prediction IS NOT NULL THEN (prediction - rating) ^ 2 END)) AS rmse,
       avg(CASE WHEN prediction IS NOT NULL THEN (prediction - rating) ^ 2 END) AS mse,
       avg(CASE WHEN prediction IS NOT NULL THEN abs(prediction - rating) END) AS mae,
       CASE WHEN var_pop(CASE WHEN prediction IS NOT NULL THEN rating END) > 0 THEN
         1 - avg(CASE WHEN prediction IS NOT NULL THEN (prediction - rating) ^ 2 END)
             / var_pop(CASE WHEN prediction IS NOT NULL THEN rating END) END AS r2,
       count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored
FROM {pred}"""


BIASES = """mu AS (SELECT avg(rating) AS mu FROM train),
bi AS (SELECT item_id, sum(rating - mu) / count(*) AS b_i, count(*) AS n_i FROM train, mu GROUP BY item_id),
bu AS (SELECT t.user_id, sum(t.rating - mu - bi.b_i) / count(*) AS b_u, count(*) AS n_u
       FROM train t JOIN bi USING (item_id), mu GROUP BY t.user_id)"""

BASELINE_PRED = f"""bp AS (
  SELECT t.user_id, t.item_id, t.rating,
         {_round('mu + coalesce(b_i, 0) + coalesce(b_u, 0)')} AS prediction
  FROM test t CROSS JOIN mu LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id))"""

KEEP_UNKNOWN = f"""pk AS (
  SELECT t.user_id, t.item_id, t.rating,
         {_round('list_dot_product(u.v, i.v)')} AS prediction
  FROM test t LEFT JOIN uf u ON u.id = t.user_id LEFT JOIN itf i ON i.id = t.item_id)"""


def _kv(prefix: str, rows: str, key: str, value: str) -> str:
    return f"""SELECT '{prefix}:' || CAST({key} AS VARCHAR) AS key,
       string_agg(CAST({value} AS VARCHAR), ',' ORDER BY rank) AS value
FROM {rows} GROUP BY {key}"""


POPULAR_COUNT = """pop AS (
  SELECT item_id, CAST(n AS DOUBLE) AS score,
         CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT item_id, count(*) AS n FROM r GROUP BY item_id)
  QUALIFY rank <= 10)"""

FILL = f"""fill AS (
  SELECT t.user_id, t.item_id, t.score, t.rank, 'model' AS source
  FROM top t WHERE t.user_id IN (SELECT user_id FROM members)
  UNION ALL
  SELECT mb.user_id, p.item_id, p.score, p.rank, 'popular' AS source
  FROM (SELECT DISTINCT user_id FROM members) mb CROSS JOIN pop p
  WHERE mb.user_id NOT IN (SELECT user_id FROM top))"""

# Dump-line parsing, as in the dump-line loader.
LINES = r"""pl AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') = '' AS is_blank,
         string_split(line, '::') AS f FROM rating_lines),
pf AS (
  SELECT *, len(f) AS n_fields,
    CASE WHEN len(f) = 3 THEN regexp_replace(f[1], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') END AS fu,
    CASE WHEN len(f) = 3 THEN regexp_replace(f[2], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') END AS fi,
    CASE WHEN len(f) = 3 THEN regexp_replace(f[3], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') END AS fr
  FROM pl WHERE NOT is_blank),
pv AS (
  SELECT *,
    CASE WHEN regexp_full_match(fu, '[+-]?[0-9]+') THEN TRY_CAST(fu AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(fi, '[+-]?[0-9]+') THEN TRY_CAST(fi AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(fr, '(?i)[+-]?nan') THEN CAST('nan' AS DOUBLE)
         WHEN regexp_full_match(fr, '(?i)[+-]?infinity') THEN
           CASE WHEN starts_with(fr, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         WHEN regexp_full_match(fr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fr AS DOUBLE)
    END AS rating
  FROM pf),
pp AS (
  SELECT *, n_fields = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS parsed FROM pv),
acc AS (
  SELECT user_id, item_id, max(rating) AS rating FROM pp
  WHERE parsed AND user_id BETWEEN 0 AND 2147483647 AND item_id BETWEEN 0 AND 2147483647
    AND isfinite(rating) AND rating BETWEEN 1 AND 5
  GROUP BY 1, 2)"""


# Each pair's last rating by event time.
LATEST = """
SELECT user_id, item_id, arg_max(rating, (rated_at, event_id)) AS rating, max(rated_at) AS rated_at,
       arg_max(event_id, (rated_at, event_id)) AS event_id
FROM rating_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
  AND isfinite(rating) AND rating BETWEEN 1 AND 5
GROUP BY 1, 2"""

# List quality of ``lists`` (user_id, item_id, rank) against the test split.
RANKING = """rel AS (SELECT user_id, item_id FROM test WHERE rating >= 4),
nrel AS (SELECT user_id, count(*) AS n FROM rel GROUP BY 1),
hits AS (
  SELECT l.user_id, l.rank, row_number() OVER (PARTITION BY l.user_id ORDER BY l.rank) AS nth
  FROM lists l JOIN rel USING (user_id, item_id)),
pu AS (SELECT user_id, count(*) AS h, sum(nth / rank) AS ap, sum(1 / log2(rank + 1)) AS dcg
       FROM hits GROUP BY 1),
per AS (
  SELECT coalesce(h, 0) / 10 AS p, coalesce(h, 0) / n AS rc, coalesce(ap, 0) / least(n, 10) AS ap,
         coalesce(dcg, 0) / list_sum(list_transform(range(1, least(n, 10) + 1), lambda i: 1 / log2(i + 1)))
           AS ndcg
  FROM nrel LEFT JOIN pu USING (user_id))
SELECT count(*) AS n_users, avg(p) AS precision_at_k, avg(rc) AS recall_at_k, avg(ap) AS map_at_k,
       avg(ndcg) AS ndcg_at_k FROM per"""


QUERIES: dict[str, str] = {
    "split_ratings": f"WITH {R}, {SPLIT} SELECT user_id, item_id, rating, is_train FROM s",
    "ingest_rating_events": f"WITH {R} SELECT * FROM r",
    "rating_stats_overall": _stats("r", None),
    "rating_stats_by_user": _stats("r", "user_id"),
    "rating_stats_by_item": _stats("r", "item_id"),
    "rating_histogram": _stats("r", "rating"),
    "rating_stats_by_client": """
SELECT lower(regexp_replace(client, '^[ \\t\\n\\r\\f\\x0b]+|[ \\t\\n\\r\\f\\x0b]+$', '', 'g')) AS client,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND rating BETWEEN 1 AND 5
GROUP BY 1""",
    "monthly_rating_activity": """
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
  AND isfinite(rating) AND rating BETWEEN 1 AND 5
GROUP BY 1""",
    "ratings_from_events_mean": """
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_events
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND rating BETWEEN 1 AND 5
GROUP BY 1, 2""",
    "latest_rating_per_pair": LATEST,
    "validate_ratings": """
WITH d AS (SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating FROM rating_events),
c AS (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n FROM d)
SELECT event_id, user_id, item_id, rating, reason FROM (
  SELECT *, CASE
    WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'null_field'
    WHEN user_id NOT BETWEEN 0 AND 2147483647 OR item_id NOT BETWEEN 0 AND 2147483647 THEN 'id_out_of_range'
    WHEN NOT isfinite(rating) OR rating < 1 OR rating > 5 THEN 'rating_out_of_range'
    WHEN n > 1 THEN 'duplicate_pair' END AS reason FROM c)
WHERE reason IS NOT NULL""",
    "validate_rating_references": """
WITH d AS (SELECT DISTINCT ON (event_id) event_id, user_id, item_id FROM rating_events)
SELECT event_id, user_id, item_id, reason FROM (
  SELECT *, CASE
    WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) THEN 'unknown_user'
    WHEN item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item'
    END AS reason FROM d)
WHERE reason IS NOT NULL""",
    "cold_members": f"""WITH {R}
SELECT user_id, joined_at FROM members WHERE user_id NOT IN (SELECT user_id FROM r)""",
    "unrated_catalog_items": f"""WITH {R}
SELECT item_id, title, added_at FROM movies WHERE item_id NOT IN (SELECT item_id FROM r)""",
    "clean_rating_log": """
SELECT event_id, user_id, item_id, CASE WHEN isfinite(rating) THEN rating END AS rating,
       rated_at, received_at,
       lower(regexp_replace(client, '^[ \\t\\n\\r\\f\\x0b]+|[ \\t\\n\\r\\f\\x0b]+$', '', 'g')) AS client
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)""",
    "guest_account_impact": f"""WITH {R},
ev AS (SELECT count(DISTINCT event_id) AS all_events,
              count(DISTINCT CASE WHEN user_id = 1 THEN event_id END) AS n_events FROM rating_events),
pr AS (SELECT count(*) AS all_pairs, count(*) FILTER (WHERE user_id = 1) AS n_pairs FROM r)
SELECT n_events, n_events / all_events AS share_events, n_pairs, n_pairs / all_pairs AS share_pairs,
       CAST(n_pairs * (n_pairs - 1) / 2 AS BIGINT) AS n_co_pairs FROM ev, pr""",
    "popular_items_by_count": f"WITH {R}, {POPULAR_COUNT} SELECT item_id, score, rank FROM pop",
    "popular_items_by_mean": f"""WITH {R}
SELECT item_id, score, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM (SELECT item_id, {_round('avg(rating)')} AS score FROM r GROUP BY item_id)
QUALIFY rank <= 10""",
    "popular_items_by_genre": f"""WITH {R},
g AS (SELECT DISTINCT item_id,
        lower(regexp_replace(unnest(genres), '^[ \\t\\n\\r\\f\\x0b]+|[ \\t\\n\\r\\f\\x0b]+$', '', 'g')) AS genre
      FROM movies),
c AS (SELECT item_id, count(*) AS n_ratings FROM r GROUP BY item_id)
SELECT genre, item_id, n_ratings, rank FROM (
  SELECT g.genre, c.item_id, c.n_ratings,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY c.n_ratings DESC, c.item_id) AS INTEGER) AS rank
  FROM c JOIN g USING (item_id) WHERE g.genre IS NOT NULL AND g.genre <> '')
WHERE rank <= 10""",
    "baseline_predictions": f"WITH {R}, {SPLIT}, {BIASES}, {BASELINE_PRED} SELECT * FROM bp",
    "baseline_biases": f"""WITH {R}, {SPLIT}, {BIASES}
SELECT 'item' AS side, item_id AS id, {_round('b_i')} AS bias, n_i AS n_ratings FROM bi
UNION ALL SELECT 'user', user_id, {_round('b_u')}, n_u FROM bu""",
    "rating_metrics_baseline": f"WITH {R}, {SPLIT}, {BIASES}, {BASELINE_PRED} {_metrics('bp')}",
    "rating_metrics_global_mean": f"""WITH {R}, {SPLIT},
gm AS (SELECT t.*, (SELECT avg(rating) FROM train) AS prediction FROM test t) {_metrics('gm')}""",
    "predict_ratings": f"""WITH {R}, {SPLIT}, {MODEL}
SELECT t.user_id, t.item_id, t.rating, {_round('list_dot_product(u.v, i.v)')} AS prediction
FROM test t JOIN uf u ON u.id = t.user_id JOIN itf i ON i.id = t.item_id""",
    "predict_ratings_keep_unknown": f"WITH {R}, {SPLIT}, {MODEL}, {KEEP_UNKNOWN} SELECT * FROM pk",
    "rating_metrics_model": f"WITH {R}, {SPLIT}, {MODEL}, {KEEP_UNKNOWN} {_metrics('pk')}",
    "model_coverage": f"""WITH {R}, {MODEL}
SELECT 'user' AS side, count(DISTINCT user_id) AS n_ids,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT id FROM uf)) AS n_known,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM uf)) AS n_unknown FROM r
UNION ALL
SELECT 'item', count(DISTINCT item_id),
       count(DISTINCT item_id) FILTER (WHERE item_id IN (SELECT id FROM itf)),
       count(DISTINCT item_id) FILTER (WHERE item_id NOT IN (SELECT id FROM itf)) FROM r
UNION ALL
SELECT 'pair', count(*),
       count(*) FILTER (WHERE user_id IN (SELECT id FROM uf) AND item_id IN (SELECT id FROM itf)),
       count(*) FILTER (WHERE NOT (user_id IN (SELECT id FROM uf) AND item_id IN (SELECT id FROM itf))) FROM r""",
    "recommend_for_users": f"WITH {R}, {MODEL}, {_top_users('r')} SELECT * FROM top",
    "recommend_including_seen": f"WITH {MODEL}, {_top_users(None)} SELECT * FROM top",
    "exclude_seen": f"""WITH {R}, {MODEL}, {_top_users(None)}
SELECT * FROM top t WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = t.user_id AND r.item_id = t.item_id)""",
    "recommend_for_new_members": f"""WITH {R}, {MODEL}, {_top_users('r')}
SELECT * FROM top WHERE user_id IN (
  SELECT user_id FROM members
  WHERE joined_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND joined_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')""",
    "recommend_for_items": f"""WITH {R}, {MODEL}
SELECT item_id, user_id, score, rank FROM (
  SELECT i.id AS item_id, u.id AS user_id, {_round('list_dot_product(u.v, i.v)')} AS score,
         CAST(row_number() OVER (PARTITION BY i.id ORDER BY {_round('list_dot_product(u.v, i.v)')} DESC, u.id)
              AS INTEGER) AS rank
  FROM itf i CROSS JOIN uf u
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.id AND r.item_id = i.id))
WHERE rank <= 10""",
    "recommendations_with_titles": f"""WITH {R}, {MODEL}, {_top_users('r')}
SELECT t.user_id, t.rank, t.item_id, mv.title FROM top t LEFT JOIN movies mv USING (item_id)""",
    "fill_cold_start": f"WITH {R}, {MODEL}, {_top_users('r')}, {POPULAR_COUNT}, {FILL} SELECT * FROM fill",
    "member_lists_export": f"""WITH {R}, {MODEL}, {_top_users('r')}, {POPULAR_COUNT}, {FILL}
{_kv('user', 'fill', 'user_id', 'item_id')}""",
    "user_lists_from_saved_model": f"""WITH {R}, {MODEL}, {_top_users('r')}
{_kv('user', 'top', 'user_id', 'item_id')}""",
    "popular_list_export": f"""WITH {R}, {POPULAR_COUNT}
SELECT 'popular:count' AS key, string_agg(CAST(item_id AS VARCHAR), ',' ORDER BY rank) AS value FROM pop""",
    "similar_items_by_factors": f"WITH {MODEL}, {_cosine_top('itf')}",
    "similar_users_by_factors": f"WITH {MODEL}, {_cosine_top('uf')}",
    "similar_items_export": f"""WITH {MODEL}, nb AS (WITH {_cosine_top('itf')})
{_kv('item', 'nb', 'id', 'neighbor_id')}""",
    "similar_items_by_ratings": f"WITH {R}, {_rating_cosine('r')}",
    "similar_items_by_ratings_capped": f"""WITH {R},
rc AS (SELECT user_id, item_id, rating FROM r
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) <= 100),
{_rating_cosine('rc')}""",
    "rating_neighbors_export": f"""WITH {R}, nb AS (WITH {_rating_cosine('r')})
{_kv('item', 'nb', 'id', 'neighbor_id')}""",
    "purge_deleted_accounts": f"""WITH {LINES},
a AS (
  SELECT 'rating_events' AS source, user_id FROM rating_events
  UNION ALL SELECT 'user_factors', id FROM user_factors
  UNION ALL SELECT 'rating_lines', user_id FROM pp WHERE parsed)
SELECT source, user_id, count(*) AS n_rows FROM a
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) GROUP BY 1, 2""",
    "neighbors_for_unknown_titles": f"""WITH {R}, {MODEL},
g AS (SELECT item_id, list_sort(list_distinct(list_filter(list_transform(genres, lambda x:
        lower(regexp_replace(x, '^[ \\t\\n\\r\\f\\x0b]+|[ \\t\\n\\r\\f\\x0b]+$', '', 'g'))), lambda x: x <> ''))) AS g FROM movies),
c AS (SELECT item_id, count(*) AS n FROM r GROUP BY item_id),
p AS (
  SELECT a.item_id AS id, b.item_id AS neighbor_id, coalesce(c.n, 0) AS n,
         {_round('len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g)))')} AS similarity
  FROM g a JOIN g b ON list_has_any(a.g, b.g) LEFT JOIN c ON c.item_id = b.item_id
  WHERE a.item_id NOT IN (SELECT id FROM itf) AND b.item_id IN (SELECT id FROM itf))
SELECT id, neighbor_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, n DESC, neighbor_id) AS INTEGER) AS rank FROM p)
WHERE rank <= 10""",
    "rating_text_roundtrip": f"WITH {STANDIN} SELECT * FROM sr",
    "factor_health_check": """
WITH runs AS (SELECT model_id, max(rank) AS rank FROM model_runs GROUP BY model_id),
f AS (SELECT 'user' AS side, * FROM user_factors UNION ALL SELECT 'item' AS side, * FROM item_factors),
k AS (SELECT side, model_id, id, count(*) AS n_rows, any_value(features) AS features FROM f GROUP BY 1, 2, 3)
SELECT side, model_id, id, issue, n_rows FROM (
  SELECT k.*, CASE
    WHEN runs.rank IS NULL THEN 'unknown_run'
    WHEN features IS NULL THEN 'null_vector'
    WHEN len(features) <> runs.rank THEN 'wrong_length'
    WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'non_finite'
    WHEN list_bool_and(list_transform(features, lambda x: x = 0)) THEN 'zero_vector'
    WHEN n_rows > 1 THEN 'repeated' END AS issue
  FROM k LEFT JOIN runs USING (model_id))
WHERE issue IS NOT NULL""",
    "parse_rating_lines": f"WITH {LINES} SELECT file_name, line_no, user_id, item_id, rating FROM pp WHERE parsed",
    "rating_line_rejects": f"""WITH {LINES}
SELECT file_name, line_no, line, CASE WHEN n_fields <> 3 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM pp WHERE NOT parsed""",
    "ingest_rating_files": f"WITH {LINES} SELECT * FROM acc",
    "upsert_ratings": f"""WITH {LINES},
up AS (
  SELECT user_id, item_id, arg_max(rating, (rated_at, event_id)) AS rating, max(rated_at) AS updated_at
  FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
  WHERE user_id BETWEEN 0 AND 2147483647 AND item_id BETWEEN 0 AND 2147483647 AND rated_at IS NOT NULL
    AND isfinite(rating) AND rating BETWEEN 1 AND 5
  GROUP BY 1, 2)
SELECT coalesce(up.user_id, acc.user_id) AS user_id, coalesce(up.item_id, acc.item_id) AS item_id,
       coalesce(up.rating, acc.rating) AS rating,
       CASE WHEN up.user_id IS NOT NULL THEN 'event' ELSE 'file' END AS source, up.updated_at
FROM acc FULL OUTER JOIN up ON acc.user_id = up.user_id AND acc.item_id = up.item_id""",
    "stream_latest_rating_per_pair": LATEST,
    "stream_ratings_ingest": f"WITH {R} SELECT * FROM r",
    "stream_item_rating_stats": """
SELECT item_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating) AND rating BETWEEN 1 AND 5
GROUP BY item_id""",
    "stream_daily_rating_counts": """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users,
       avg(CASE WHEN isfinite(rating) AND rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE rated_at IS NOT NULL
GROUP BY 1""",
    "save_and_reload_model": f"""WITH {MODEL}
SELECT 'user' AS side, id, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS dim, unnest(v) AS value FROM uf
UNION ALL
SELECT 'item' AS side, id, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS dim, unnest(v) AS value FROM itf""",
    "catalog_coverage": f"""WITH {R}, {MODEL}, {_top_users('r')},
pi AS (SELECT item_id, count(DISTINCT user_id) AS n FROM top GROUP BY 1),
cat AS (SELECT count(DISTINCT item_id) AS n FROM movies)
SELECT (SELECT n FROM cat) AS n_catalog, count(DISTINCT item_id) AS n_recommended,
       count(DISTINCT item_id) / (SELECT n FROM cat) AS coverage, count(DISTINCT user_id) AS n_lists,
       (SELECT item_id FROM pi ORDER BY n DESC, item_id LIMIT 1) AS top_item,
       (SELECT n FROM pi ORDER BY n DESC, item_id LIMIT 1) AS top_item_lists
FROM top""",
    "model_list_overlap": f"""WITH {R}, {MODEL}, {_model('_old', 'als-20261201')},
{_top_users('r')}, {_top_users('r', name='top_old', suffix='_old')},
lo AS (SELECT user_id, list(item_id ORDER BY rank) AS l FROM top_old GROUP BY 1),
ln AS (SELECT user_id, list(item_id ORDER BY rank) AS l FROM top GROUP BY 1)
SELECT coalesce(lo.user_id, ln.user_id) AS user_id,
       CAST(coalesce(len(lo.l), 0) AS INTEGER) AS n_old, CAST(coalesce(len(ln.l), 0) AS INTEGER) AS n_new,
       CAST(len(list_intersect(coalesce(lo.l, []), coalesce(ln.l, []))) AS INTEGER) AS n_common,
       coalesce(lo.l, []) = coalesce(ln.l, []) AS same_order
FROM lo FULL OUTER JOIN ln ON lo.user_id = ln.user_id""",
    "serving_store_delta": f"""WITH {R}, {MODEL}, {_model('_old', 'als-20261201')},
{_top_users('r')}, {_top_users('r', name='top_old', suffix='_old')},
kn AS ({_kv('user', 'top', 'user_id', 'item_id')}),
ko AS ({_kv('user', 'top_old', 'user_id', 'item_id')})
SELECT coalesce(kn.key, ko.key) AS key, CASE WHEN kn.key IS NULL THEN 'delete' ELSE 'set' END AS action,
       kn.value AS value
FROM ko FULL OUTER JOIN kn ON ko.key = kn.key
WHERE kn.key IS NULL OR ko.key IS NULL OR kn.value <> ko.value""",
    "ranking_metrics_model": f"""WITH {R}, {SPLIT}, {MODEL}, {_top_users('train', name='lists')},
{RANKING}""",
    "ranking_metrics_popular": f"""WITH {R}, {SPLIT},
pos AS (SELECT item_id, count(*) AS n FROM train GROUP BY 1),
lists AS (
  SELECT user_id, item_id, rank FROM (
    SELECT u.user_id, p.item_id,
           row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.item_id) AS rank
    FROM (SELECT DISTINCT user_id FROM r) u CROSS JOIN pos p
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.item_id = p.item_id))
  WHERE rank <= 10),
{RANKING}""",
    "item_audience_export": f"""WITH {R}, {MODEL},
aud AS (
  SELECT item_id, user_id, rank FROM (
    SELECT i.id AS item_id, u.id AS user_id,
           row_number() OVER (PARTITION BY i.id ORDER BY {_round('list_dot_product(u.v, i.v)')} DESC, u.id) AS rank
    FROM itf i CROSS JOIN uf u
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.id AND r.item_id = i.id))
  WHERE rank <= 10)
{_kv('audience', 'aud', 'item_id', 'user_id')}""",
    "late_arrival_profile": """
WITH d AS (
  SELECT lower(regexp_replace(client, '^[ \\t\\n\\r\\f\\x0b]+|[ \\t\\n\\r\\f\\x0b]+$', '', 'g')) AS client,
         epoch_us(received_at) - epoch_us(rated_at) AS d
  FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
  WHERE rated_at IS NOT NULL AND received_at IS NOT NULL)
SELECT client, count(*) AS n_events, count(*) FILTER (WHERE d > 86400000000) AS n_late,
       count(*) FILTER (WHERE d > 86400000000) / count(*) AS share_late,
       max(d) / 86400000000.0 AS max_delay_days, count(*) FILTER (WHERE d < 0) AS n_clock_ahead
FROM d GROUP BY 1""",
}
