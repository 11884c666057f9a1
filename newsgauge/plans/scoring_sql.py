"""DuckDB reference SQL that computes the expected results of the ``scoring`` queries."""

from newsgauge.plans import common_sql as sql
from newsgauge.plans.ingesting_sql import POSTS_AFTER_INGEST

_NEWLY_SCORED = sql.score_with_word_model(
    f"(SELECT * FROM posts WHERE {sql.IS_PENDING})"
)

_TOKENS = f"""(
    SELECT {sql.KEY}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place,
           len(tokens) AS n_tokens
    FROM (SELECT *, {sql.ALL_TOKENS} AS tokens FROM posts))"""

RELIABILITY_FROM_MESSAGES = f"""
SELECT subreddit, count(*) AS n_posts, count(*) FILTER (new_label = 'Fake') AS n_fake,
       avg(new_prob::DOUBLE) AS avg_prob_fake, n_fake / n_posts AS fake_rate,
       1 - avg_prob_fake AS reliability
FROM {sql.score_with_word_model(sql.LATEST_MESSAGES)} WHERE {sql.IS_WATCHED} GROUP BY subreddit
"""

SCORES_OF_CURRENT_DAY = f"""
SELECT {sql.KEY}, new_prob AS prob_fake, new_label AS prediction,
       TIMESTAMPTZ '2025-11-09 23:59:59+00' AS last_checked
FROM {_NEWLY_SCORED} WHERE post_date = DATE '2025-11-09'
"""

SCORES_AFTER_BACKLOG = f"""
SELECT {sql.KEY}, {sql.SCORES} FROM posts WHERE NOT {sql.IS_PENDING}
UNION ALL
SELECT {sql.KEY}, new_prob, new_label, TIMESTAMPTZ '2025-11-17 00:00:00+00' FROM {_NEWLY_SCORED}
"""

# Excludes last_checked, which depends on the run time.
SCORED_MESSAGES = f"""
SELECT {sql.KEY}, subreddit, new_prob AS prob_fake, new_label AS prediction
FROM {sql.score_with_word_model(sql.LATEST_MESSAGES)}
"""

# Also excludes last_checked.
POSTS_AFTER_INGEST_AND_SCORING = f"""
WITH ingested AS MATERIALIZED ({POSTS_AFTER_INGEST})
SELECT {sql.KEY}, title, text, upvotes, prob_fake, prediction FROM ingested WHERE NOT {sql.IS_PENDING}
UNION ALL
SELECT {sql.KEY}, title, text, upvotes, new_prob, new_label
FROM {sql.score_with_word_model(f"(SELECT * FROM ingested WHERE {sql.IS_PENDING})")}
"""

OUTPUT_TIME = r"""if(
    regexp_full_match(post_time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND post_time >= '0001',
    try_strptime(post_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC', NULL)"""
HAS_FINITE_LOGITS = (
    "len(logits) >= 2 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)"
)
SOFTMAX = """(exp(logits[2]::DOUBLE - list_max(logits))
    / list_sum([exp(x::DOUBLE - list_max(logits)) FOR x IN logits]))::FLOAT"""

SCORES_AFTER_MODEL_OUTPUTS = f"""
WITH usable AS (
    SELECT * REPLACE ({OUTPUT_TIME} AS post_time), {SOFTMAX} AS prob_fake, {sql.LABEL} AS prediction,
           scored_at AS last_checked
    FROM model_outputs WHERE {HAS_FINITE_LOGITS}),
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY scored_at DESC, output_id DESC) = 1)
SELECT {sql.KEY}, {sql.SCORES}, true AS was_updated FROM newest SEMI JOIN posts USING ({sql.KEY})
UNION ALL
SELECT {sql.KEY}, {sql.SCORES}, false FROM posts ANTI JOIN newest USING ({sql.KEY})
"""

LABEL_CHANGES = f"""
SELECT subreddit, if({sql.IS_SCORED}, {sql.LABEL}, 'Unscored') AS old_label, new_label AS prediction,
       count(*) AS n_posts, avg(new_prob::DOUBLE) AS avg_prob_fake
FROM {sql.score_with_word_model("posts")} GROUP BY 1, 2, 3
"""

NETWORK_SCORES = f"""
WITH inputs AS (
    SELECT {sql.KEY}, unit_id,
           avg(list_dot_product(embedding::DOUBLE[], in_weights::DOUBLE[])) AS input
    FROM {_TOKENS} JOIN model_tokens USING (token), model_units WHERE place <= 510 GROUP BY ALL),
logits AS (
    SELECT {sql.KEY}, sum(tanh(bias + coalesce(input, 0)) * (out_fake - out_true)) AS z
    FROM (FROM posts, model_units) LEFT JOIN inputs USING ({sql.KEY}, unit_id) GROUP BY ALL)
SELECT {sql.KEY}, {sql.sigmoid("z")}::FLOAT AS prob_fake, {sql.LABEL} AS prediction FROM logits
"""

TOKENIZED_POSTS = f"""
WITH encoded AS (
    SELECT {sql.KEY}, list(coalesce(token_id, 3) ORDER BY place) AS ids,
           count(*) FILTER (token_id IS NULL) AS unknown
    FROM {_TOKENS} LEFT JOIN model_tokens USING (token) WHERE place <= 510 GROUP BY ALL)
SELECT {sql.KEY}, [0::BIGINT] || coalesce(ids, []) || [2] AS input_ids,
       len({sql.ALL_TOKENS})::INT AS n_tokens, coalesce(unknown, 0)::INT AS n_unknown,
       n_tokens > 510 AS truncated
FROM posts LEFT JOIN encoded USING ({sql.KEY})
"""

LONG_POST_SCORES = f"""
WITH pieces AS (
    SELECT {sql.KEY}, (place - 1) // 510 AS piece, count(*) AS n,
           {sql.sigmoid("coalesce(sum(weight_fake - weight_true), 0)")} AS prob
    FROM {_TOKENS} LEFT JOIN model_tokens USING (token) WHERE n_tokens > 510 GROUP BY ALL)
SELECT {sql.KEY}, count(*)::INT AS n_pieces, arg_min(prob, piece) AS first_prob,
       max(prob) AS max_prob, sum(prob * n) / sum(n) AS mean_prob,
       max_prob > {sql.THRESHOLD} AND first_prob <= {sql.THRESHOLD} AS missed_fake
FROM pieces GROUP BY {sql.KEY}
"""

FAKE_SCORE_EXPLANATIONS = f"""
WITH contributions AS (
    SELECT {sql.KEY}, token, count(*)::INT AS n_occurrences,
           count(*) * any_value(weight_fake - weight_true) AS contribution,
           sum(contribution) OVER (PARTITION BY {sql.KEY}) AS z
    FROM {_TOKENS} JOIN model_tokens USING (token) WHERE place <= 510 GROUP BY {sql.KEY}, token)
SELECT {sql.KEY},
       row_number() OVER (PARTITION BY {sql.KEY} ORDER BY contribution DESC, token)::INT AS place,
       token, n_occurrences, contribution
FROM contributions WHERE contribution > 0 AND {sql.sigmoid("z")} > {sql.THRESHOLD}
QUALIFY place <= 3
"""
