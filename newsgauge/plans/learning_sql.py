"""DuckDB reference SQL for the expected results of the ``learning`` queries expressible in SQL."""

from newsgauge.plans import common_sql as sql

SCORE_QUALITY = f"""
WITH labelled AS (SELECT * FROM {sql.LABELLED_POSTS} WHERE {sql.IS_SCORED}),
scoped AS (
    SELECT 'all' AS scope, NULL AS subreddit, prob_fake, ruled_fake FROM labelled
    UNION ALL
    SELECT 'subreddit', subreddit, prob_fake, ruled_fake FROM labelled WHERE subreddit IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, NULL, NULL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope, subreddit ORDER BY prob_fake NULLS LAST)
              + (count(*) OVER (PARTITION BY scope, subreddit, prob_fake) - 1) / 2 AS mid_rank
    FROM scoped)
SELECT scope, subreddit,
       count(*) FILTER (ruled_fake AND {sql.IS_FAKE}) AS tp,
       count(*) FILTER (NOT ruled_fake AND {sql.IS_FAKE}) AS fp,
       count(*) FILTER (ruled_fake AND {sql.IS_TRUE}) AS fn,
       count(*) FILTER (NOT ruled_fake AND {sql.IS_TRUE}) AS tn,
       tp / nullif(tp + fp, 0) AS fake_precision, tp / nullif(tp + fn, 0) AS fake_recall,
       (sum(mid_rank) FILTER (ruled_fake) - (tp + fn) * (tp + fn + 1) / 2)
           / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
       avg((prob_fake::DOUBLE - ruled_fake::INT) ** 2) AS brier
FROM ranked GROUP BY scope, subreddit
"""

THRESHOLD_SWEEP = f"""
WITH scored AS (
    SELECT prob_fake::DOUBLE AS p, verdict
    FROM posts LEFT JOIN fact_checks USING (post_id) WHERE {sql.IS_SCORED})
SELECT pct::INT AS threshold_pct, count(*) FILTER (p > pct / 100) AS n_flagged,
       count(*) FILTER (p > pct / 100 AND verdict = 'Fake') AS tp,
       count(*) FILTER (p > pct / 100 AND verdict = 'True') AS fp,
       count(*) FILTER (p <= pct / 100 AND verdict = 'Fake') AS fn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, pct DESC) = 1 AS is_best
FROM range(101) cuts(pct) LEFT JOIN scored ON true GROUP BY pct
"""

SCORE_DRIFT = f"""
WITH binned AS (
    SELECT subreddit, {sql.utc_week("post_time")} AS week_start,
           least(floor(prob_fake::DOUBLE * 10), 9) AS own_bin
    FROM posts WHERE subreddit IS NOT NULL AND {sql.IS_SCORED}),
shares AS (
    SELECT subreddit, week_start, bin, count(*) AS n,
           (count(*) FILTER (own_bin = bin) + 1) / (n + 10) AS part
    FROM binned, range(10) bins(bin) GROUP BY subreddit, week_start, bin)
SELECT p.subreddit, p.week_start, p.n AS n_scored, q.n AS n_scored_before,
       sum((p.part - q.part) * ln(p.part / q.part)) AS drift
FROM shares p JOIN shares q
    ON p.subreddit = q.subreddit AND p.bin = q.bin AND p.week_start = q.week_start + 7
GROUP BY ALL
"""

CROSS_VALIDATION = f"""
WITH labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, ruled_fake, {sql.utc_week("post_time")} AS own_week,
           {sql.ALL_TOKENS}[1:510] AS tokens
    FROM {sql.LABELLED_POSTS}),
occurrences AS (SELECT row_no, ruled_fake, own_week, unnest(tokens) AS token FROM labelled),
folds AS (
    SELECT week_start, count(*) FILTER (ruled_fake) AS fakes, count(*) - fakes AS trues
    FROM (SELECT DISTINCT own_week AS week_start FROM labelled) JOIN labelled
        ON own_week != week_start
    GROUP BY week_start HAVING fakes > 0 AND trues > 0),
counts AS (
    SELECT week_start, token, count(*) FILTER (ruled_fake) AS f, count(*) - f AS t
    FROM folds JOIN occurrences ON own_week != week_start GROUP BY week_start, token),
smoothings AS (SELECT unnest([1, 3, 10]) AS smoothing),
weights AS (
    SELECT smoothing, week_start AS own_week, token,
           ln((f + smoothing) / sum(f + smoothing) OVER fold)
           - ln((t + smoothing) / sum(t + smoothing) OVER fold) AS weight
    FROM counts, smoothings WINDOW fold AS (PARTITION BY smoothing, week_start)),
evidence AS (
    SELECT smoothing, row_no, sum(weight) AS z
    FROM occurrences JOIN weights USING (own_week, token) GROUP BY ALL)
SELECT smoothing, week_start, fakes + trues AS n_train, count(*) AS n_test,
       avg(({sql.sigmoid("ln(fakes / trues) + coalesce(z, 0)")} - ruled_fake::INT) ** 2) AS brier
FROM (FROM labelled, smoothings) JOIN folds ON own_week = week_start
     LEFT JOIN evidence USING (smoothing, row_no)
GROUP BY ALL
"""
