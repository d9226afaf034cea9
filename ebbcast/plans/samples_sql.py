"""DuckDB reference queries for the training sample jobs."""

from ebbcast.plans.ledger_sql import (
    ANCHOR_DATE,
    LEDGER_CTES,
    TOTAL_TYPE,
    WINDOW_FEATURES,
)
from ebbcast.rules import FEATURES, OUTFLOWS

_FEATURES = ", ".join(FEATURES)
_SCALED_FEATURES = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}"""
    for name in FEATURES
)

SLIDING_SAMPLES = f"""
WITH {LEDGER_CTES},
grids AS (
    SELECT account_id, balance, (SELECT min(period) FROM kept) AS lowest,
           (SELECT max(period) - min(period) + 1 FROM kept) AS n
    FROM eligible),
windows AS (SELECT *, unnest(range(n - 6))::INT AS window_start FROM grids),
sums AS (
    SELECT account_id, period, sum(amount) AS amount FROM kept GROUP BY 1, 2, sign(amount)),
spread AS (
    SELECT *, period - lowest - window_start + 1 AS place FROM windows JOIN sums USING (account_id))
SELECT account_id, window_start,
       CASE WHEN window_start + 7 <= n - 4 THEN 'train'
            WHEN window_start + 7 <= n - 2 THEN 'val' ELSE 'test' END AS split,
       {WINDOW_FEATURES},
       coalesce(sum(amount) FILTER (place = 7 AND amount < 0), 0)::{TOTAL_TYPE} AS true_outgoing,
       {ANCHOR_DATE} + 30 * (lowest + window_start) AS first_day,
       bool_or(place BETWEEN 1 AND 7 AND amount <> 0) AS active
FROM spread GROUP BY account_id, window_start, lowest, n"""

TRAINING_DATA = (
    f"SELECT * EXCLUDE (first_day, active) FROM ({SLIDING_SAMPLES}) WHERE active"
)

USABLE_SAMPLES = f"SELECT * FROM ({TRAINING_DATA}) WHERE initial_balance IS NOT NULL"

TEMPORAL_SPLIT = f"""
SELECT window_start, first_day, first_day + 180 AS label_start, first_day + 210 AS label_end, split,
       count(*) FILTER (active) AS n_kept, count(*) FILTER (NOT active) AS n_dropped
FROM ({SLIDING_SAMPLES}) GROUP BY ALL"""

SPLIT_SUMMARY = f"""
SELECT split, count(account_id) AS n_samples, count(DISTINCT account_id) AS n_accounts,
       (sum(n_samples) OVER ())::BIGINT AS n_total,
       round_even(1000 * n_samples / nullif(n_total, 0), 0) / 10 AS share_percent
FROM (VALUES ('train'), ('val'), ('test')) AS splits(split)
LEFT JOIN ({TRAINING_DATA}) USING (split) GROUP BY split"""

FEATURES_AND_LABEL = f"""
SELECT account_id, window_start, split, [{_FEATURES}]::DOUBLE[] AS features,
       true_outgoing::DOUBLE AS label
FROM ({USABLE_SAMPLES})"""

SCALED_SAMPLES = f"""
SELECT account_id, window_start, split, {_SCALED_FEATURES}, true_outgoing FROM ({USABLE_SAMPLES})"""

FEATURE_SUMMARY = f"""
WITH labelled AS (SELECT *, true_outgoing AS label FROM ({USABLE_SAMPLES}))
SELECT split, column_name, count(*) AS n_samples, avg(value)::DOUBLE AS mean_value,
       stddev_pop(value) AS deviation, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value = 0) / count(*) AS zero_share,
       CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END
           AS label_correlation
FROM (UNPIVOT labelled ON {_FEATURES}, true_outgoing INTO NAME column_name VALUE value)
GROUP BY split, column_name"""

BASELINE_METRICS = f"""
WITH naive AS (
    SELECT split, true_outgoing::DOUBLE AS label, outflow_6::DOUBLE AS last_bucket,
           ({" + ".join(OUTFLOWS)})::DOUBLE / 6 AS mean_of_six
    FROM ({USABLE_SAMPLES}))
SELECT split, predictor, count(*) AS n_samples, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       1 - rmse ^ 2 / nullif(var_pop(label), 0) AS r2,
       round_even(1000 * rmse / nullif(abs(avg(label)), 0), 0) / 10 AS rmse_percent
FROM (UNPIVOT naive ON last_bucket, mean_of_six INTO NAME predictor VALUE prediction)
GROUP BY split, predictor"""
