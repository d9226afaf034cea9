"""DuckDB reference queries for the request jobs."""

from ebbcast.plans.features_sql import own_grid_features
from ebbcast.plans.samples_sql import USABLE_SAMPLES
from ebbcast.rules import FEATURES


def _parse_date(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE)"


def _parse_money(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(18,2))"


_FEATURES = ", ".join(FEATURES)

PARSED_REQUESTS = f"""
WITH documents AS (SELECT request_id, try_cast(payload AS JSON) AS body FROM forecast_requests),
typed AS (
    SELECT request_id, json_type(body, '$.transactions') = 'ARRAY' AS has_list,
           {_parse_money("body ->> '$.account.balance'")} AS money,
           {_parse_date("body ->> '$.account.update_date'")} AS day,
           list_transform(json_extract(body, '$.transactions[*]'), lambda item: struct_pack(
               txn_date := {_parse_date("item ->> 'date'")},
               amount := {_parse_money("item ->> 'amount'")})) AS items
    FROM documents)
SELECT request_id,
       (has_list AND money IS NOT NULL AND day IS NOT NULL AND len(list_filter(
           items, lambda item: item.txn_date IS NULL OR item.amount IS NULL)) = 0
       ) IS NOT TRUE AS malformed,
       if(malformed, NULL, money) AS balance, if(malformed, NULL, day) AS update_date,
       if(malformed, NULL, len(items))::INT AS n_transactions, if(malformed, NULL, items) AS txns
FROM typed"""

VALIDATED_REQUESTS = f"""
WITH measured AS (
    SELECT *, list_transform(txns, lambda txn: (update_date - txn.txn_date)::INT) AS ages,
           list_max(ages) AS history_days, list_min(ages) AS quiet_days
    FROM ({PARSED_REQUESTS}))
SELECT request_id,
       CASE WHEN malformed THEN 'malformed' WHEN n_transactions = 0 THEN 'no_transactions'
            WHEN quiet_days < 0 THEN 'future_transaction'
            WHEN history_days <= 183 THEN 'short_history' END AS error,
       history_days, quiet_days
FROM measured"""

FLATTENED_REQUESTS = f"""
SELECT request_id, generate_subscripts(txns, 1)::INT AS item_no, unnest(txns, recursive := true),
       balance, update_date
FROM ({PARSED_REQUESTS}) JOIN ({VALIDATED_REQUESTS}) USING (request_id) WHERE error IS NULL"""

REQUEST_FEATURES = f"""
SELECT * EXCLUDE (update_date) FROM ({own_grid_features(FLATTENED_REQUESTS, "request_id")})"""

REQUEST_FEATURE_DRIFT = f"""
WITH trained AS (
    SELECT feature, avg(value)::DOUBLE AS train_mean, stddev_pop(value) AS train_deviation,
           min(value) AS lowest, max(value) AS highest
    FROM (UNPIVOT ({USABLE_SAMPLES}) ON {_FEATURES} INTO NAME feature VALUE value)
    WHERE split = 'train' GROUP BY feature),
asked AS (UNPIVOT ({REQUEST_FEATURES}) ON {_FEATURES} INTO NAME feature VALUE value)
SELECT feature, train_mean, train_deviation, count(value) AS n_requests,
       avg(value)::DOUBLE AS request_mean, stddev_pop(value) AS request_deviation,
       (request_mean - train_mean) / nullif(train_deviation, 0) AS mean_shift,
       count(*) FILTER (value < lowest OR value > highest) AS n_outside
FROM trained LEFT JOIN asked USING (feature) GROUP BY feature, train_mean, train_deviation"""
