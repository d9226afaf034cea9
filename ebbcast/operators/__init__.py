"""DataFrame transformations.

All operators follow these conventions:

* ``accounts`` has one row per ``id``, with its closing ``balance`` as of its ``update_date``.
* ``transactions`` has ``account_id``, ``txn_date`` and a signed ``amount``. It has no primary key,
  so duplicate rows all count. Rows with a null account or date are ignored, and a null amount is
  treated as 0.
* Outflows stay negative.
* Data may be heavily skewed towards one account. Such an account's raw transactions are never
  shuffled by account alone: they are pre-aggregated per day or bucket, so the date range bounds
  the row count.
"""
