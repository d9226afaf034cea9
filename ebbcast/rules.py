"""Business constants shared by training and serving."""

# A "month" is 30 days, because snapshots are taken on any day of the calendar month.
BUCKET_DAYS = 30

# Lookback length in buckets, and the total sample window including the label bucket.
LOOKBACK = 6
WINDOW_BUCKETS = LOOKBACK + 1

# An account needs strictly more days of history than this to be eligible for training or serving.
TRAINING_HISTORY_DAYS = 180
REQUEST_HISTORY_DAYS = 183

# Number of label buckets held out for the test split. The validation split uses the same number.
TEST_SIZE = 2
SPLITS = ("train", "val", "test")

SEED = 48

# Model inputs in feature vector order. Suffix 1 is the oldest bucket.
INFLOWS = tuple(f"inflow_{bucket}" for bucket in range(1, LOOKBACK + 1))
OUTFLOWS = tuple(f"outflow_{bucket}" for bucket in range(1, LOOKBACK + 1))
FLOW_FEATURES = (*INFLOWS, *OUTFLOWS)
FEATURES = (*FLOW_FEATURES, "initial_balance")
LABEL = "true_outgoing"
