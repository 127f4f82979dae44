"""Business defaults. Every operator that uses one also takes it as an argument."""

SEED = 42

# Cost in dollars of reviewing one alert, and the fraction of transactions that analysts can review.
REVIEW_COST = 3.0
ALERT_BUDGET = 0.005

TRAIN_FRACTION = 0.7

# Minimum scores that raise an alert for a single record and for a line of an uploaded file.
RECORD_THRESHOLD = 0.5
FILE_THRESHOLD = 0.3

# Sizes of the evenly spaced threshold grids: sweeps (in addition to observed scores), model comparison, monitoring.
SWEEP_GRID_SIZE = 101
COMPARISON_GRID_SIZE = 50
MONITORING_GRID_SIZE = 200

# Resampling: replicates per estimate, transactions per bootstrap period, and the value-at-risk confidence level.
BOOTSTRAP_REPLICATES = 2000
PERIOD_SIZE = 1000
RISK_LEVEL = 0.95
BACKTEST_WINDOWS = 5

# Drift: PSI alert thresholds, and the minimum ratio of a window's average precision to the overall value.
PSI_WARNING = 0.10
PSI_CRITICAL = 0.25
DEGRADATION_RATIO = 0.80
DRIFT_WINDOWS = 6

# Search hits per question, which is also the number of citations per investigation.
SEARCH_TOP_K = 3

# Model features, in report order.
NUMERIC_FEATURES = (
    "distance_km",
    "hour",
    "day_of_week",
    "is_night",
    "age",
    "log_amt",
    "amt_z_by_cat",
    "velocity_24h",
    "city_pop_log",
    "home_deviation_km",
)
CATEGORICAL_FEATURES = ("category", "gender", "state")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Default grouping columns for a score log.
BY_MODEL = ("model",)
