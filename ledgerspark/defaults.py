"""Default parameters. Jobs take each of them as an argument or as an input table."""

from datetime import date

# Fallback category for merchants that match no rule.
UNCATEGORIZED = "Other"

# Values of ``source_tag``: a row is new until it has been published.
NEW = "new"
HISTORICAL = "historical"

# Merchant keywords and their categories, highest priority first.
CATEGORY_RULES = (
    ("WALMART", "Grocery"),
    ("OUTLET", "Shopping"),
    ("POPEYES", "Food"),
    ("UBER", "Food"),
    ("DOORDASH", "Food"),
    ("FIDO", "Utility"),
    ("MOBILE", "Utility"),
    ("DOLLAR", "Shopping"),
    ("CAW MARKET", "Grocery"),
    ("PAYMENT", "Bills"),
    ("FRESHCO", "Grocery"),
    ("TIM HORTONS", "Food"),
    ("AMAZON", "Shopping"),
    ("HM", "Shopping"),
    ("MCDONALDS", "Food"),
    ("SHOPPERS", "Shopping"),
    ("SK", "Grocery"),
    ("BANFF", "trip"),
    ("WINNIPEG", "trip"),
    ("CALGARY", "trip"),
    ("VICTORIA", "trip"),
    ("CASHBACK", "cashback"),
    ("ONROUTE", "trip"),
    ("RESTAURANT", "Food"),
    ("INDIA", "Food"),
    ("CHICKF", "Food"),
    ("INSTACART", "Grocery"),
    ("PIZZA", "Food"),
    ("PAAN", "Food"),
    ("AW", "Food"),
    ("LCBO", "Food"),
    ("WINNERS", "Shopping"),
    ("MARKET", "Food"),
    ("ARDEN", "Shopping"),
    ("CEI", "Food"),
    ("BASICS", "Grocery"),
    ("FALLS", "trip"),
    ("STARBUCKS", "Food"),
    ("SEPHORA", "Shopping"),
)

# Monthly spending limit per category.
BUDGETS = (
    ("Food", 120),
    ("Shopping", 0),
    ("Grocery", 110),
    ("Bills", 300),
    ("Utility", 39),
    ("trip", 10),
    ("cashback", 10),
    ("Other", 100),
)

# Months of known high spending.
HIGH_SPEND_MONTHS = (date(2024, 10, 1), date(2025, 5, 1), date(2025, 6, 1))

# Sender address of the bank's alert emails.
BANK_SENDER = "notices@quillmere.example"

# Regex for purchase alerts: group 1 captures the amount and group 2 the merchant.
ALERT_PATTERN = r"(?i)(?:for|of) \$([0-9]+\.[0-9]{2}) (?:at|to|from)?\s*([A-Za-z0-9 &/#'\-]+?)(?: on your|\.|$)"

# Day of the month on which a billing cycle starts.
CYCLE_START_DAY = 15

# Window size, in transactions, for the rolling mean and standard deviation.
ROLLING_WINDOW_ROWS = 5

# Parameter grid for the threshold sweep.
SWEEP_Z_THRESHOLDS = (2.5, 3.0, 3.5)
SWEEP_BUDGET_THRESHOLDS = (1.0, 1.1)
SWEEP_OTHER_RATIO_THRESHOLDS = (0.2, 0.3, 0.4)

# Forecast settings: categories, horizon (also the holdout length) and trend flexibility.
FORECAST_CATEGORIES = ("Food", "Grocery", "Utility")
HORIZON_MONTHS = 3
CATEGORY_FLEXIBILITY = 0.3
TOTAL_FLEXIBILITY = 0.6

# Minimum months of history needed to estimate yearly seasonality.
MIN_SEASONAL_MONTHS = 24

# Before forecasting, total monthly expenses are limited to this range and these months are excluded.
TOTAL_SPEND_RANGE = (-1000, -10)
EXCLUDED_MONTHS = (date(2025, 6, 1),)

# Embedding dimension of the external encoder, and number of documents retrieved per request.
EMBEDDING_DIM = 64
RETRIEVAL_TOP_K = 20
# Minimum recall for approximate nearest-neighbour search.
SEARCH_RECALL = 0.9
