"""California presets: recode rules, cut-off years, model settings and default weights.

These are data passed to the operators, not logic: another state's panel
swaps them for its own.
"""

from __future__ import annotations

# Ordered metro recode rules mapping the value series' metro names to the wage
# sheet's names.  The first rule whose conditions all hold wins; each condition
# is (column, accepted values) compared exactly.  Rows no rule matches keep
# their metro.
METRO_RULES: tuple[tuple[tuple[tuple[str, tuple[str, ...]], ...], str], ...] = (
    ((("county", ("San Benito County",)),), "San Benito County"),
    ((("city", ("Santa Ana", "Anaheim", "Irvine")),), "Santa Ana-Anaheim-Irvine"),
    ((("city", ("San Francisco",)),), "San Francisco"),
    ((("metro", ("Sacramento-Roseville-Folsom",)), ("city", ("Yolo",))), "Yolo"),
    ((("metro", ("Sacramento-Roseville-Folsom",)),), "Sacramento-Roseville-Arden-Arcade"),
    ((("metro", ("San Francisco-Oakland-Berkeley",)),), "Oakland-Fremont"),
    ((("metro", ("Los Angeles-Long Beach-Anaheim",)),), "Los Angeles-Long Beach-Glendale"),
)

# Air-quality shares and property-tax figures join the panel from this year on.
RECENT_FROM_YEAR = 2021
# Panel years from this one on are held out from model training.
HELD_OUT_FROM_YEAR = 2023

# The eleven model features in order, and the default label.
FEATURES = (
    "agi", "arson", "property_crimes", "violent_crimes", "rate_30y", "rate_15y",
    "unemployment_rate", "population", "land_area", "density", "facility_count",
)
LABEL = "home_value"
MODEL_COLUMNS = FEATURES + (LABEL,)

SEED = 42
TEST_FRACTION = 0.2
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
CV_FOLDS = 5
FOREST_TREES = 100
# Trees grow as deep as Spark allows; what ends a branch is its share of the
# training rows, which also keeps a forest over any number of rows small enough
# to hold in the driver.
FOREST_MAX_DEPTH = 30
FOREST_LEAF_SHARE = 0.001
FOREST_MAX_BINS = 32
# Split statistics each tree-growing task may hold, in MB, unless the session
# sets it: small enough that eight concurrent tasks fit a one-gigabyte heap.
TREE_MEMORY_SETTING = "spark.hearth.treeMemoryMB"
TREE_MEMORY_MB = 64
BOOSTED_TREES = 200
BOOSTED_STEP = 0.1
BOOSTED_MAX_DEPTH = 5

# The default renter and buyer: hourly income, share of income for housing,
# decision year, objective weights (burden, healthcare, air, unemployment,
# crime, density), air weights (good to hazardous) and crime weights
# (arson, property, violent).
DEFAULT_INCOME = 70.0
DEFAULT_RATIO = 0.4
DEFAULT_YEAR = 2024
DEFAULT_WEIGHTS = (0.4, 0.2, 0.15, 0.1, 0.1, 0.05)
DEFAULT_AIR_WEIGHTS = (0.6, 0.4, -0.6, -0.8, -1.0, -1.2)
DEFAULT_CRIME_WEIGHTS = (1.0, 0.5, 0.7)
# Buying: the budget is ratio * income * 12 * 40.
BUY_MONTHS = 12
BUY_YEARS = 40
# Hours of full-time work in a week.
WEEKLY_HOURS = 40

# Penalty added to an unaffordable candidate's objective.
UNAFFORDABLE_PENALTY = 1_000_000.0
# Objectives are compared after rounding to this many decimals, so the last
# bits of a partition-dependent sum never decide a choice.
OBJECTIVE_DIGITS = 9
# Draws of the sampled search: the annealing schedule (start 1000, cooling
# 0.95, stop below 0.001) takes 270 steps after its starting draw.
SAMPLED_DRAWS = 271
