"""Domain constants: sentiment codes, category axes and shipped settings."""

from __future__ import annotations

# Sentiment codes and their display names (negative, positive, neutral, irrelevant).
LABELS = (0, 1, 2, 3)
LABEL_NAMES = {0: "负面", 1: "正面", 2: "中性", 3: "无关"}

# Keyword slice 4 means "any valid label".
ANY_LABEL_SLICE = 4

# Interaction types: 0 likes, 1 replies, 2 likes + replies.
INTERACTION_TYPES = (0, 1, 2)

# Category axes.  Body types come from car_type, power types from power_type;
# electric (电动) is shown as new energy (新能源).  全部 is every car.
BODY_TYPES = ("SUV", "MPV", "轿车")
POWER_TYPES = ("燃油", "电动")
POWER_DISPLAY = {"燃油": "燃油", "电动": "新能源"}
ALL_CATEGORY = "全部"
CATEGORY_ORDER = (ALL_CATEGORY, "SUV", "MPV", "轿车", "燃油", "新能源")

# Name used for a comment whose car is not in the car dimension.
UNKNOWN_CAR_NAME = "未知车型"
# Separator between car name and text in model input ("name：text").
NAME_SEPARATOR = "："

# Shipped positive-class threshold and the fallback when no config exists.
SHIPPED_THRESHOLD = 0.4
DEFAULT_THRESHOLD = 0.5
THRESHOLD_GRID = (0.36, 0.38, 0.40, 0.42, 0.44, 0.46)
# Weights of the threshold score: positive precision, weighted precision,
# positive F1 and weighted F1.
THRESHOLD_SCORE_WEIGHTS = (0.6, 0.2, 0.1, 0.1)

# Pass marks of the augmentation quality report.
SEMANTIC_PASS = 0.8
CONSISTENCY_PASS = 0.9
RELEVANCE_PASS = 0.6

DEFAULT_SEED = 42
