"""Defaults shared by the jobs. Every value here is a parameter of the job using it."""

from __future__ import annotations

# Nightly price bands of the price dimension, as (lower_bound, upper_bound) pairs in
# band order; both bounds are inclusive and whole currency units, so prices such as
# 50.50 fall between two bands and get no band.
PRICE_BANDS: tuple[tuple[int, int], ...] = (
    (0, 50),
    (51, 70),
    (71, 100),
    (101, 150),
    (151, 2147483647),
)

# A review score at or above POSITIVE_THRESHOLD is positive; at or below
# NEGATIVE_THRESHOLD it is negative; anything in between is neutral.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05

# Constants of the rule-based compound polarity score (Hutto and Gilbert, ICWSM 2014):
# all-capitals emphasis, booster/dampener step and its decay for 1, 2, 3 tokens back,
# negation factor, weights before/after a contrastive "but", exclamation and question
# mark amplifiers, and the normalisation constant alpha.
SENTIMENT_CAPS_INCREMENT = 0.733
SENTIMENT_BOOSTER_STEP = 0.293
SENTIMENT_BOOSTER_DECAY = (1.0, 0.95, 0.9)
SENTIMENT_NEGATION_FACTOR = -0.74
SENTIMENT_BUT_WEIGHTS = (0.5, 1.5)
SENTIMENT_EXCLAMATION_STEP = 0.292
SENTIMENT_EXCLAMATION_MAX = 4
SENTIMENT_QUESTION_STEP = 0.18
SENTIMENT_QUESTION_MANY = 0.96
SENTIMENT_ALPHA = 15.0

# Lines per position block when reassembling review records; a block is the unit
# of work of the carry-forward window, so it bounds the size of any one window task.
REVIEW_BLOCK_LINES = 1 << 12

# Row bound under which a relation may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
