"""Named defaults of the daily jobs.

Values here are the business parameters of the pipelines: run date of the
landed data set, signal thresholds, the topic list and the stand-in
sentiment lexicon.  Every job takes them as arguments; these are only the
defaults used when a caller does not pass its own.
"""

from datetime import date

# Run date of the landed data set: the last session the daily jobs refresh up to.
RUN_DATE = date(2024, 6, 28)

# Models learn from what was known before this date and are tested from it on.
LEARN_BEFORE = date(2024, 4, 1)

# Suffix the price vendor appends to an exchange symbol to form its ticker.
VENDOR_SUFFIX = ".NS"

# Stored ratio date assumed when the put/call history is still empty.
EMPTY_PCR_HISTORY_DATE = date(2020, 1, 1)

# RSI overbought / oversold thresholds.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Put/call ratio level thresholds (HIGH_PCR above, LOW_PCR below).
PCR_HIGH = 1.3
PCR_LOW = 0.7

# Rolling put/call window length (rows) and spike/dip z threshold.
PCR_WINDOW = 5
PCR_SPIKE_Z = 2.0
# Spike/dip threshold of the whole-history z-score.
PCR_GLOBAL_SPIKE_Z = 1.0

# Band around the rolling mean for the band flag, and trade-label levels.
PCR_BAND = 0.2
PCR_SELL_ABOVE = 1.2
PCR_BUY_BELOW = 0.8

# Rows of stored put/call history carried into the next run as rolling context.
PCR_CONTEXT_ROWS = 4

# Articles the articles feed returns per request.
ARTICLES_PER_REQUEST = 50

# Topic phrases of the market-news topic filter.
TOPIC_TERMS = ("crude prices", "the rupee", "bond yields", "central bank", "tariff", "inflation")

# Stand-in sentiment lexicon (not a trained model): positive and negative cue words.
POSITIVE_WORDS = ("surges", "gains", "rallies", "jumps", "climbs", "beats", "upgrade", "record",
                  "profit", "growth", "strong", "soars")
NEGATIVE_WORDS = ("falls", "slumps", "drops", "plunges", "slides", "misses", "downgrade", "loss",
                  "probe", "weak", "default", "cuts")

# Class labels of the three sentiment logits, in logit order.
SENTIMENT_LABELS = ("Negative", "Neutral", "Positive")
