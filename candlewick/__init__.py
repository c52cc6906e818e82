"""Daily equity analytics on Spark.

Turns stored price bars, landed vendor quotes, option-chain responses,
exchange end-of-day derivative files and raw headline feeds into feature
tables: technical indicators and trading signals, put/call ratios with
rolling anomaly scores, and deduplicated headline sentiment.  Every job is a
DataFrame plan over all symbols at once; the few sequential recurrences run
in one Arrow-batched grouped pass per symbol.
"""

__all__ = ["config", "schemas", "session"]
