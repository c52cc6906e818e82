"""Explicit schemas of the stored and landed tables and of the raw payloads.

Tables are always read with these schemas, never inferred, so a drifting
file cannot change a job's column types.
"""

from pyspark.sql import types as T

S, D, DT, TS, L, I, B = (T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(),
                         T.LongType(), T.IntegerType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


UNIVERSE = _struct(("symbol", S), ("company", S), ("vendor_ticker", S), ("aliases", T.ArrayType(S)),
                   ("sector", S), ("in_prices", B), ("in_options", B), ("in_news", B),
                   ("lot_size", L), ("listed_on", DT))

BAR_HISTORY = _struct(("trade_date", DT), ("symbol", S), ("open", D), ("high", D), ("low", D),
                      ("close", D), ("volume", L))

QUOTES = _struct(("ticker", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
                 ("volume", L), ("batch_id", L), ("landed_at", TS))

EOD_OPTIONS = _struct(("file_name", S), ("line_no", L), ("instrument", S), ("symbol", S), ("expiry", S),
                      ("strike", D), ("option_type", S), ("contract_name", S), ("open_price", D),
                      ("high_price", D), ("low_price", D), ("close_price", D), ("prev_close", D),
                      ("underlying_price", D), ("open_interest", L), ("change_in_oi", L),
                      ("traded_volume", L), ("traded_value", D), ("trades", L), ("lot_size", L))

EOD_ARCHIVES = _struct(("archive_id", L), ("file_name", S), ("landed_at", TS), ("content", T.BinaryType()))

CHAIN_SNAPSHOTS = _struct(("symbol", S), ("snapshot_date", DT), ("fetched_at", TS), ("http_status", I),
                          ("payload", S))

PCR_HISTORY = _struct(("strike_pr", D), ("put_contracts", L), ("call_contracts", L), ("pcr_ratio", D),
                      ("trade_date", DT), ("company", S), ("expiry_date", DT))

NEWS_PAYLOADS = _struct(("run_id", L), ("request_seq", I), ("feed", S), ("request_symbol", S),
                        ("fetched_at", TS), ("http_status", I), ("payload", S))

SENTIMENT_HISTORY = _struct(("date_text", S), ("finbert_sentiment", D), ("combined_titles", S))

TABLES = {
    "universe": UNIVERSE,
    "bar_history": BAR_HISTORY,
    "quotes": QUOTES,
    "eod_options": EOD_OPTIONS,
    "eod_archives": EOD_ARCHIVES,
    "chain_snapshots": CHAIN_SNAPSHOTS,
    "pcr_history": PCR_HISTORY,
    "news_payloads": NEWS_PAYLOADS,
    "sentiment_history": SENTIMENT_HISTORY,
}

# Canonical daily bar, in column order.
BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume")
BARS = _struct(("symbol", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
               ("volume", L))

# Stored put/call history columns, in output order.
PCR_COLUMNS = ("company", "trade_date", "strike_pr", "put_contracts", "call_contracts", "pcr_ratio",
               "expiry_date")
PCR_FEATURE_COLUMNS = ("pcr_5day_avg", "pcr_deviation", "pcr_zscore", "pcr_spike_dip_signal", "pcr_flag")

# Stored headline table columns.
NEWS_COLUMNS = ("date_text", "finbert_sentiment", "combined_titles")

# Option chain response.  A leg is read as a map of raw JSON text so that an
# empty object, an absent key and an explicit null stay distinguishable.
LEG = T.MapType(S, S)
CHAIN_PAYLOAD = T.StructType([
    T.StructField("records", T.StructType([
        T.StructField("expiryDates", T.ArrayType(S)),
        T.StructField("data", T.ArrayType(T.StructType([
            T.StructField("strikePrice", S),
            T.StructField("expiryDate", S),
            T.StructField("CE", LEG),
            T.StructField("PE", LEG),
        ]))),
    ])),
    T.StructField("_corrupt_record", S),
])

# Headline feeds.  Item fields are read as raw JSON text and typed afterwards.
RESULTS_FEED = T.StructType([
    T.StructField("results", T.ArrayType(_struct(("title", S), ("pubDate", S)))),
    T.StructField("_corrupt_record", S),
])
COMPANY_FEED = T.ArrayType(_struct(("headline", S), ("datetime", S)))
ARTICLES_FEED = T.StructType([
    T.StructField("articles", T.ArrayType(_struct(("title", S), ("publishedAt", S)))),
    T.StructField("_corrupt_record", S),
])

# from_json options that keep malformed text in ``_corrupt_record`` instead of raising.
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

PRICE_FEATURE_COLUMNS = (
    "ema20", "macd", "macd_signal", "macd_hist", "rsi", "boll_upper", "boll_lower", "atr",
    "pivot", "r1", "s1", "r2", "s2", "r3", "s3",
    "fib_r1", "fib_r2", "fib_r3", "fib_s1", "fib_s2", "fib_s3",
    "cam_r1", "cam_r2", "cam_r3", "cam_r4", "cam_s1", "cam_s2", "cam_s3", "cam_s4",
    "adx", "adx_change", "sar", "sar_diff", "rolling_adx_5", "rolling_sar_5",
    "daily_return", "log_return", "rolling_mean_5", "rolling_std_5", "momentum_5", "volatility_5",
    "lag_1d", "lag_3d", "lag_5d", "lag_10d",
    "rsi_1", "rsi_flag", "meaning", "market_mood", "possible_action", "label",
)
