"""Physical plans: no row-at-a-time Python, no unpartitioned windows, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from candlewick.plans import news, options, prices, snapshot

PLANS = {
    **{n: getattr(prices, n) for n in ("price_features", "update_prices", "new_bars", "upsert_bars", "daily_returns",
                                       "rsi_signals", "close_lags", "floor_pivots")},
    **{n: getattr(options, n) for n in ("pcr_by_strike_oi", "pcr_by_strike_chain", "pcr_anomaly_features",
                                        "backfill_pcr_expiry", "update_pcr", "pcr_history_tail")},
    **{n: getattr(news, n) for n in ("update_news", "tag_entities", "daily_sentiment", "news_rows_added")},
    "symbol_daily_snapshot": snapshot.symbol_daily_snapshot,
}
# One row per news run: a running total over a calendar-sized list may use one partition.
UNPARTITIONED_WINDOW_OK = {"news_rows_added"}
# A window spec whose first argument is an ordering (or its frame) has no partitioning.
UNPARTITIONED = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC))")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_shape(spark, sf001, name):
    text = plan_text(PLANS[name](spark, sf001))
    assert "BatchEvalPython" not in text
    if name not in UNPARTITIONED_WINDOW_OK:
        assert not UNPARTITIONED.search(text)
    else:
        assert UNPARTITIONED.search(text)


def test_scans_read_only_used_columns(spark, sf001):
    text = plan_text(prices.daily_returns(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("open" not in s and "volume" not in s for s in schemas)


def test_price_features_shuffle_bars_once(spark, sf001):
    text = plan_text(prices.price_features(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
