"""Max pain, gaps, backtests and learnt models against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from candlewick.operators import headline_model, pcr
from candlewick.operators import news as news_ops
from candlewick.plans import news, options

DAY = dt.date(2024, 5, 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plain_max_pain(legs):
    groups = defaultdict(list)
    for symbol, day, expiry, strike, side, oi in legs:
        if expiry and strike is not None and not math.isnan(strike) and side in ("CE", "PE"):
            groups[symbol, day, expiry].append((strike, side, oi or 0))
    out = {}
    for key, rows in groups.items():
        pays = {k: math.fsum(oi * (max(0, k - s) if side == "CE" else max(0, s - k)) for s, side, oi in rows) for k, _, _ in rows}
        best = min(k for k, v in pays.items() if v <= min(pays.values()) * (1 + 1e-9))
        out[key] = (best, pays[best], len(pays))
    return out


def test_max_pain_equals_every_strike_against_every_leg(spark):
    pick = random.Random(3)
    legs = [(f"S{g}", DAY, dt.date(2024, 5, 30), round(pick.choice([100, 20000]) + pick.randint(0, 40) * 2.5, 2), pick.choice(["CE", "PE"]), pick.choice([None, 0, 1, 7, 10**6]))
            for g in range(12) for _ in range(pick.choice([1, 2, 60]))]
    legs += [("TIE", DAY, dt.date(2024, 5, 30), float(s), side, 5) for s in (10, 20, 30) for side in ("CE", "PE")]
    legs += [("ONE", DAY, dt.date(2024, 5, 30), 5.0, "PE", 3), ("ODD", DAY, None, 5.0, "PE", 3), ("ODD", DAY, DAY, math.nan, "PE", 3), ("ODD", DAY, DAY, 5.0, None, 3)]
    table = spark.createDataFrame(legs, "symbol string, trade_date date, expiry date, strike double, option_type string, open_interest long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in pcr.max_pain(table).collect()}
    want = plain_max_pain(legs)
    assert got.keys() == want.keys() and got["TIE", DAY, dt.date(2024, 5, 30)][0] == 20.0
    assert all(got[k][::2] == v[::2] and math.isclose(got[k][1], v[1], rel_tol=1e-9) for k, v in want.items())


def test_max_pain_of_landed_files(spark, sf001):
    legs = options.tracked_stock_options(spark, sf001).select("symbol", "trade_date", "expiry", "strike", "option_type", "open_interest")
    want = plain_max_pain(map(tuple, legs.collect()))
    got = {tuple(r)[:3]: r.max_pain_strike for r in options.max_pain_strikes(spark, sf001).collect()}
    assert want and got == {k: v[0] for k, v in want.items()}


def test_saved_scorer_runs_in_the_news_refresh(spark, data_dir, scratch):
    learnt = [("Profit soars at Acme", 0.9), ("Loss widens at Acme", -0.8), ("Acme holds meeting", 0.0)] * 30  # made-up headlines
    headline_model.fit(spark.createDataFrame(learnt, "title string, stored_score double")).write.parquet(f"{scratch}/words")
    root, factory = str(data_dir / "sf0.001"), headline_model.scorer(spark, f"{scratch}/words")
    assert news.run_news_refresh(spark, root, f"{scratch}/out", "1", factory).groupBy().sum("rows_added").first()[0] > 0
    titles = spark.createDataFrame([("Bigger PROFIT soars",), ("a loss widens",), ("",), (None,), ("x " * 50000,)], "title string")
    scores = [r.score for r in news_ops.score_headlines(titles, factory).select("title", headline_model.expected_score(spark, f"{scratch}/words")).collect()]
    assert scores[0] > 0.3 and scores[1] < -0.3 and all(-1 <= s <= 1 for s in scores)


@pytest.mark.parametrize("rows", [[], [("only good news", 0.7)]])
def test_scorer_learnt_from_little(spark, scratch, rows):
    headline_model.fit(spark.createDataFrame(rows, "title string, stored_score double")).write.parquet(f"{scratch}/words")
    title = spark.createDataFrame([("only good news",)], "title string")
    score = news_ops.score_headlines(title, headline_model.scorer(spark, f"{scratch}/words")).select(headline_model.expected_score(spark, f"{scratch}/words")).first()[0]
    assert (score == 0) if not rows else (0 < score <= 1)
