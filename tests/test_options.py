"""Option-side operators on hand-made rows (made-up chains and exchange files)."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import pcr as pcr_ops
from candlewick.sources import eod_files, option_chain
from candlewick.sources.tables import read_table


@pytest.mark.parametrize("block_rows", [9, 13, 50])
def test_blocked_windows_equal_whole_series(spark, sf001, block_rows):
    pcr = read_table(spark, sf001, "pcr_history").select(*schemas.PCR_COLUMNS)
    whole = pcr_ops.pcr_anomaly_features(pcr, block_rows=1 << 30)
    small = pcr_ops.pcr_anomaly_features(pcr, block_rows=block_rows)
    cols = ["company", "trade_date", "strike_pr", "pcr_5day_avg", "pcr_zscore", "pcr_spike_dip_signal"]
    assert sorted(map(tuple, whole.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, small.select(*cols).collect()), key=repr)
    assert small.count() == pcr.count()


def _chain(spark, payloads):
    t0 = dt.datetime(2024, 6, 17, 8)
    rows = [("S", dt.date(2024, 6, 17), t0 + dt.timedelta(minutes=i), status, p)
            for i, (status, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.CHAIN_SNAPSHOTS)


def test_flatten_option_chain_edge_cases(spark):
    # made-up chain responses
    leg = {"strikePrice": 100.0, "expiryDate": "27-Jun-2024", "openInterest": 5, "totalTradedVolume": 2}
    good = {"records": {"expiryDates": ["27-Jun-2024"], "data": [
        {"strikePrice": 100.0, "expiryDate": "27-Jun-2024", "CE": leg, "PE": {}},
        {"strikePrice": 110.0, "expiryDate": "27-Jun-2024", "PE": {**leg, "strikePrice": 110.0, "openInterest": None}},
        {"strikePrice": 120.0, "expiryDate": "27-Jun-2024",
         "CE": {"expiryDate": "bad date", "totalTradedVolume": 1}},
    ]}}
    df = _chain(spark, [(200, json.dumps(good)), (200, '{"records": {"data": ['), (500, None), (200, "{}"),
                        (200, json.dumps({"records": {"data": []}}))])
    legs = option_chain.flatten_option_chain(df).orderBy("fetched_at", "seq").collect()
    got = [(r["seq"], r["option_type"], r["strike"], r["expiry"], r["contracts"]) for r in legs]
    assert got == [(0, "CE", 100.0, dt.date(2024, 6, 27), 5), (3, "PE", 110.0, dt.date(2024, 6, 27), None),
                   (4, "CE", None, None, 0)]
    failures = {r["reason"]: r["count"] for r in option_chain.chain_parse_failures(df).collect()}
    assert failures == {"malformed JSON": 1, "http status": 1, "no data array": 1, "empty data": 1}


def test_front_month_ratio(spark):
    data = [{"expiryDate": "27-Jun-2024", "CE": {"openInterest": 0, "totalTradedVolume": 3},
             "PE": {"openInterest": 4, "totalTradedVolume": 7}},
            {"expiryDate": "25-Jul-2024", "CE": {"openInterest": 9, "totalTradedVolume": 9}}]
    df = _chain(spark, [(200, json.dumps({"records": {"expiryDates": ["27-Jun-2024", "25-Jul-2024"], "data": data}}))])
    row = option_chain.front_month(df).first()
    assert (row["front"], row["pe_oi"], row["ce_oi"], row["pe_volume"], row["ce_volume"]) == \
        ("27-Jun-2024", 4, 0, 7, 3)


def test_exchange_file_dates_and_duplicates(spark):
    def row(name, line, sym, opt, oi):
        return (name, line, "OPTSTK", sym, "2024-01-25", 100.0, opt, "c", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, oi, 0, 1,
                1.0, 1, 1)
    good, bad = "Eod_Fo_XSEG_0_0_0_20240102_F_0000.csv", "Eod_Fo_XSEG_0_0_0_2024010_F_0000.csv"
    rows = [row(good, 1, "A", "CE", 10), row(good, 1, "A", "CE", 10), row(good, 2, "A", "PE", 5),
            row(bad, 1, "A", "PE", 99), row(good, 3, "Z", "PE", 7)]
    eod = spark.createDataFrame(rows, schemas.EOD_OPTIONS)
    universe = spark.createDataFrame([("A", "A Co", "A.NS", ["A"], None, True, True, True, 1, None)],
                                     schemas.UNIVERSE)
    legs = eod_files.tracked_stock_options(eod, universe)
    assert sorted((r["line_no"], r["trade_date"]) for r in legs.collect()) == \
        [(1, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 2))]
    summary = pcr_ops.daily_pcr_summary(legs).first()
    assert (summary["put_oi"], summary["call_oi"], summary["oi_pcr"]) == (5, 10, 0.5)
    assert [r["file_name"] for r in eod_files.bad_files(eod).collect()] == [bad]


def test_puts_only_and_calls_only_strikes(spark):
    legs = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 100.0, "PE", 5, 1, dt.date(2024, 1, 25)),
         ("A", dt.date(2024, 1, 2), 110.0, "CE", 5, 2, dt.date(2024, 2, 29))],
        "symbol string, trade_date date, strike double, option_type string, open_interest bigint, line_no bigint,"
        " expiry date")
    out = {r["strike_pr"]: r for r in pcr_ops.pcr_by_strike(legs, "open_interest").collect()}
    assert out[100.0]["pcr_ratio"] is None and out[110.0]["pcr_ratio"] == 0.0
    assert {r["expiry_date"] for r in out.values()} == {dt.date(2024, 1, 25)}
    flags = pcr_ops.pcr_anomaly_features(
        spark.createDataFrame([("A", dt.date(2024, 1, 2), 100.0, 1, 0, None, None),
                               ("A", dt.date(2024, 1, 2), 110.0, 0, 1, 0.0, None)],
                              "company string, trade_date date, strike_pr double, put_contracts bigint,"
                              " call_contracts bigint, pcr_ratio double, expiry_date date")
    ).orderBy("strike_pr").collect()
    assert [r["pcr_flag"] for r in flags] == ["NEUTRAL", "LOW_PCR"]


def _legs_by_python(snap_rows, tracked):
    """Brute-force flattening of chain responses: {(symbol, day, fetched_at): [(seq, side, strike, expiry, oi)]}."""
    out = {}
    for r in snap_rows:
        if r["http_status"] != 200 or r["symbol"] not in tracked or r["payload"] is None:
            continue
        try:
            doc = json.loads(r["payload"])
            data = doc["records"]["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(data, list):
            continue
        legs = []
        for p, entry in enumerate(data):
            for k, side in enumerate(("CE", "PE")):
                leg = (entry or {}).get(side)
                if not isinstance(leg, dict) or not leg:
                    continue
                try:
                    expiry = dt.datetime.strptime(leg.get("expiryDate") or "", "%d-%b-%Y").date()
                except ValueError:
                    expiry = None
                oi = leg["openInterest"] if "openInterest" in leg else 0
                strike = leg.get("strikePrice")
                legs.append((2 * p + k, side, None if strike is None else float(strike), expiry, oi))
        if legs:
            out[(r["symbol"], r["snapshot_date"], r["fetched_at"])] = legs
    return out


def test_chain_strike_ratios_match_brute_force(spark, sf001):
    from candlewick.plans.options import pcr_by_strike_chain
    universe = read_table(spark, sf001, "universe").collect()
    tracked = {u["symbol"] for u in universe if u["in_options"]}
    fetches = _legs_by_python([r.asDict() for r in read_table(spark, sf001, "chain_snapshots").collect()], tracked)
    latest = {}
    for (sym, day, at) in fetches:
        if (sym, day) not in latest or at > latest[(sym, day)]:
            latest[(sym, day)] = at
    want = {}
    for (sym, day), at in latest.items():
        legs = fetches[(sym, day, at)]
        first_expiry = min(legs)[3]
        for seq, side, strike, expiry, oi in legs:
            if strike is None:
                continue
            put, call = want.get((sym, day, strike), (0, 0, None))[:2]
            oi = oi or 0
            want[(sym, day, strike)] = (put + (oi if side == "PE" else 0), call + (oi if side == "CE" else 0),
                                        first_expiry)
    got = {(r["company"], r["trade_date"], r["strike_pr"]): (r["put_contracts"], r["call_contracts"], r["expiry_date"])
           for r in pcr_by_strike_chain(spark, sf001).collect()}
    assert got == want


def test_staged_legs_alone_give_the_chain_ratios(spark, sf001, scratch):
    from candlewick.plans import options
    legs = options.staged_option_legs(spark, sf001, f"{scratch}/legs")
    universe = read_table(spark, sf001, "universe")
    assert sorted(map(tuple, options.strike_ratios_from_legs(legs, universe).collect()), key=repr) == \
        sorted(map(tuple, options.pcr_by_strike_chain(spark, sf001).collect()), key=repr)
    keys = [tuple(r) for r in legs.select("symbol", "snapshot_date", "seq").collect()]
    assert keys and len(keys) == len(set(keys))


def test_staging_a_date_again_replaces_only_that_date(spark, sf001, scratch):
    from candlewick.plans import options
    options.staged_option_legs(spark, sf001, scratch).count()

    def files():
        return {str(p.relative_to(scratch)): p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}

    before, day = files(), "2024-06-20"
    # made-up later response of one symbol that holds a single leg
    snaps = read_table(spark, sf001, "chain_snapshots").where(F.col("snapshot_date") == day)
    payload = '{"records": {"data": [{"strikePrice": 5, "PE": {"strikePrice": 5, "openInterest": 3}}]}}'
    symbol = spark.read.schema(option_chain.STAGED_LEGS_SCHEMA).parquet(scratch).where(F.col("snapshot_date") == day).first()["symbol"]
    late = snaps.where(F.col("symbol") == symbol).limit(1).withColumns(
        {"payload": F.lit(payload), "http_status": F.lit(200), "fetched_at": F.lit("2030-01-01").cast("timestamp")})
    universe = read_table(spark, sf001, "universe")
    options.stage_legs(option_chain.parsed_chain(snaps.unionByName(late)), universe, scratch)
    changed = {name for name in set(before) | set(files()) if before.get(name) != files().get(name)}
    assert changed and all(name.startswith(f"snapshot_date={day}/") for name in changed)
    legs = options.staged_legs(spark, scratch).where((F.col("symbol") == symbol) & (F.col("snapshot_date") == day)).collect()
    assert [(r.seq, r.option_type, r.strike, r.contracts) for r in legs] == [(1, "PE", 5.0, 3)]
