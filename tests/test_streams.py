"""Streams resume after a stop: landing in two rounds equals the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import pcr_update
from candlewick.operators.price_features import price_features
from candlewick.plans import news, options
from candlewick.session import checkpoint_dir
from candlewick.sources.tables import read_table
from candlewick.streaming import news as news_stream
from candlewick.streaming import options as options_stream
from candlewick.streaming import prices as prices_stream
from candlewick.streaming.news import refresh_news_stream
from candlewick.streaming.options import eod_pcr_summary_stream, refresh_pcr_stream
from candlewick.streaming.prices import refresh_prices_stream


def _land(df, landing, key, values, start, rows_per_file=0):
    """One folder for each value, in landing order, with one or more files."""
    for i, value in enumerate(values, start):
        part = f"{landing}/part{i:05d}"
        df.filter(F.col(key) == value).coalesce(1).write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(part)
        for name in os.listdir(part):
            os.utime(f"{part}/{name}", (1.7e9 + 10 * i, 1.7e9 + 10 * i))


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_news_stream_waits_for_whole_runs(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    payloads = read_table(spark, root, "news_payloads")
    runs = [r[0] for r in payloads.select("run_id").distinct().orderBy("run_id").collect()]
    stored = read_table(spark, root, "sentiment_history")
    glob, half = f"{scratch}/landing/*/*.parquet", len(runs) // 2

    def stream(all_landed):
        return refresh_news_stream(spark, stored, glob, f"{scratch}/store", f"{scratch}/ckpt", 5, all_landed)

    first = payloads.where(F.col("request_seq") % 2 == 0)
    _land(payloads, f"{scratch}/landing", "run_id", runs[:half], 0, 1)
    _land(first, f"{scratch}/landing", "run_id", runs[half:half + 1], half, 1)  # half of a run's responses
    assert _rows(stream(False)) == _rows(_news_after(spark, root, payloads.where(F.col("run_id") < runs[half]), scratch))
    _land(payloads.where(F.col("request_seq") % 2 == 1), f"{scratch}/landing", "run_id", runs[half:half + 1], half + 1, 1)
    _land(payloads, f"{scratch}/landing", "run_id", runs[half + 1:], half + 2, 1)
    final = _rows(stream(True))
    assert final == _rows(news.update_news(spark, root))
    assert _rows(stream(True)) == final  # another start with nothing new changes nothing


def _news_after(spark, root, payloads, scratch):
    payloads.write.parquet(f"{scratch}/some/news_payloads.parquet")
    read_table(spark, root, "sentiment_history").write.parquet(f"{scratch}/some/sentiment_history.parquet")
    return news.update_news(spark, f"{scratch}/some")


def test_options_stream_equals_the_batch_with_one_file_for_each_response(spark, data_dir, scratch, monkeypatch):
    root = str(data_dir / "sf0.001")
    snaps = read_table(spark, root, "chain_snapshots").where("snapshot_date <= '2024-06-20'")
    days = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    stored, universe = read_table(spark, root, "pcr_history"), read_table(spark, root, "universe")
    _land(snaps, f"{scratch}/landing", "snapshot_date", days, 0, 1)

    def stream():
        return refresh_pcr_stream(spark, stored, universe, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ckpt", 3)

    def stopped(*args):
        raise OSError("disk gone")

    with monkeypatch.context() as broken, pytest.raises(Exception, match="disk gone"):
        broken.setattr(options, "replace_groups", stopped)
        stream()
    want = pcr_update.update_pcr(stored, options.chain_strike_ratios(snaps, universe))
    assert _rows(stream()) == _rows(want)


def test_exchange_file_stream_counts_repeated_files_once(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    eod = read_table(spark, root, "eod_options")
    universe = read_table(spark, root, "universe")
    files = [r[0] for r in eod.select("file_name").distinct().orderBy("file_name").collect()]
    glob = f"{scratch}/landing/*/*.parquet"
    _land(eod, f"{scratch}/landing", "file_name", files[:10], 0)
    eod_pcr_summary_stream(spark, universe, glob, f"{scratch}/store", f"{scratch}/ckpt", files_per_batch=4).count()
    # the rest, plus the first files landing a second time
    _land(eod, f"{scratch}/landing", "file_name", files[10:] + files[:3], 10)
    final = eod_pcr_summary_stream(spark, universe, glob, f"{scratch}/store", f"{scratch}/ckpt", files_per_batch=40)
    assert _rows(final) == _rows(options.daily_pcr_summary(spark, root).select(*final.columns))


def test_runs_complete_together_are_applied_by_one_refresh(spark, data_dir, scratch, monkeypatch):
    root = str(data_dir / "sf0.01")
    payloads, stored = read_table(spark, root, "news_payloads"), read_table(spark, root, "sentiment_history")
    runs = [r[0] for r in payloads.select("run_id").distinct().orderBy("run_id").collect()]
    _land(payloads, f"{scratch}/landing", "run_id", runs, 0)
    refreshes = []
    prepare = news_stream.prepare_news_refresh
    monkeypatch.setattr(news_stream, "prepare_news_refresh", lambda *args: refreshes.append(args[3]) or prepare(*args))
    got = refresh_news_stream(spark, stored, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ckpt")
    assert refreshes == [str(runs[-2]), str(runs[-1])]  # the last one waits for the end of the landing
    assert _rows(got) == _rows(news.update_news(spark, root))
    progress = spark.read.parquet(f"{scratch}/store/runs").select("run_id", "rows_added", "rows_after")
    assert _rows(progress) == _rows(news.news_rows_added(spark, root))


def test_dates_complete_together_are_applied_by_one_refresh(spark, data_dir, scratch, monkeypatch):
    root = str(data_dir / "sf0.001")
    snaps, stored, universe = (read_table(spark, root, t) for t in ("chain_snapshots", "pcr_history", "universe"))
    days = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    _land(snaps, f"{scratch}/landing", "snapshot_date", days, 0)
    refreshes = []
    prepare = options_stream.prepare_pcr_refresh
    monkeypatch.setattr(options_stream, "prepare_pcr_refresh", lambda *args: refreshes.append(args[4]) or prepare(*args))
    got = refresh_pcr_stream(spark, stored, universe, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ckpt")
    assert refreshes == [days[-2].isoformat(), days[-1].isoformat()]  # the last one waits for the end of the landing
    assert _rows(got) == _rows(options.update_pcr(spark, root))
    progress = spark.read.parquet(f"{scratch}/store/dates")
    assert _rows(progress) == _rows(snaps.groupBy("snapshot_date").agg(F.count("*").alias("rows_landed")))


def test_quote_batches_complete_together_are_applied_by_one_refresh(spark, data_dir, scratch, monkeypatch):
    root = str(data_dir / "sf0.001")
    quotes, history, universe = (read_table(spark, root, t) for t in ("quotes", "bar_history", "universe"))
    batches = [r[0] for r in quotes.select("batch_id").distinct().orderBy("batch_id").collect()]
    _land(quotes, f"{scratch}/landing", "batch_id", batches, 0)
    refreshes = []
    prepare = prices_stream.prepare_price_refresh
    monkeypatch.setattr(prices_stream, "prepare_price_refresh", lambda *args: refreshes.append(args[5]) or prepare(*args))
    refresh_prices_stream(spark, history, universe, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ckpt")
    assert refreshes == [str(batches[-2]), str(batches[-1])]  # the last one waits for the end of the landing
    assert {r.batch_id for r in spark.read.parquet(f"{scratch}/store/batches").collect()} == set(batches)


def test_exchange_rows_are_written_once(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    eod, universe = read_table(spark, root, "eod_options"), read_table(spark, root, "universe")
    files = [r[0] for r in eod.select("file_name").distinct().orderBy("file_name").limit(2).collect()]
    _land(eod, f"{scratch}/landing", "file_name", files, 0)
    kept = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(kept))
    eod_pcr_summary_stream(spark, universe, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ckpt")
    assert set(os.listdir(kept)) == before  # no copy beside the stored rows
    assert len(os.listdir(f"{scratch}/store/rows/data")) == 2
