"""Morning entry point: news, price and options refreshes in sequence, past failures."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick import config
from candlewick.plans import news, options, prices
from candlewick.session import checkpoint_dir

log = logging.getLogger(__name__)


def daily_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                  as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Run the three refreshes one after another; a failing one is reported and the rest still run.

    The jobs write their tables (news, bars and price features, put/call
    history, with their quarantines and counts) under ``out_dir``, or under a
    new folder beside the session's checkpoints; the result rows are those of
    each job's report.  Returns one status row per refresh: name, ok flag, result rows, error.
    """
    version = f"{as_of:%Y%m%d}"
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/refresh-{uuid.uuid4().hex}"
    jobs = [
        ("news", lambda: news.run_news_refresh(spark, root, f"{out_dir}/news", version)),
        ("prices", lambda: prices.run_price_refresh(spark, root, f"{out_dir}/prices", as_of)),
        ("options", lambda: options.run_pcr_refresh(spark, root, f"{out_dir}/options")),
    ]
    status = []
    for name, build in jobs:
        try:
            rows = build().count()
            status.append((name, True, rows, None))
        except Exception as exc:  # keep going: the other refreshes do not depend on this one
            log.exception("refresh %s failed", name)
            status.append((name, False, None, str(exc)))
    return spark.createDataFrame(status, "job string, ok boolean, result_rows bigint, error string")
