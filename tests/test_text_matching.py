"""Whole-word matching and cue-word scoring on generated titles, against the plain-Python rules."""

from __future__ import annotations

import random

from candlewick import config, schemas
from candlewick.operators import news as news_ops
from tests import news_replica as replica

# made-up words, names and joiners; joiners include a no-break space, punctuation and letters/digits
WORDS = ["Korvex", "KORVEX", "korvex", "Kestum Industries", "M&M", "m&amp;m", "Nalora", "tariff", "Tariffs",
         "the rupee", "The Rupee", "inflation", "profit", "surges", "loss", "PLUNGES", "record", "weak",
         "₹", "बाजार", "crude prices", "bond yields", "x", "7", "é"]
JOINERS = [" ", "  ", " ", "-", ", ", "'s ", ".", "", "1", "a", "/"]


def _titles(n=400, seed=11):
    rng = random.Random(seed)
    out = set()
    while len(out) < n:
        parts = [rng.choice(WORDS) for _ in range(rng.randint(1, 6))]
        out.add("".join(p + rng.choice(JOINERS) for p in parts).strip() or "x")
    return sorted(out)


def test_tagging_matches_plain_rules(spark):
    universe = spark.createDataFrame(
        [("KORVEX", "Korvex Holdings", "KORVEX.NS", ["Korvex"], None, True, True, True, 1, None),
         ("M&M", "Mahindra", "MandM.NS", ["m&amp;m", "M and M"], None, True, True, True, 1, None),
         ("KESTUM", "Kestum Industries", "KESTUM.NS", ["Kestum"], None, True, True, True, 1, None)],
        schemas.UNIVERSE)
    titles = _titles()
    got = {(r["title"], r["symbol"]) for r in
           news_ops.tag_entities(spark.createDataFrame([(t,) for t in titles], "title string"), universe).collect()}
    names = {u["symbol"]: [u["symbol"], u["company"], *u["aliases"]] for u in universe.collect()}
    want = {(t, s) for t in titles for s, ns in names.items() if any(replica.mentions(t, n) for n in ns)}
    assert got == want
