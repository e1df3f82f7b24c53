import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from raterlink.llm.source_terms import audit_sources, few_dominate, terms_of


def by_hand(docs, least_documents, marking):
    """The audit in plain Python, every term of every source ranked."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in [[x or "" for x in doc] for doc in docs]:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        groups[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least_documents]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)) for o, q in own.items() if o != s]
            terms = [
                (t, (p[t] - every[t]) ** 2 // (p[t] + every[t])) for t in kept if counts[lang, s][t] and p[t] > every[t]
            ]
            for part, items in (("pair", pairs), ("term", terms)):
                order = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(order[: marking if part == "term" else None], 1)]
    return sorted(rows)


def invented_documents(n, sources):
    """Random words, many of them equally frequent, so that ranks often turn on ties."""
    rng = random.Random(n)
    words = [a + b for a in "aZéß語" for b in "bcdfghjk"] + ["x-y", "don't", "1st", "\x00q", "ｆ", "𝛼𝛽"]
    return [
        (rng.choice(["en", "de", None, ""]), rng.choice([*sources, None]), " ".join(rng.choices(words, k=rng.randrange(9))))
        for _ in range(n)
    ] + [("fr", "alone", "un"), ("fr", "other", None), ("it", "single", "ciao " * 5000), ("en", "silent", "")]


def test_terms():
    assert terms_of("It's ÉTÉ, 2nd\tnaïve-Text 語") == [x.encode() for x in ["it", "s", "ÉtÉ", "nd", "naïve", "text", "語"]]


@pytest.mark.parametrize("blocks", [{}, {"block": 2, "terms_at_once": 7}])
def test_audit_equals_the_one_by_hand(spark, blocks):
    docs = invented_documents(800, ["s1", "s2", "s3", "s4", "S5"])
    table = spark.createDataFrame(docs, "lang string, source string, text string").repartition(5)
    found = audit_sources(table, 3, 4, **blocks).collect()
    assert sorted(map(tuple, found)) == by_hand(docs, 3, 4)


def test_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_skyband_keeps_what_fewer_than_k_others_dominate():
    rng = random.Random(5)
    rows = [(f"t{i}", rng.randrange(1, 30), rng.randrange(30, 90)) for i in range(1500)]
    wanted = {
        i for i, (t, n, every) in enumerate(rows) if sum(m >= n and e <= every and u < t for u, m, e in rows) < 5
    }
    term, n, every = map(np.array, zip(*rows, strict=True))
    assert set(few_dominate(term, n, every, 5)) == wanted
