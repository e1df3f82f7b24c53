"""How the sources of a language differ in their words.

Terms are runs of letters: A to Z in lower case, and all characters beyond
ASCII as they are.  A language keeps the terms that enough of its documents
contain.  With V kept terms, a source (or the language as a whole) with ``count``
of its N occurrences gives a term the share, in billionths,

    p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))

and two shares p and q diverge by f = floor((p - q)^2 / (p + q)).  A source is
compared with every other source of its language over all kept terms, and with
the language itself to find the terms that mark it.

For the marking terms, f grows with the source's count and falls with the
language's.  A term can only rank among the first k if fewer than k others
dominate it: at least as many occurrences in the source, at most as many in the
language, and earlier in UTF-8.  Each partition keeps the terms that few of its
own dominate (its skyband); the skybands are merged in the same way, and only
what remains is ranked.

Null texts, languages and sources count as empty ones.  A source without terms
still takes part, with a count of 0 for each term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlink.config import materialize

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

HELD_TERMS = 300_000  # different terms that a task counts before it passes them on
PRUNED_ROWS = 100_000  # rows that a task gathers before it thins them to their skybands


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, added up within the task before they are shuffled."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            inside = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(counts), pa.string()),
                    pa.array([source] * len(counts), pa.string()),
                    pa.array(list(counts), pa.binary()).cast(pa.string()),
                    pa.array(list(counts.values()), pa.int64()),
                    pa.array([inside[term] for term in counts], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            terms = terms_of(text)
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / total), in decimals so that large counts stay exact."""
    billions = (count + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", billions, total.cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def few_dominate(term: np.ndarray, n: np.ndarray, all_n: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    In the order used here no term is dominated by a later one.  Terms that k others
    dominate are also dominated by k that stay, so it is enough to compare with
    those and with the terms of the same step.
    """
    place = np.unique(term, return_inverse=True)[1]
    order = np.lexsort((place, all_n, -n))
    n, all_n, place = n[order], all_n[order], place[order]
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), 512):
        step = np.arange(start, min(start + 512, len(order)))
        other = np.concatenate([kept, step])[:, None]
        dominates = (n[other] >= n[step]) & (all_n[other] <= all_n[step]) & (place[other] <= place[step]) & (other < step)
        kept = np.concatenate([kept, step[dominates.sum(axis=0) < k]])
    return order[kept]


def skybands(cells: DataFrame, k: int) -> DataFrame:
    """Each partition's terms of ``lang, source`` that fewer than ``k`` others there dominate.

    ``cells`` has ``n``, the term's count in the source, and ``all_n``, that in the language.
    """

    def thin(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        term = table["term"].to_numpy()
        n, all_n = table["n"].to_numpy(), table["all_n"].to_numpy()
        groups = defaultdict(list)
        for i, group in enumerate(zip(table["lang"].to_pylist(), table["source"].to_pylist(), strict=True)):
            groups[group].append(i)
        kept = [rows[few_dominate(term[rows], n[rows], all_n[rows], k)] for rows in map(np.array, groups.values())]
        return table.take(np.concatenate(kept)).combine_chunks().to_batches() if kept else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows > PRUNED_ROWS:
                held, rows = thin(held), 0
        if held:
            yield from thin(held)

    return cells.mapInArrow(run, cells.schema)


def _compare(cells: pa.Table, sources: pa.Table, block: int) -> pa.Table:
    """How far each pair of sources diverges over some terms, less what terms unknown to both would give."""
    schema = pa.schema([("lang", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("more", pa.int64())])
    if not cells.num_rows:
        return schema.empty_table()
    terms, row = np.unique(cells["term"].to_numpy(), return_inverse=True)
    number, share = cells["number"].to_numpy(), cells["p"].to_numpy()
    order = np.argsort(sources["number"].to_numpy())
    all_numbers, all_absent = sources["number"].to_numpy()[order], sources["absent"].to_numpy()[order]
    sides = []
    for side in (sources["left"][0].as_py(), sources["right"][0].as_py()):
        own, inside = all_numbers // block == side, number // block == side
        shares = np.repeat(all_absent[own][None, :], len(terms), axis=0)
        shares[row[inside], np.searchsorted(all_numbers[own], number[inside])] = share[inside]
        sides.append((all_numbers[own], all_absent[own], shares))
    (numbers, absent, shares), (others, other_absent, other_shares) = sides
    found = []
    for i, a in enumerate(numbers):
        later = others > a
        p, q, p0, q0 = shares[:, i, None], other_shares[:, later], absent[i], other_absent[later]
        more = ((p - q) ** 2 // (p + q)).sum(axis=0) - len(terms) * ((p0 - q0) ** 2 // (p0 + q0))
        found.append([np.full(len(more), a), others[later], more])
    a, b, more = map(np.concatenate, zip(*found, strict=True))
    return pa.table([pa.array([cells["lang"][0].as_py()] * len(a), pa.string()), a, b, more], schema=schema)


def source_pairs(cells: DataFrame, sources: DataFrame, block: int = 256, terms_at_once: int = 4096) -> DataFrame:
    """``lang, source, item, value``: the divergence of each source from each other one of its language.

    ``sources`` has ``lang, source, number, absent, terms``: numbered from 0 in
    each language, with the share of a term that the source lacks and the number of
    kept terms.  Sources are compared in blocks of ``block`` and terms in chunks of
    about ``terms_at_once``, so no task holds more than a chunk for two blocks; terms
    that neither source has are reckoned from ``absent``.
    """
    pairs = F.expr("transform(sequence(0, most), other -> struct(least(other, own) AS left, greatest(other, own) AS right))")
    own, most = F.floor(F.col("number") / block).cast("int"), F.floor((F.col("sources") - 1) / block).cast("int")
    size = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    chunks = F.greatest(F.ceil(F.col("terms") / terms_at_once), F.lit(1)).cast("int")

    def blocked(rows: DataFrame) -> DataFrame:
        sized = rows.withColumns({"own": own, "most": most, "chunks": chunks})
        return sized.select("*", F.inline(pairs)).drop("own", "most", "sources", "terms")

    cell_blocks = blocked(cells.select("lang", "term", "number", "p").join(size, "lang")).withColumn(
        "chunk", F.pmod(F.xxhash64("term"), "chunks").cast("int")
    )
    source_blocks = blocked(sources.select("lang", "number", "absent").join(size, "lang")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    keys = ["lang", "chunk", "left", "right"]
    more = (
        cell_blocks.groupBy(*keys)
        .cogroup(source_blocks.groupBy(*keys))
        .applyInArrow(lambda some, of: _compare(some, of, block), "lang string, a long, b long, more long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("more").alias("more"))
    )
    a = sources.select("lang", F.col("source"), F.col("number").alias("x"), F.col("absent").alias("p"), "terms")
    b = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("y"), F.col("absent").alias("q"))
    both = a.join(b, "lang").where("x != y").withColumns({"a": F.least("x", "y"), "b": F.greatest("x", "y")})
    unknown = F.coalesce(F.col("terms") * divergence(F.col("p"), F.col("q")), F.lit(0))
    return both.join(more, ["lang", "a", "b"], "left").select(
        "lang", "source", "item", (unknown + F.coalesce("more", F.lit(0))).alias("value")
    )


def audit_sources(docs: DataFrame, least_documents: int = 10, marking_terms: int = 10, **blocks: int) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` ranks the other sources by how far they diverge, part ``term`` the
    first ``marking_terms`` terms that the source uses more than its language does.
    ``blocks`` are the sizes that ``source_pairs`` takes.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = materialize(
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
        "term_counts",
    )
    kept = materialize(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("all_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .drop("documents"),
        "kept_terms",
    )
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("lang_total"))
    cells = counts.drop("documents").join(kept, ["lang", "term"])
    of_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    all_terms = F.coalesce("terms", F.lit(0))
    sources = materialize(
        texts.select("lang", "source").distinct()
        .join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
        .select(
            "lang", "source", number.alias("number"), all_terms.alias("terms"),
            (F.coalesce("total", F.lit(0)) + 2 * all_terms).alias("total"),
            (F.coalesce("lang_total", F.lit(0)) + 2 * all_terms).alias("lang_total"),
        )
        .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total")))),
        "sources",
    )
    shares = materialize(
        cells.join(sources, ["lang", "source"]).select(
            "lang", "source", "number", "term", "n", "all_n",
            _share(F.col("n"), F.col("total")).alias("p"), _share(F.col("all_n"), F.col("lang_total")).alias("q"),
        ),
        "term_shares",
    )
    marking = skybands(shares.where("n > 0 and p > q").drop("number"), marking_terms)
    merged = skybands(marking.repartition("lang", "source"), marking_terms)
    terms = merged.select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(source_pairs(shares, sources, **blocks), "pair").unionByName(
        ranked(terms, "term").where(F.col("rank") <= marking_terms)
    )
