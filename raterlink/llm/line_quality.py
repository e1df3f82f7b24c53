"""Document quality by simple counts and by how many documents share a line.

Menus, notices and licence lines appear on many documents of a host.  A line
that more than a limited number of a host's documents contain is boilerplate:
it is removed, and a document of which hardly anything remains is rejected.

Copies of a good document share all their lines as well.  When a line is judged,
equal texts therefore count once, and a text counts only if some of it is its
own: in lines that are neither common nor, like those of a slightly changed
copy, variations of common ones.  Copies are left for deduplication, which keeps
one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlink.config import materialize
from raterlink.llm.row_ids import documents_of, with_row_ids

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def line_hash(line: Column) -> Column:
    """The same for lines that differ only in case, digits and spacing."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\s\d]+", " "))))


def line_windows(line: Column, least: int = 8) -> Column:
    """Hashes of a line's three-word windows; lines with many in common are variations.

    Kept are the smallest eighth, so that long lines are compared by more of them,
    but at least ``least``.
    """
    # The array of one element holds the words, so that they are split once and not for every window.
    windows = F.transform(
        F.array(words_of(line)),
        lambda words: F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(0x7FFFFFFF).cast("int"),
        ),
    )
    smallest = F.transform(windows, lambda some: F.sort_array(F.array_distinct(some)))
    kept = F.transform(smallest, lambda some: F.slice(some, 1, F.greatest(F.lit(least), F.floor(F.size(some) / 8).cast("int"))))
    return F.get(kept, F.lit(0))


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has at least twice.

    A window's hash and its place share one number, the place in as many low
    bits as the text needs, so that sorting brings equal windows together.
    """
    bits = F.length(F.bin(F.size(words)))
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.call_function("shiftleft", F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long")),
    )
    return F.struct(F.sort_array(windows).alias("windows"), bits.alias("bits"))


def _covered(found: Column) -> Column:
    windows, bits = found["windows"], found["bits"]

    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0

    twice = F.filter(
        windows,
        lambda window, i: F.coalesce(same(window, F.get(windows, i - 1)), F.lit(False))
        | F.coalesce(same(window, F.get(windows, i + 1)), F.lit(False)),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    places = F.transform(twice, lambda window: window.bitwiseAND(low))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))


def document_counts(docs: DataFrame, least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``.

    These take the place of columns of the same names.
    Counts are over the whole text; a null text has no words.  ``base_failed`` is
    true for fewer than ``least_words`` words, or more than this percentage of
    them in repeated three-word windows.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({"_words": words_of(F.col("text")), "_lines": lines_of(F.col("text"))})
    windows = split.withColumn("_windows", _repeated_window_words(F.col("_words")))
    counted = windows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _covered(F.col("_windows")).cast("long"),
        }
    )
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).drop("_words", "_lines", "_windows")


def boilerplate_lines(lines: DataFrame, least_documents: int = 20, share: float = 0.002) -> DataFrame:
    """``host, line``: lines that too many of a host's documents contain.

    ``lines`` has ``host, copy, line, windows`` once for each different line of a
    document.  Equal texts of a host have the same ``copy`` and are one document.
    Too many are more than ``least_documents`` and more than ``share`` of the
    host's documents, counting only documents with a line of their own: of at
    least three words, not that common, and with less than a quarter of its
    windows in lines that are.
    """
    per_host = lines.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    limits = materialize(
        per_host.select("host", F.greatest(F.lit(least_documents), share * F.col("documents")).alias("limit")), "limits"
    )

    def common(some: DataFrame) -> DataFrame:
        different = some.select("host", "line", "copy").distinct()
        counted = different.groupBy("host", "line").agg(F.count("*").alias("documents"))
        return counted.where(F.col("documents") > least_documents).join(limits, "host").where("documents > limit")

    # Written, so that Spark knows how few they are and need not sort all lines to join them.
    first = materialize(common(lines).select("host", "line"), "common_lines")
    shared = lines.join(first, ["host", "line"], "left_semi")
    known = materialize(shared.select("host", F.explode("windows").alias("window")).distinct(), "known_windows")
    others = lines.where(F.size("windows") > 0).join(first, ["host", "line"], "left_anti")
    # Most lines have no known window, so only those of the others are shuffled.
    windows = others.select("host", "copy", "line", F.size("windows").alias("windows"), F.explode("windows").alias("window"))
    variations = (
        windows.join(known, ["host", "window"])
        .groupBy("copy", "line", "windows")
        .agg(F.count("*").alias("known"))
        .where("4 * known >= windows")
    )
    own = others.join(materialize(variations.select("copy", "line"), "variations"), ["copy", "line"], "left_anti")
    return common(shared.join(own.select("copy").distinct(), "copy", "left_semi")).select("host", "line")


def judge_documents(
    docs: DataFrame, host: str = "source", least_remaining: float = 0.2, **limits: float
) -> DataFrame:
    """The counts of ``document_counts`` with ``kept`` and ``boilerplate`` for each document.

    ``boilerplate`` has the hashes of the lines to remove (null: none).  A
    document is kept if its counts pass and at least ``least_remaining`` of its
    words remain without those lines.  A null host is a host of its own.  Rows
    that repeat, or have a null or the same doc_id, are judged one by one.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    different = F.array_distinct(
        F.transform(
            lines_of(F.col("text")),
            lambda line: F.struct(
                line_hash(line).alias("line"),
                F.size(words_of(line)).alias("n_words"),
                line_windows(line).alias("windows"),
            ),
        )
    )
    copy = F.xxhash64("host", "text")
    counted = document_counts(docs.withColumn("lines", different)).withColumn("copy", copy).drop("text")
    judged = materialize(counted.withColumn("row", F.monotonically_increasing_id()), "document_counts")
    lines = judged.select("host", "copy", F.inline("lines"))
    found = materialize(boilerplate_lines(lines, **limits), "boilerplate")
    common = judged.select("host", "row", F.inline("lines")).join(found, ["host", "line"])
    removed = common.groupBy("row").agg(
        F.sum("n_words").alias("n_removed"), F.collect_set("line").alias("boilerplate")
    )
    remaining = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    return (
        judged.drop("lines", "host", "copy")
        .join(removed, "row", "left")
        .withColumn("kept", ~F.col("base_failed") & (remaining >= least_remaining * F.col("n_words")))
        .drop("n_removed", "row")
    )


def clean_documents(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The kept documents without their boilerplate lines; all columns stay."""
    rows = with_row_ids(docs)
    judged = judge_documents(rows.select(F.col("_row").alias("doc_id"), "doc.text", F.col("doc")[host].alias(host)), host, **limits)
    verdicts = judged.where("kept").select(F.col("doc_id").alias("_row"), F.col("boilerplate").alias("_boilerplate"))
    lines = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("_boilerplate", line_hash(line)))
    cleaned = F.when(F.col("_boilerplate").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return documents_of(rows.join(verdicts, "_row"), cleaned)
