"""Document fingerprints from closed syncmers.

A run of ``RUN_WORDS`` words is an anchor if the smallest of its words' hashes
is at one of its ends.  That depends on the run alone, so an edit elsewhere
leaves an anchor in place.  Of any four runs in a row one is an anchor, and the
first and the last run of a text always are, so every word lies in one.  A
fingerprint has all anchors of its text and their places.  Two fingerprints are
compared by the anchors that they share at the same distance, which is where one
text continues the other.  What is put in or taken out changes the distance from
there on, so there can be several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 5
_DIGITS = 8
_PLACE_BITS = 31
# A word for this purpose: in scripts without spaces (Thai, Lao, Burmese, Khmer,
# kana and Chinese characters) each character, so that an insertion moves only what
# follows it.  Other runs without a space are cut after 12 characters.
_SINGLE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD = rf"[{_SINGLE}]|[^\x20\x09-\x0D{_SINGLE}]{{1,12}}"


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column.

    It has 16 hexadecimal digits for each anchor, its hash and its place in
    words, by ascending hash.  A text shorter than a run is one anchor; a null
    text and one without words have an empty fingerprint.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), F.lit(0))
    hashed = docs.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    hashes = F.col("_hashes")

    def placed(run: Column, i: Column) -> Column:
        """Hash and place in one number, so that sorting brings equal anchors together."""
        return F.shiftleft(run.bitwiseAND(0xFFFFFFFF), _PLACE_BITS).bitwiseOR(i.cast("long"))

    def anchor(first: Column, i: Column) -> Column:
        rest = [F.get(hashes, i + n) for n in range(1, RUN_WORDS)]
        at_an_end = (F.least(first, rest[-1]) <= F.least(*rest[:-1])) | (i == 0) | (i == F.size(hashes) - RUN_WORDS)
        return F.when(at_an_end, placed(F.xxhash64(first, *rest), i)).otherwise(F.lit(-1).cast("long"))

    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - RUN_WORDS + 1, F.lit(0))), anchor)
    short = F.when(F.size(hashes) > 0, F.array(placed(F.xxhash64(hashes), F.lit(0)))).otherwise(F.array().cast("array<long>"))
    found = F.when(F.size(hashes) < RUN_WORDS, short).otherwise(runs)
    ordered = hashed.withColumn("_runs", F.sort_array(F.array_remove(found, F.lit(-1).cast("long")))).drop("_hashes")
    of = lambda run: F.shiftright(run, _PLACE_BITS)
    # of equal anchors the first one stays
    first = ordered.withColumn(
        "_runs", F.filter("_runs", lambda run, i: (i == 0) | (of(run) != F.coalesce(of(F.get("_runs", i - 1)), F.lit(-1))))
    )
    whole = lambda run: F.shiftleft(of(run), 4 * _DIGITS).bitwiseOR(run.bitwiseAND((1 << _PLACE_BITS) - 1))
    parts = F.transform("_runs", lambda run: F.lpad(F.hex(whole(run)), 2 * _DIGITS, "0"))
    return first.withColumn(name, F.lower(F.array_join(parts, ""))).drop("_runs")


def with_likeness(pairs: DataFrame, a: str, b: str, name: str, slack: int = 8) -> DataFrame:
    """``pairs`` with the share (0 to 1) of anchors that two fingerprints have in common.

    Of the common anchors only those count whose distance between the two texts
    is within ``slack`` words of another's, or of the middle one.  The share is taken of
    all anchors of both.  Two empty fingerprints are alike; a null one is like nothing.
    """
    anchors = lambda column: F.regexp_extract_all(F.col(column), F.lit(f".{{{2 * _DIGITS}}}"), F.lit(0))
    hash_of = lambda x: F.substring(x, 1, _DIGITS)
    place_of = lambda x: F.conv(F.substring(x, _DIGITS + 1, _DIGITS), 16, 10).cast("long")
    # an anchor of both texts comes twice in a row; the last digit says whose it is
    marked = lambda column, side: F.transform(anchors(column), lambda x: F.concat(x, F.lit(side)))
    both = pairs.withColumn("_both", F.sort_array(F.concat(marked(a, "a"), marked(b, "b"))))
    signed = lambda x: F.when(F.endswith(x, F.lit("a")), place_of(x)).otherwise(-place_of(x))
    shifts = F.filter(
        F.transform(
            "_both",
            lambda x, i: F.when(
                F.startswith(F.get("_both", i + 1), hash_of(x)), signed(x) + signed(F.get("_both", i + 1))
            ),
        ),
        lambda shift: shift.isNotNull(),
    )
    shifted = both.withColumn("_shifts", F.sort_array(shifts)).withColumn("_all", F.size("_both") - F.size("_shifts"))
    middle = F.get("_shifts", F.floor(F.size("_shifts") / 2).cast("int"))
    near = lambda shift, other: F.coalesce(F.abs(shift - other) <= slack, F.lit(False))
    together = F.size(
        F.filter(
            "_shifts",
            lambda shift, i: near(shift, middle)
            | near(shift, F.get("_shifts", i - 1))
            | near(shift, F.get("_shifts", i + 1)),
        )
    )
    likeness = F.when(F.col(a).isNull() | F.col(b).isNull(), 0.0).when(F.col("_all") <= 0, 1.0).otherwise(
        together / F.col("_all")
    )
    return shifted.withColumn(name, likeness).drop("_both", "_all", "_shifts")
