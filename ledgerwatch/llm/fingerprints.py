"""Fingerprints of whole texts that stay alike when a text is edited, in column expressions only.

One rule cuts every text into overlapping pieces. A piece starts at the start of the text and after
every mark, which is one of the letters a and e, a digit or a character outside the Latin alphabet.
It has four characters and what follows up to the next mark. So an edit changes only the pieces
that hold it, and short texts and texts without white space have pieces enough to compare.

Order MinHash: the pieces are numbered by occurrence. Each component of the fingerprint has two
random orders of its own, takes the first piece in each of them, puts these two in the order in
which they stand in the text and hashes that pair. Two fingerprints therefore agree in more
components the more content the texts share in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = 32
#: A piece's place in its text takes the low bits of its packed hash; no string is longer than this allows.
_PLACE_BITS = 31
_MARK = r"aeAE0-9\u0250-\uFFFF"
#: Finds each start, but not within a character that takes two UTF-16 units, and captures the piece.
_PIECE = rf"(?s)(?:^|(?<=[{_MARK}]))(?![\uDC00-\uDFFF])(?=(.{{1,4}}[^{_MARK}]*[{_MARK}]?))"


def _pieces(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(1))
    return F.when(F.length(text) > 0, found).otherwise(F.array(F.lit("")))


def order_minhash(df: DataFrame, keys: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Fingerprints of the text columns of ``df``: arrays of 32 numbers under the same names.

    There is one row for each distinct value of ``keys``, which should identify the texts;
    repeated rows count once and NULL keys are a value like any other. Keys may have any names.
    A NULL text counts as empty, which is a text of one empty piece. All texts of a row are
    processed by the task that has its keys.
    """
    names = [f"_key{n}" for n in range(len(keys))]
    rows = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.explode(F.array(*[F.struct(F.lit(n).alias("text"), _pieces(F.coalesce(t, F.lit(""))).alias("pieces")) for n, t in enumerate(texts)])).alias("t"))
    pieces = rows.select(*names, "t.text", F.posexplode("t.pieces").alias("place", "piece")).select(*names, "text", "place", F.xxhash64("piece").alias("piece"))
    # adding the number of earlier equal pieces makes each occurrence a thing of its own; the
    # hash comes first, as it decides nearly every comparison of the sort
    occurrence = F.dense_rank().over(Window.partitionBy("piece", "text", *names).orderBy("place"))
    hashed = pieces.select(*names, "text", F.col("place").cast("long").alias("place"), F.xxhash64("piece", occurrence).alias("h"))
    # the halves of one hash are the piece's ranks in the two orders of a component
    mixed = hashed.select(*names, "text", "place", *[F.xxhash64(F.col("h").bitwiseXOR(F.lit(n))).alias(f"_{n}") for n in range(COMPONENTS)])
    first = lambda rank: F.min(F.shiftleft(rank, _PLACE_BITS).bitwiseOR(F.col("place")))
    firsts = mixed.groupBy(*names, "text").agg(
        *[first(F.shiftrightunsigned(f"_{n}", 32)).alias(f"_a{n}") for n in range(COMPONENTS)],
        *[first(F.col(f"_{n}").bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"_b{n}") for n in range(COMPONENTS)],
    )

    def component(n: int) -> Column:
        place = lambda c: F.col(c).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
        a, b = F.shiftright(f"_a{n}", _PLACE_BITS), F.shiftright(f"_b{n}", _PLACE_BITS)
        return F.when(place(f"_a{n}") <= place(f"_b{n}"), F.hash(a, b, F.lit(0))).otherwise(F.hash(a, b, F.lit(1)))

    prints = firsts.select(*names, "text", F.array(*[component(n) for n in range(COMPONENTS)]).alias("print"))
    rows = prints.groupBy(*names).agg(*[F.max(F.when(F.col("text") == n, F.col("print"))).alias(f"_{n}") for n in range(len(texts))])
    return rows.select(*[F.col(n).alias(k) for k, n in zip(keys, names)], *[F.col(f"_{n}").alias(t) for n, t in enumerate(texts)])


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal components, from 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / F.lit(COMPONENTS)


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lower(F.lpad(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
