"""Order MinHash: document fingerprints that feel edits and moved text.

The elements of a text are its runs of ``SHINGLE`` words, numbered among equal
ones, so that repeats count.  Their hashes fall into ``2**BIN_BITS`` bins.  Of
each bin the two smallest are put back into text order and hashed as a pair:
two texts agree in a bin if they share both elements in the same order.  One
hash function thus serves all bins, and a text costs two sorts of its words.

Long words count as runs of letters, one from each letter on, so that texts
written without blanks have as many elements as others of their length.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus

SHINGLE = 3
LONG_WORD = 24  # bytes, which are eight letters in scripts such as Chinese
BIN_BITS = 6
NEIGHBOUR_DOCS = 2000


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _numbered(shingles: Column) -> Column:
    """(hash, at) for each shingle; ``hash`` also covers how many equal
    shingles stand before it.  Equal ones are neighbours once sorted, so that
    number is found by probing back in steps of falling powers of two."""
    powers = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])

    def number(s: Column, steps: Column) -> Column:
        def same(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))

        def one(x: Column, i: Column) -> Column:
            earlier = F.aggregate(steps, F.lit(0), lambda n, p: F.when((i - n >= p) & same(i - n - p, x), n + p).otherwise(n))
            earlier = F.when(same(i - 2, x), earlier).otherwise(1)
            return F.struct(F.when(same(i - 1, x), F.xxhash64(x["h"], earlier)).otherwise(x["h"]).alias("hash"), x["at"].alias("at"))

        return F.transform(s, one)

    placed = F.transform(shingles, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    return _let(F.sort_array(placed), lambda s: _let(F.filter(powers, lambda p: p < F.size(s)), lambda steps: number(s, steps)))


def _units(words: Column) -> Column:
    """``words`` with each long one replaced by its runs of three letters."""
    def is_long(w: Column) -> Column:
        return F.octet_length(w) > LONG_WORD

    def runs(w: Column) -> Column:
        return _let(F.split(w, ""), lambda c: F.transform(c, lambda x, i: F.concat_ws("", x, F.get(c, i + 1), F.get(c, i + 2))))

    split = F.flatten(F.transform(words, lambda w: F.when(is_long(w), runs(w)).otherwise(F.array(w))))
    return F.when(F.exists(words, is_long), split).otherwise(words)


def order_minhash(text: Column) -> Column:
    """The fingerprint as an array of one string for each bin with elements,
    the bin's number and its hash.  A bin with one element hashes that alone.
    A text without words, or null, has an empty fingerprint."""
    def bin_of(x: Column) -> Column:
        return F.shiftright(x["hash"], 64 - BIN_BITS)

    def pick(v: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            def shares(k: int) -> Column:
                return F.coalesce(bin_of(F.get(v, i + k)) == bin_of(x), F.lit(False))

            before = F.get(v, i - 1)
            pair = F.when(before["at"] < x["at"], F.xxhash64(before["hash"], x["hash"])).otherwise(F.xxhash64(x["hash"], before["hash"]))
            slot = F.lpad(F.hex(bin_of(x) + (1 << BIN_BITS - 1)), 2, "0")
            chosen = F.when(shares(-1), pair).otherwise(F.xxhash64(x["hash"]))
            # Neither a third element of its bin nor the first of two.
            return F.when(~shares(-2) & (shares(-1) | ~shares(1)), F.concat(slot, F.substring(F.lpad(F.hex(chosen), 16, "0"), 9, 8)))

        return F.filter(F.transform(v, one), lambda x: x.isNotNull())

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    shingles = _let(_let(words, _units), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE)])))
    return _let(F.sort_array(_numbered(shingles)), pick)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either fingerprint fills; 1 for
    two empty fingerprints."""
    def bins(x: Column) -> Column:
        return F.transform(x, lambda s: F.substring(s, 1, 2))

    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row that follows
    in descending ``key`` order; the first row follows the last.

    Rows are dealt to ranges of keys of about equal size, and each range also
    gets the first row of the next one, so neighbours meet in one shuffle.
    Ranges compare keys as doubles, which can be equal for different keys; such
    keys share a range, where the keys themselves decide.  The key is numeric; rows without one come last, equal keys in an order that
    depends on their content.
    """
    k = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    ranges = max(1, math.ceil(docs.count() / NEIGHBOUR_DOCS))
    side = math.ceil(math.sqrt(ranges))
    shares = [i / side**2 for i in range(side**2)]
    cuts = docs.agg(F.percentile_approx(F.col(key).cast("double"), shares, max(10000, 10 * ranges)).alias("c")).first()["c"] or [0.0] * side**2
    rows = F.array(*[F.array(*[F.lit(c) for c in cuts[i:i + side]]) for i in range(0, side**2, side)])
    # The last row of cuts that starts at or below the key, then the place in it.
    row = F.greatest(F.size(F.filter(rows, lambda r: F.get(r, F.lit(0)) <= k)) - 1, F.lit(0))
    place = row * side + F.size(F.filter(F.get(rows, row), lambda c: c <= k))
    dealt = docs.select(F.struct("*").alias("_doc"), k.alias("_k"), place.alias("_range"))
    tops = dealt.groupBy("_range").agg(F.max("_k").alias("_top"))
    around = Window.orderBy(F.desc("_range"))
    last = F.min("_range").over(Window.partitionBy())
    tops = tops.select("_range", "_top", F.coalesce(F.lag("_range").over(around), last).alias("_before"))
    own = F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range"))
    copy = F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range"))
    # One row for each range of keys: small enough to broadcast at any size.
    spread = dealt.join(F.broadcast(tops), "_range").select(
        "_doc", "_k", F.explode(F.when(F.col("_k") == F.col("_top"), F.array(own, copy)).otherwise(F.array(own))).alias("_to"))
    order = Window.partitionBy("_to.range").orderBy("_to.copy", F.desc(f"_doc.{key}"), F.xxhash64("_doc"))
    following = F.lead(F.struct(*[F.col(f"_doc.{c}").alias(c) for c in columns])).over(order)
    return spread.withColumn("next", following).where(~F.col("_to.copy")).select("_doc.*", "next")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its fingerprint, that of the text with the last third
    replaced by the start of the next document, and how alike they are.  A null
    text is empty."""
    plain = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = with_next(plain.withColumn("marks", order_minhash(F.col("text"))), key, ["text", "marks"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - third), F.substring(F.col("next.text"), F.lit(1), third))
    both = marked.select(key, n.cast("long").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"), edited.alias("edited"))
    both = both.select("*", order_minhash(F.col("edited")).alias("edited_marks"), F.sha2("edited", 256).alias("edited_sha256"))
    return both.select(
        key, "n_chars", "edited_sha256", F.array_join("marks", "").alias("fingerprint"), F.array_join("edited_marks", "").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents and of edited versions."""
    return fingerprint_documents(read_corpus(spark, data_dir, "documents"))
