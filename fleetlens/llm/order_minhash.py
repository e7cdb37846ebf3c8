"""Order MinHash fingerprints: document signatures that follow edit distance.

The k-mers of a text are runs of words, numbered so that repeated ones differ.
Of every bin of their hashes the smallest few are selected, put back into text
order and hashed together. Two texts agree in a bin if they share its smallest
k-mers in the same order, so moved passages lower the likeness, which a plain
MinHash would not see. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 3
BINS_BITS = 6
SELECTED = 2
PLACE_BITS = 26


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _name(packed: Column) -> Column:
    """The hash in the upper bits of a packed k-mer."""
    return F.shiftright(packed, PLACE_BITS)


def _packed(name: Column, place: Column) -> Column:
    """Upper bits of a hash, lower bits of a place in the text."""
    return F.shiftleft(F.shiftright(name, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _numbered(ordered: Column) -> Column:
    """Occurrence-numbered k-mers from packed k-mers in sorted order, where equal ones are neighbours.

    A first occurrence keeps its hash, later ones get a new one with their number.
    """
    def new(x: Column, i: Column) -> Column:
        return F.coalesce(F.shiftrightunsigned(x.bitwiseXOR(F.get(ordered, i - 1)), PLACE_BITS) != 0, F.lit(True))

    def numbered(x: Column, number: Column) -> Column:
        return _packed(F.xxhash64(_name(x), number), x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))

    def later(rest: Column) -> Column:
        def run(start: Column, j: Column, starts: Column) -> Column:
            size = F.coalesce(F.get(starts, j + 1), F.size(rest)) - start
            return F.transform(F.slice(rest, start + 1, size), lambda x, n: numbered(x, n + 1))

        begins = F.filter(F.sequence(F.lit(0), F.size(rest) - 1), lambda i: (i == 0) | (
            _name(F.get(rest, i)) != _name(F.get(rest, i - 1))))
        runs = _let(begins, lambda starts: F.flatten(F.transform(starts, lambda s, j: run(s, j, starts))))
        return F.when(F.size(rest) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    return F.concat(F.filter(ordered, new), _let(F.filter(ordered, lambda x, i: ~new(x, i)), later))


def fingerprint(text: Column, k: int = K, bins_bits: int = BINS_BITS, selected: int = SELECTED) -> Column:
    """Order MinHash signatures of a text as array<bigint>, one for every bin that has a k-mer.

    There are ``2 ** bins_bits`` bins. Equal texts have equal fingerprints; null
    is the empty text. A text shorter than ``k`` words is one k-mer.
    """
    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - bins_bits)

    def kmers(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda w, i: _packed(
            F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)]), i)))

    def smallest(ordered: Column) -> Column:
        chosen = F.filter(ordered, lambda x, i: F.coalesce(
            bin_of(x.bitwiseXOR(F.get(ordered, i - selected))) != 0, F.lit(True)))
        place, rest = (1 << PLACE_BITS) - 1, 64 - bins_bits - PLACE_BITS
        return F.sort_array(F.transform(chosen, lambda x: F.shiftleft(bin_of(x), 64 - bins_bits).bitwiseOR(
            F.shiftleft(x.bitwiseAND(F.lit(place)), rest)).bitwiseOR(
            F.shiftrightunsigned(x, PLACE_BITS).bitwiseAND(F.lit((1 << rest) - 1)))))

    def tuples(in_order: Column) -> Column:
        rest = F.lit((1 << (64 - bins_bits - PLACE_BITS)) - 1)

        def together(x: Column, i: Column) -> Column:
            first = (i == 0) | (bin_of(F.get(in_order, i - 1)) != bin_of(x))
            own = [F.when(bin_of(F.get(in_order, i + j)) == bin_of(x), F.get(in_order, i + j).bitwiseAND(rest))
                   for j in range(1, selected)]
            return F.when(first, F.xxhash64(bin_of(x), x.bitwiseAND(rest), *own))

        return F.filter(F.transform(in_order, together), lambda x: x.isNotNull())

    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    numbered = _let(_let(words, kmers), _numbered)
    return _let(_let(F.sort_array(numbered), smallest), tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures of two fingerprints, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(signatures: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(rows: DataFrame, order: str, following: list[str], ranges: int,
              derived: dict[str, Column] | None = None) -> DataFrame:
    """Add to each row the columns ``following`` of the next row by ``order`` as struct ``next``.

    After the last row comes the first. Rows with equal values of ``order`` are
    next to each other in any order, and null comes last. The rows are dealt into
    ``ranges`` of the order column, and each range gets a copy of the row that
    follows it, so no task sees all rows and rows move only once. ``derived``
    columns are computed before rows move and may be among ``following``.
    """
    key = F.col(order)
    cuts = rows.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.when(key.isNull(), len(cuts) + 1).otherwise(
        F.size(F.filter(F.lit(cuts), lambda c: c < key)) if cuts else F.lit(0))
    placed = rows.withColumns({"range": place, "guest": F.lit(False)})
    heads = placed.groupBy("range").agg(F.min_by(F.struct(*rows.columns), F.coalesce(key, F.lit(0))).alias("head"))
    by_range = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(by_range), F.last("range").over(
        by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guests = heads.select("head.*", before.alias("range"), F.lit(True).alias("guest"))
    inside = Window.partitionBy("range").orderBy("guest", key.asc_nulls_last())
    led = placed.unionByName(guests).withColumns(derived or {}).withColumn("next", F.lead(F.struct(*following)).over(inside))
    return led.where(~F.col("guest")).drop("range", "guest")
