"""Document fingerprints as Merkle trees: paragraphs are the leaves, sections join them, the root joins sections.

Empty lines part sections and line ends part paragraphs. A paragraph's hash is that of its
text, a section's that of its paragraphs' hashes and the root's that of its sections' hashes.
So equal roots mean equal texts, and where roots differ, equal branches drop out on the way
down and the rest locates the edit.

A fingerprint is text: the root's SHA-256, then each section as ``/hash:`` and its paragraphs
as ``hash;`` (16 digits each). After ``|`` follow short hashes of the text's distinct phrases,
parted by ``,``; they tell how alike texts are whose paragraphs are long. Phrases end at
punctuation or after ``PHRASE`` characters. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE = 40
STOPS = r".,;:!?|\n"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _phrases(text: Column) -> Column:
    """Short hashes of the distinct phrases of a text; together its phrases are the whole text."""
    phrases = F.regexp_extract_all(text, F.lit(rf"[^{STOPS}]{{1,{PHRASE}}}[{STOPS}\s]*+|[{STOPS}]+"), 0)
    return F.array_distinct(F.transform(phrases, lambda p: F.right(F.hex(F.xxhash64(F.rtrim(p, F.lit(" \n")))), F.lit(6))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text (null: as empty). Equal texts have equal fingerprints."""
    short = lambda digest: F.left(digest, F.lit(16))
    joined = lambda digests: F.sha2(F.array_join(digests, ""), 256)
    section = lambda s: _with(F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256)), lambda digests: F.struct(
        joined(digests).alias("digest"), F.array_join(F.transform(digests, short), ";").alias("below")))
    tree = lambda sections: F.concat(joined(sections.getField("digest")), F.lit("/"), F.array_join(F.transform(
        sections, lambda s: F.concat(short(s.getField("digest")), F.lit(":"), s.getField("below"), F.lit(";"))), "/"))
    whole = F.coalesce(text, F.lit(""))
    return F.concat(_with(F.transform(F.split(whole, "\n\n"), section), tree), F.lit("|"), F.array_join(_phrases(whole), ","))


def _root(print_: Column) -> Column:
    return F.left(print_, F.lit(64))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct phrases that two fingerprints have in common, from 0 to 1 (equal roots: 1)."""
    x, y = (F.array_remove(F.split(F.substring_index(p, "|", -1), ","), "") for p in (a, b))
    both = F.size(x) + F.size(y)
    return F.when(_root(a) == _root(b), 1.0).when(both == 0, 0.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / both)


def _between(old: Column, new: Column, use: Callable[[Column, Column, Column], Column]) -> Column:
    """``use(n, x, y)``: the first ``n`` members of both arrays agree, then ``x`` and ``y`` differ, then the rest agrees."""
    def agreeing(a, b):
        parted = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
        return F.when(parted > 0, parted - 1).otherwise(F.size(a))

    def parts(both):
        a, b = both.getField("a"), both.getField("b")
        ends = F.struct(agreeing(a, b).alias("head"), agreeing(F.reverse(a), F.reverse(b)).alias("tail"))

        def cut(e):
            head = e.getField("head")
            tail = F.least(e.getField("tail"), F.size(a) - head, F.size(b) - head)
            return use(head, *(F.slice(x, head + 1, F.size(x) - head - tail) for x in (a, b)))

        return _with(ends, cut)

    return _with(F.struct(old.alias("a"), new.alias("b")), parts)


def change(old: Column, new: Column) -> Column:
    """Where two fingerprints' texts differ; null when they are equal.

    A struct of ``section`` (the first that differs, from 1), ``paragraph`` (the first from that section's start
    that differs, from 1), and how many paragraphs from there on were ``removed`` from the old text and ``added``
    in the new one; an empty line between sections counts as one. All before and after these is the same:
    several edits count as one that spans them.
    """
    sections = lambda p: F.split(F.substring_index(F.substring(p, 66, (1 << 31) - 1), "|", 1), "/")
    # Without the sections' hashes; what remains of them stands for the empty line.
    paragraphs = lambda s: F.filter(F.split(F.substring(F.regexp_replace(
        F.array_join(s, ""), "[0-9a-f]{16}:", "/;"), 3, (1 << 31) - 1), ";"), lambda p: p != "")
    place = lambda above, x, y: _between(paragraphs(x), paragraphs(y), lambda head, gone, fresh: F.struct(
        (above + 1).alias("section"), (head + 1).alias("paragraph"), F.size(gone).alias("removed"), F.size(fresh).alias("added")))
    return F.when(_root(old) != _root(new), _between(sections(old), sections(new), place))
