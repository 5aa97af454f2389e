"""Which sources of a language use other words than the rest, and which words these are.

The vocabulary of a language is an iceberg: most terms occur in a handful of
documents and say nothing about a source.  They are dropped before they are
counted.  A first scan counts, per language, the documents that hold each short
byte prefix; the next one extends only prefixes with enough documents, and so on
until no unfinished prefix is left.  Each scan knows the surviving prefixes from
a bitmap of fixed size; a prefix that passes it by a hash collision costs some
work, and the exact counts that follow remove it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.session import cut_lineage

FIRST_LEVEL = 6  # bytes; each further level is twice as long
MAP_BITS = 1 << 25
BUCKET_BITS = 1 << 15  # bits in one row of Spark's bitmap functions
HELD_COUNTS = 400_000  # counts that one task holds before it adds them up, and after
END = b" "  # closes a complete term; no term holds it

# Letters and all bytes of non-ASCII characters are parts of terms, A-Z as a-z.
_FOLD = bytes(byte if byte > 127 or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32
              for byte in range(256))


def _ended_terms(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, each with END, and how many every text has."""
    texts = [text or b"" for text in texts]
    folded = np.frombuffer(END.join([*texts, b""]).translate(_FOLD), np.uint8)
    in_term = folded != ord(END)
    kept = in_term.copy()
    kept[1:] |= in_term[:-1]  # of the bytes between two terms, the first stays as END
    data = folded[kept]
    offsets = np.append(0, np.flatnonzero(data == ord(END)) + 1)
    places = np.flatnonzero(kept & ~in_term)
    upto = np.searchsorted(places, np.cumsum([len(text) + 1 for text in texts]))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return terms, np.diff(upto, prepend=0)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return [term[:-len(END)] for term in _ended_terms([text])[0].to_pylist()]


def _beginnings(terms: pa.Array, length: int | None) -> pa.Array:
    return terms if length is None else pc.binary_slice(terms, 0, length)


class Level(NamedTuple):
    """Which prefixes a scan counts: those of ``length`` bytes (None: whole terms) that begin with a known one.

    ``bitmap`` marks the known prefixes of ``reached`` bytes (None: whole terms); without it all are known.
    """

    length: int | None
    reached: int | None = None
    bitmap: bytes | None = None

    def prefixes(self, lang: str, terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The distinct prefixes of ``terms``, and the place among them for each term, -1 for terms that are not counted."""
        places = np.full(len(terms), -1)
        counted = np.arange(len(terms))
        if self.bitmap is not None:
            if self.reached:  # shorter terms are complete
                counted = np.flatnonzero(pc.greater(pc.binary_length(terms), self.reached))
            known = _beginnings(terms.take(pa.array(counted)), self.reached).dictionary_encode()
            seed = zlib.crc32(lang.encode() + b"\0")
            bits = np.array([zlib.crc32(prefix, seed) for prefix in known.dictionary.to_numpy(zero_copy_only=False)], np.int64) % MAP_BITS
            marked = np.frombuffer(self.bitmap, np.uint8)[bits >> 3] >> (bits & 7) & 1
            counted = counted[marked[known.indices.to_numpy()] == 1]
        found = _beginnings(terms.take(pa.array(counted)), self.length).dictionary_encode()
        places[counted] = found.indices.to_numpy()
        return found.dictionary, places


def counter(keys: list[str], distinct: bool, level: Level,
            most: int = HELD_COUNTS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, over batches of ``text`` and ``keys``, the documents (or, not distinct, places) that hold each prefix.

    The first key is the language.  Counts are added up; those of more than ``most`` keys and prefixes are passed on early.
    """

    def count_language(batch: pa.RecordBatch, lang: str) -> pa.Table:
        numbers: dict[tuple, int] = {}
        group = np.array([numbers.setdefault(row, len(numbers))
                          for row in zip(*(column.to_pylist() for column in batch.columns[1:]))])
        terms, n_terms = _ended_terms(batch.column(0).to_pylist())
        terms = terms.dictionary_encode()
        prefixes, places = level.prefixes(lang, terms.dictionary)
        places = places[terms.indices.to_numpy()]
        size = max(1, len(prefixes))
        found = (np.repeat(np.arange(len(group)) if distinct else group, n_terms) * size + places)[places >= 0]
        if distinct:
            found.sort()
            doc, place = np.divmod(found[np.diff(found, prepend=-1) > 0], size)
            found = group[doc] * size + place
        found, n = np.unique(found, return_counts=True)
        owner, place = np.divmod(found, size)
        groups = [pa.array(column, pa.string()).take(pa.array(owner)) for column in zip(*numbers)]
        return pa.table([*groups, prefixes.take(pa.array(place)), pa.array(n, pa.int64())], [*keys, "prefix", "n"])

    def rows(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in counts.to_batches(max_chunksize=100_000):
            *groups, prefix, n = part.columns
            yield pa.RecordBatch.from_arrays([*groups, prefix.cast(pa.binary()), n], names=part.schema.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, added = [], 0
        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                held.append(count_language(batch.filter(pc.equal(batch.column(1), lang)), lang))
                added += len(held[-1])
            if added > most:
                held, added = [_summed(held, keys)], 0
                if len(held[0]) > most:
                    yield from rows(held.pop())
        if held:
            yield from rows(_summed(held, keys))

    return count


def _counted(docs: DataFrame, keys: list[str], distinct: bool, level: Level) -> DataFrame:
    """Per ``keys`` and prefix, how many documents (or, not distinct, places) hold it."""
    schema = ", ".join(f"{key} string" for key in keys) + ", prefix binary, n long"
    return docs.select("text", *keys).mapInArrow(counter(keys, distinct, level), schema) \
        .groupBy(*keys, "prefix").agg(F.sum("n").alias("n"))


def _summed(counts: list[pa.Table], keys: list[str]) -> pa.Table:
    """One row per ``keys`` and prefix."""
    whole, code = pa.concat_tables(counts), 0
    columns = [whole[name].combine_chunks().dictionary_encode() for name in [*keys, "prefix"]]
    for column in columns:  # one number for all keys is grouped faster than texts
        code = code * max(1, len(column.dictionary)) + column.indices.to_numpy().astype(np.int64)
    sums = pa.table([pa.array(code), whole["n"]], ["code", "n"]).group_by("code", use_threads=False).aggregate([("n", "sum")])
    code, parts = sums["code"].to_numpy(), []
    for column in reversed(columns):
        code, place = np.divmod(code, max(1, len(column.dictionary)))
        parts.append(column.dictionary.take(pa.array(place)))
    prefix, *groups = parts
    return pa.table([*reversed(groups), prefix, sums["n_sum"]], [*keys, "prefix", "n"])


def _bitmap(prefixes: DataFrame) -> bytes:
    """MAP_BITS bits; those at the hashes of the prefixes are set."""
    place = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), F.col("prefix"))) % MAP_BITS + 1
    parts = prefixes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    whole = bytearray(MAP_BITS // 8)
    for bucket, bits in parts:
        whole[(bucket - 1) * BUCKET_BITS // 8:bucket * BUCKET_BITS // 8] = bits
    return bytes(whole)


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, prefix`` (a term and END) of all terms in at least ``min_docs`` documents of the language."""
    scan, kept = Level(FIRST_LEVEL), []
    while True:
        level = cut_lineage(
            _counted(docs, ["lang"], True, scan).where(F.col("n") >= min_docs), "common_prefixes")
        complete = F.endswith("prefix", F.lit(END))
        kept.append(level.where(complete).select("lang", "prefix"))
        unfinished = level.where(~complete)
        if unfinished.isEmpty():
            break
        scan = Level(2 * scan.length, scan.length, _bitmap(unfinished))
    terms = kept[0]
    for more in kept[1:]:
        terms = terms.unionByName(more)
    return terms


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, plus one, in exact arithmetic."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * {terms})")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(docs: DataFrame, *, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of the sources of each language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` gives the
    distance to every other source of the language, summed over all terms that at
    least ``min_docs`` of its documents hold.  Part ``term`` gives the ``top`` terms
    that the source uses more than the language as a whole.  The distance of two
    shares ``p`` and ``q`` is (p - q)^2 / (p + q), in whole billionths.

    NULL and empty texts hold no terms, yet their source takes part; NULL languages
    and sources count as ''.  Repeated rows count as documents of their own.  Other
    columns are ignored; an empty table gives no rows.  Equal values rank by item.
    """
    docs = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("source", F.lit("")).alias("source"))
    terms = cut_lineage(common_terms(docs, min_docs), "common_terms")
    bitmap = _bitmap(terms)
    # Every occurrence of the common terms, by source.
    used = _counted(docs, ["lang", "source"], False, Level(None, None, bitmap)) \
        .join(terms, ["lang", "prefix"], "left_semi")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    used = cut_lineage(used, "term_counts")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = cut_lineage(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0, ["total", "used", "terms"]).withColumn("none", F.when(F.col("terms") > 0, _share("0", "total", "terms"))),
        "source_sizes")
    shares = cut_lineage(used.join(groups, ["lang", "source"])
                         .select("lang", "source", "prefix", "n", "none", _share("n", "total", "terms").alias("p")),
                         "term_shares")
    return _pairs(groups, shares).unionByName(_telling_terms(groups, shares, top))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distances between sources.

    A sum over all terms splits into what each source's own terms give against a
    source without them, which needs only how often each share occurs, and a
    correction for terms that both use.  Terms that neither uses all give the same.
    """
    one, other = (groups.select("lang", *[F.col(name).alias(name + end) for name in ("source", "terms", "used", "none")])
                  for end in ("_a", "_b"))
    pairs = one.join(other, "lang").where("source_a <> source_b")
    against = shares.groupBy("lang", F.col("source").alias("source_a"), "p").agg(F.count("*").alias("times")) \
        .join(groups.select("lang", F.col("source").alias("source_b"), "none"), "lang").where("source_a <> source_b") \
        .groupBy("lang", "source_a", "source_b").agg(F.sum(F.col("times") * _distance("p", "none")).alias("alone"))
    a, b = (shares.select("lang", "prefix", *[F.col(name).alias(name + end) for name in ("source", "p", "none")])
            for end in ("_a", "_b"))
    shared = a.join(b, ["lang", "prefix"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b").agg(
        F.sum(_distance("p_a", "p_b") - _distance("p_a", "none_b") - _distance("none_a", "p_b")
              + _distance("none_a", "none_b")).alias("both"))
    turned = [F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b")]
    keys = ["lang", "source_a", "source_b"]
    value = F.coalesce((F.col("terms_a") - F.col("used_a") - F.col("used_b")) * _distance("none_a", "none_b"), F.lit(0)) \
        + F.coalesce("alone", F.lit(0)) + F.coalesce("alone_b", F.lit(0)) + F.coalesce("both", F.lit(0))
    values = pairs.join(against, keys, "left") \
        .join(against.select("lang", *turned, F.col("alone").alias("alone_b")), keys, "left") \
        .join(shared.unionByName(shared.select("lang", *turned, "both")), keys, "left") \
        .select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), value.alias("value"))
    return _ranked(values, "pair")


def _telling_terms(groups: DataFrame, shares: DataFrame, top: int) -> DataFrame:
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    of_lang = shares.groupBy("lang", "prefix").agg(F.sum("n").alias("n")).join(whole, "lang") \
        .select("lang", "prefix", _share("n", "total", "terms").alias("q"))
    term = F.expr(f"cast(left(prefix, octet_length(prefix) - {len(END)}) as string)")
    values = shares.join(of_lang, ["lang", "prefix"]).where("p > q") \
        .select("lang", "source", term.alias("item"), _distance("p", "q").alias("value"))
    return _ranked(values, "term").where(F.col("rank") <= top)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
