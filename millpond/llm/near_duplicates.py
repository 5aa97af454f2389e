"""Near-duplicate documents: MinHash bands propose, signatures prune, full shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.llm.word_hashes import hash_words
from millpond.operators.components import connected_components
from millpond.session import cut_lineage

BANDS, ROWS = 40, 6
BATCH = 40  # signature values compared before each look at the posterior
BLOCK = 256  # documents of one group compared at a time
MATRIX_COLUMNS = 8192

_random = np.random.default_rng(88)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]
_NEXT_WORD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, content binary, signature binary, bands array<long>"


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct ``size``-word shingles of a lower-cased (A-Z) text.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    units = hash_words(words)
    if not len(units):
        return units
    size = min(size, len(units))
    shingles = units[:len(units) - size + 1]
    for at in range(1, size):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * _NEXT_WORD + units[at:len(units) - size + 1 + at]
    shingles = (shingles ^ (shingles >> np.uint64(32))) * _MIX
    return np.unique(shingles ^ (shingles >> np.uint64(32)))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS minimum hashes of a shingle set."""
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(values), 2048):
        part = ((values[at:at + 2048] ^ _SHIFTS) * _FACTORS).min(axis=1)
        lowest = part if lowest is None else np.minimum(lowest, part)
    return lowest


def least_matches(threshold: float, miss: float) -> list[int]:
    """Fewest equal values after each BATCH with which a pair stays in the running.

    With every similarity equally likely beforehand, after ``m`` of ``n`` equal
    values the probability that it reaches ``threshold`` is the probability of at
    most ``m`` successes in ``n + 1`` trials of that chance.  Pairs below ``miss`` go.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        reached, m = 0.0, -1
        while reached < miss:
            m += 1
            reached += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, contents, signatures, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                if not len(shingles):
                    contents.append(None), signatures.append(None), bands.append(None)
                    continue
                signature = min_hashes(shingles)
                contents.append(xxhash.xxh3_128_digest(shingles))
                signatures.append(signature.tobytes())
                bands.append([xxhash.xxh3_64_intdigest(band, seed) - (1 << 63)
                              for seed, band in enumerate(signature.reshape(BANDS, ROWS))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "signature", "bands"])

    return docs.mapInArrow(sign, SIGNATURE_SCHEMA)


def _pruned(pairs: DataFrame, signatures: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs ``low, high`` whose signatures leave a chance above ``miss`` of reaching the threshold."""
    least = least_matches(threshold, miss)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32)
                          .reshape(batch.num_rows, -1) for k in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for step, needed in enumerate(least):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (one[alive, part] == other[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= needed]
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)],
                                             names=["low", "high"])

    return _with_both(pairs, _needed(signatures, pairs), "signature").mapInArrow(keep, "low long, high long")


def _needed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of documents that are in a pair."""
    return docs.join(pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct(), "doc_id", "left_semi")


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Attach a value of each end to pairs ``low, high``."""
    return pairs.join(values.select(F.col("doc_id").alias("high"), F.col(name).alias("of_high")), "high") \
        .join(values.select(F.col("doc_id").alias("low"), F.col(name).alias("of_low")), "low") \
        .select("low", "high", "of_low", "of_high")


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles``: the full shingle sets as binary."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(text, size).tobytes() for text in batch.column(1).to_pylist()],
                                           pa.binary())], names=["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles binary")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = np.sort(np.concatenate([one, other]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in (0, 1)], names=["low", "high"])

    shingles = _shingles(_needed(docs, pairs), size)
    return _with_both(pairs, shingles, "shingles").mapInArrow(compare, "low long, high long")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + MATRIX_COLUMNS]))
        member = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        member[owner[part], column[part] - at] = 1
        common += member @ member.T
    return common.astype(np.int64)


def _linked_across(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different components among the members of each ``first``, compared block by block.

    A group of ``n`` documents is dealt out into blocks of BLOCK, and each pair of
    blocks is one task's work, so no group is too large for a task and only links
    become rows.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = table.column("doc_id").to_numpy(), table.column("component_id").to_numpy()
        sets = [np.frombuffer(one, np.uint64) for one in table.column("shingles").to_pylist()]
        common, sizes = common_counts(sets), np.array([len(one) for one in sets])
        union = sizes[:, None] + sizes[None, :] - common
        one, other = np.nonzero((100 * common >= percent * union) & (groups[:, None] != groups[None, :])
                                & (ids[:, None] < ids[None, :]))
        return pa.table({"low": ids[one], "high": ids[other]})

    blocks = members.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "first").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("first", "doc_id", "component_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    needed = members.select("doc_id").distinct()
    shingles = _shingles(docs.join(needed, "doc_id", "left_semi"), size)
    return dealt.join(shingles, "doc_id").groupBy("first", "i", "j").applyInArrow(compare, "low long, high long")


def find_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                         miss: float = 1e-6) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id, kept``; ``component_id`` is the
    smallest id that links reach, and only that document is kept.

    Documents with equal sets count as one from the start.  The others meet where
    a band of their signatures is equal.  All members of such a bucket are compared
    with its first one: signatures come first, batch by batch, and a pair goes when
    the chance that it reaches the similarity falls below ``miss``.  Only where that
    leaves a bucket in several groups are members of different groups compared too.
    A large group of copies thus costs about one comparison per copy, and no pair
    that could join two groups is left out.

    NULL and empty texts have no shingles and link with nothing.  Repeated rows
    are all returned; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = cut_lineage(_signatures(texts, shingle_words), "signatures")
    classes = cut_lineage(signed.where("content is not null").groupBy("content")
                          .agg(F.min("doc_id").alias("first_id")), "shingle_sets")
    single = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    members = single.select("doc_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    placed = cut_lineage(members.join(buckets, "band"), "buckets")

    with_first = placed.where("doc_id > first").select(F.col("first").alias("low"), F.col("doc_id").alias("high"))
    candidates = cut_lineage(with_first.distinct(), "candidate_pairs")
    likely = cut_lineage(_pruned(candidates, signed, percent / 100, miss), "likely_pairs")
    links = cut_lineage(_linked(likely, texts, shingle_words, percent), "links_to_first")
    groups = connected_components(links)

    # Members of buckets of three and more that are still in different groups.
    grouped = placed.where("n > 2 and doc_id > first").select("first", "doc_id").distinct() \
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    mixed = grouped.groupBy("first").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b")) \
        .where("a < b").select("first")
    undecided = cut_lineage(grouped.join(mixed, "first", "left_semi"), "undecided")
    across = cut_lineage(_linked_across(undecided, texts, shingle_words, percent), "links_across")
    groups = connected_components(links.unionByName(across))

    return signed.select("doc_id", "n_shingles", "content").join(classes, "content", "left") \
        .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
