"""Near-duplicate documents by an inverted join over MinHash coordinates.

Documents with equal shingle sets are one from the start. Each distinct set gets a signature of minima. Sets are
posted under their (coordinate, value) pairs; two sets above the similarity agree on many coordinates, so it is enough
to post each under its rarest pairs: a prefix as long as the number of coordinates that may differ, plus one.
Pairs nobody shares are skipped. Collisions are then counted over the long signature, and what stays above the
threshold is confirmed on the full sets.

Groups of copies are settled in two rounds. First every set meets only the most common set of each posting
list, which joins most of a group with as many comparisons as it has members. The second round
looks at pairs from different components only, so that no link between two components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.store import components, stored
from bosun.llm.words import mixed, rows, window_hashes, word_hashes

POSTED = 24  # coordinates under which sets are posted
AGREE = 12  # of them, those that two similar sets share at least: 85 % similar sets miss it once in 100,000 pairs
BITS = 1024  # coordinates of which one bit each is kept, to count collisions
FEWEST = 911  # bits that similar sets share at least, over four standard deviations below the mean for 85 %

_random = np.random.default_rng(1)
WIDE = _random.integers(1, 1 << 63, (2, POSTED), np.uint64) * np.uint64(2) + np.uint64(1)
NARROW = _random.integers(1, 1 << 31, (2, BITS), np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Fingerprints of the distinct windows of `size` lower-case words, in order; of a shorter text, the whole; none without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    return np.unique(window_hashes(hashes, size) if len(words) >= size else window_hashes(hashes, len(words)) ^ np.uint64(len(words)))


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The posted minima (64-bit, each marked with its coordinate) and one bit of each narrow minimum, in 64-bit words."""
    wide = np.full(POSTED, np.iinfo(np.uint64).max, np.uint64)
    narrow = np.full(BITS, np.iinfo(np.uint32).max, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    room = np.empty((32, BITS), np.uint32)  # small enough to stay in the processor's cache
    for i in range(0, len(found), 512):
        np.minimum(wide, (WIDE[0][:, None] * found[i : i + 512] + WIDE[1][:, None]).min(1), out=wide)
    for i in range(0, len(found), 32):
        some = room[: len(found) - i]
        np.multiply(short[i : i + 32, None], NARROW[0], out=some)
        np.add(some, NARROW[1], out=some)
        np.minimum(narrow, some.min(0), out=narrow)
    bits = (narrow * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return mixed(wide ^ np.arange(POSTED, dtype=np.uint64)), np.packbits(bits.astype(np.uint8)).view(np.uint64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (128 bits that stand for the set), keys (posted pairs) and bits of every document."""
    kind = docs.schema["doc_id"].dataType
    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("keys", longs), ("bits", longs)])

    def signed(batches):
        for block in rows(batches):
            out = []
            for r in block:
                found = shingles(r["text"], size)
                keys, bits = signature(found) if len(found) else (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
                both = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(found))], np.uint64)
                out.append({"doc_id": r["doc_id"], "n_shingles": len(found), "set_id": both.tobytes(), "keys": keys.view(np.int64), "bits": bits.view(np.int64)})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind.simpleString()}, n_shingles long, set_id binary, keys array<long>, bits array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and `found`, the whole shingle set."""
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("found", pa.list_(pa.int64()))])

    def sets(batches):
        for block in rows(batches):
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"], "found": shingles(r["text"], size).view(np.int64)} for r in block], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind.simpleString()}, found array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least `percent` of their union in common."""
    left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("found").alias("x")), "a")
    both = left.join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if the intersection of their shingle sets is at least `percent` (85 or more: the
    signature is laid out for that) of the union; component_id is the smallest doc_id that links lead to. Texts without words
    have no shingles and no links. doc_id must be unique and not null; other columns are not used.
    """
    signed = stored(signatures(docs, size), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("a"), F.min_by(F.struct("n_shingles", "keys", "bits"), "doc_id").alias("s")).select("a", "set_id", "s.*")
    sets = stored(sets, "sets")

    # Pairs that two sets share at least, with how many do; then each set's rarest ones, the unshared counted first.
    posted = sets.select("a", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    prefix = posted.join(shared, "key").groupBy("a").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("p"), F.sum("n").alias("weight"))
    prefix = prefix.withColumn("p", F.expr(f"slice(p, 1, greatest(0, size(p) - {AGREE} + 1))")).where("size(p) > 0")
    light = sets.select("a", "n_shingles", "bits")
    lists = stored(prefix.join(light, "a").select("a", "weight", "n_shingles", "bits", F.col("p.key").alias("prefix"), F.explode("p.key").alias("key")), "postings")

    def alike(x: str, y: str):
        collisions = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(BITS // 64)), F.lit(0))
        near = (100 * F.col(f"{x}.n_shingles") >= percent * F.col(f"{y}.n_shingles")) & (100 * F.col(f"{y}.n_shingles") >= percent * F.col(f"{x}.n_shingles"))
        return near & (collisions <= BITS - FEWEST)

    hubs = lists.groupBy("key").agg(F.max_by(F.struct("a", "n_shingles", "bits"), F.struct("weight", "a")).alias("h")).select("key", "h.*")
    first = lists.alias("x").join(hubs.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.a") != F.col("y.a")) & alike("x", "y"))
    first = stored(first.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct(), "pairs")

    members = lists.select(F.col("a").alias("doc_id")).distinct().hint("merge")  # they grow with the documents, so they aren't sent to all tasks
    full = stored(full_sets(docs.select("doc_id", "text").join(members, "doc_id", "left_semi"), size), "full-sets")
    links = stored(similar(first, full, percent), "links")
    found = components(links).select(F.col("node").alias("a"), "component")

    rest = lists.join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
    # Only lists of several components matter now. Each has a main one, whose members aren't compared with each other.
    sizes = rest.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    mixed_lists = stored(sizes.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n"), "mixed-lists")
    rest = stored(rest.join(mixed_lists, "key"), "rest")
    # Two sets can share many keys; the pair is taken at the first of them only.
    once = F.array_intersect("x.prefix", "y.prefix")[0] == F.col("x.key")
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("x.a") < F.col("y.a")) | (F.col("y.component") == F.col("y.main")))
    second = rest.where("component <> main").alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & alike("x", "y") & once)
    second = second.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).join(first, ["a", "b"], "left_anti")
    # What the second round links are whole components, so only those are joined further.
    between = stored(similar(second, full, percent), "links")
    for side in ("a", "b"):
        own = found.select(F.col("a").alias(side), F.col("component").alias("_c"))
        between = between.join(own, side, "left").withColumn(side, F.coalesce("_c", side)).drop("_c")
    last = components(between).select(F.col("node").alias("component"), F.col("component").alias("_last"))
    whole = sets.select("a").join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
    whole = whole.join(last, "component", "left").select("a", F.coalesce("_last", "component").alias("component"))

    classes = sets.select("a", "set_id").join(whole, "a").select("set_id", "component")
    joined = signed.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """The rows of `docs`, all columns kept, that have the smallest doc_id of their group.

    Rows equal in doc_id and text are reduced to one. Rows without a doc_id belong to no group and are all kept.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), percent, size).where("doc_id = component_id")
    kept = stored(found.groupBy("doc_id").agg(F.count("*").alias("_rows")), "kept")
    kept = kept.hint("merge")  # it grows with the documents, so it isn't sent to all tasks
    once = docs.join(kept.where("_rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("_rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated).union(docs.where("doc_id IS NULL"))
