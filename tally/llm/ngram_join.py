"""Join of documents whose word shingles overlap, by parity sketches.

A document is the set of its distinct word shingles. Its sketch has more
sections than two linked documents of its size can differ in shingles.
Every shingle is XOR-ed, as a 64-bit hash, into the section that it falls into.
A shingle held by one document only can change one section only, so the number
of sections in which two sketches differ is at most the size of the symmetric
difference, and linked documents agree in at least one section (pigeonhole).
Documents that agree in a section are candidates; their sets are then compared.

No step lists the pairs of a group. Candidates form families through one member
per section. Large families are mostly documents that have a common line or
passage; they are split by their rarest shingles. A family is then compared in
blocks, where a document leaves the search as soon as it is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tally.llm.components import connect
from tally.llm.tables import words_of
from tally.session import materialize

#: Each size band ends at this many times the end of the one before.
BAND_GROWTH = 1.2
_CUTS = 4
_DOC, _DOC_ARROW = "struct<doc_id: long, n_shingles: long>", pa.struct([("doc_id", pa.int64()), ("n_shingles", pa.int64())])
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of shingle hashes, sorted. Hashes of words are kept for the words met most recently."""

    def __init__(self, words: int, cached: int = 400_000):
        self.words, self.cached, self.known = words, cached, {}
        self.factors = _mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > self.cached:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxh3_64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        if not words:
            return np.empty(0, np.uint64)
        hashes = self._hashes([word.translate(_LOWER) for word in words] if text != text.lower() else words)
        size = min(self.words, len(words))
        sums = np.zeros(len(words) - size + 1, np.uint64)
        for place in range(size):
            sums += _mix(hashes[place:len(hashes) - size + 1 + place]) * self.factors[place]
        return np.unique(_mix(sums + np.uint64(size)))


def most_apart(smaller: int, percent: int) -> int:
    """Largest symmetric difference of two linked sets of which the smaller has so many shingles."""
    return smaller * 100 // percent - smaller


def _bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(band, most shingles apart) for all bands in which the smaller set of a pair with this one can lie."""
    first, last = (math.ceil(math.log(n, BAND_GROWTH) - 1e-9) for n in (-(-size * percent // 100), size))
    for band in range(first, last + 1):
        yield band, most_apart(math.floor(BAND_GROWTH**band + 1e-6), percent)


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked documents share at least one: band, section and the section's parity.

    A section with fewer than two shingles says little: many documents agree in it through one common line. There are
    some more sections than needed, so such weak ones can be left out unless a document has too many. It then cuts its
    shingles anew, up to ``_CUTS`` times, and at last adds its first shingles in hash order. Two linked documents share
    a strong section of the first cut in which one of them has few enough weak ones, or one of those shingles."""
    keys = []
    # A section has about so many shingles; a Poisson law tells how many sections then have less than two. In the lower
    # half of a band there are up to five times as many.
    mean = percent / max(1, 100 - percent)
    weak = 5 * (1 + mean) * math.exp(-mean)
    for band, apart in _bands(len(shingles), percent) if len(shingles) else ():
        spare = 1 + int(apart * weak) if apart else 0
        count = apart + 1 + spare
        for cut in range(_CUTS):
            place = _mix(shingles + np.uint64(cut)) % np.uint64(count)
            order = np.argsort(place, kind="stable")
            filled, start, held = np.unique(place[order], return_index=True, return_counts=True)
            strong = held > min(1, apart)
            parity = np.bitwise_xor.reduceat(shingles[order], start)[strong]
            keys.append(_mix(parity + _mix(filled[strong] + np.uint64(band << 40 | cut << 36))))
            if count - np.count_nonzero(strong) <= spare:
                break
        else:
            first = len(shingles) - -(-len(shingles) * percent // 100) + 1
            keys.append(_mix(shingles[:first] ^ np.uint64(band << 40 | 1)))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def _combine(sets: list[int], keys: list[np.ndarray]) -> list[np.ndarray]:
    """Send each key once per batch: a set that repeats an earlier one's key shares a key of its own with it
    instead, so a group of near copies sends few rows however large it is."""
    sizes = np.array([len(k) for k in keys])
    flat, owner = np.concatenate(keys), np.repeat(np.arange(len(keys)), sizes)
    _, first, back = np.unique(flat, return_index=True, return_inverse=True)
    leader = owner[first][back]
    own = leader == owner
    pairs = np.unique(np.stack([owner[~own], leader[~own]]), axis=1)
    names = _mix(np.array(sets, np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    more: dict[int, set[int]] = {}
    for follower, head in pairs.T.tolist():
        more.setdefault(follower, set()).add(head)
        more.setdefault(head, set()).add(head)
    parts = np.split(flat[own], np.cumsum(np.bincount(owner[own], minlength=len(keys)))[:-1])
    return [np.concatenate([part, names[list(more[i])]]) if i in more else part for i, part in enumerate(parts)]


def set_id(shingles: np.ndarray) -> int | None:
    """Name of a set of shingles; none for an empty one."""
    return xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def sketch(docs: DataFrame, words: int, percent: int, remembered: int = 500_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the name of the set) and the sketch's ``keys`` for every row. A set that
    the task has met before, among the ``remembered`` latest at least, has no keys again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, met = Shingler(words), set()
        for batch in batches:
            if not batch.num_rows:
                continue
            if len(met) > remembered:
                met.clear()
            sizes, nodes, keys = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle(text.as_py())
                node = set_id(shingles) if doc_id is not None else None
                sizes.append(len(shingles))
                nodes.append(node)
                keys.append(sketch_keys(shingles if node not in met and node is not None else shingles[:0], percent))
                met.add(node)
            keys = _combine([node or 0 for node in nodes], keys)
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(keys).astype(np.uint64).view(np.int64))],
                names=["doc_id", "n_shingles", "node", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, keys array<long>")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the (key, node, doc) rows of a partition, sorted by key, each node with the first of all nodes it is joined to
    by shared keys: one row per node however many keys and partners it has. Only nodes that share a key are held. Rows
    with a ``doc`` pass through as they are, with the node as ``a``."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = root[up]
            node = up
        return node

    last_key = last_head = None
    for batch in batches:
        if batch.column(2).null_count < batch.num_rows:
            passing = batch.filter(batch.column(2).is_valid())
            yield pa.RecordBatch.from_arrays([passing.column(1), pa.nulls(passing.num_rows, pa.int64()), passing.column(2)], names=["a", "b", "doc"])
            batch = batch.filter(batch.column(2).is_null())
        if not batch.num_rows:
            continue
        keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        heads = nodes[start]
        if keys[0] == last_key:
            heads[0] = last_head
        last_key, last_head = keys[-1], heads[-1]
        head = np.repeat(heads, np.diff(np.append(start, len(keys))))
        for a, b in np.unique(np.stack([nodes, head])[:, nodes != head], axis=1).T.tolist():
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    pairs = [(node, find(node)) for node in root]
    a, b = zip(*(pair for pair in pairs if pair[0] != pair[1])) if pairs else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.nulls(len(a), _DOC_ARROW)], names=["a", "b", "doc"])


def _joined_by_keys(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all nodes with a common key, and the rows with a ``doc``; ``rows`` has key, node, doc."""
    return (rows.select("key", "node", "doc").repartition("key").sortWithinPartitions("key")
            .mapInArrow(_forest, f"a long, b long, doc {_DOC}"))


def _families(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` that have a partner in ``pairs``, with the ``family`` they are connected to."""
    candidates = connect(pairs)
    return (candidates.unionByName(candidates.select(F.col("root").alias("node"), "root")).distinct()
            .withColumnRenamed("root", "family").join(sets, "node"))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets among these. A set is compared with those not reached yet, of fitting size."""
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: len(sets[i]))
    if len(order) < 2:
        return []
    sizes = np.array([len(sets[i]) for i in order])
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held = np.zeros(flat.max() + 1, bool)
    open_, links, queue = np.ones(len(order), bool), [], []
    for seed in range(len(order)):
        if not open_[seed]:
            continue
        open_[seed], queue = False, [seed]
        while queue:
            at = queue.pop()
            low, high = np.searchsorted(sizes, [-(-sizes[at] * percent // 100), sizes[at] * 100 // percent + 1])
            fitting = low + np.flatnonzero(open_[low:high])
            if not len(fitting):
                continue
            own = flat[starts[at]:starts[at + 1]]
            held[own] = True
            if 2 * len(fitting) > high - low:
                common = np.add.reduceat(held[flat[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)[fitting - low]
            else:
                common = np.array([held[flat[starts[i]:starts[i + 1]]].sum() for i in fitting])
            held[own] = False
            linked = fitting[100 * common >= percent * (sizes[at] + sizes[fitting] - common)]
            open_[linked] = False
            queue += linked.tolist()
            links += [(order[at], order[i]) for i in linked]
    return links


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with a column ``marked``: true where the doc_id is in ``wanted``, and for a few others.

    The ids are marked in a bitmap of 2**18 words of 64 bits, so what is broadcast has that many rows at most. A bitmap
    that fills up marks more rows."""
    place = F.xxhash64("doc_id", F.lit(23))
    word, bit = F.shiftrightunsigned(place, 46), F.pmod(place, F.lit(64)).cast("int")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return (docs.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word", "left")
            .withColumn("marked", F.coalesce(F.getbit("bits", F.col("bit")) == 1, F.lit(False))).drop("word", "bit", "bits"))


def _among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``wanted``, and a few others: most texts needn't move to meet their ids."""
    return _marked(docs, wanted).where("marked").drop("marked")


def _compare(docs: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) found among the sets of each cell and family; ``cells`` has node, doc_id, cell, family."""
    def search(rows: pa.Table) -> pa.Table:
        shingle, found = Shingler(words), []
        family, ids, texts = rows["family"].to_numpy(), rows["node"].to_numpy(), rows["text"]
        order = np.argsort(family, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            sets = [shingle(texts[int(i)].as_py()) for i in own]
            # A repeated doc_id may bring other texts along.
            sets = [held if set_id(held) == node else held[:0] for held, node in zip(sets, ids[own].tolist())]
            found += [(ids[own[a]], ids[own[b]]) for a, b in spanning_links(sets, percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (_among(docs.select("doc_id", "text"), cells).join(cells, "doc_id").select("cell", "family", "node", "text")
            .groupBy("cell").applyInArrow(search, "a long, b long"))


def _shingles_of(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """One row (node, shingle) for each shingle of the ``sets`` (node, and doc_id of a text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = shingle(text.as_py())
                if set_id(held) == node:  # a repeated doc_id may bring other texts along
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), node)), pa.array(held.view(np.int64))], names=["node", "shingle"])

    texts = _among(docs.select("doc_id", "text"), sets).join(sets.select("doc_id", "node"), "doc_id")
    return texts.select("node", "text").mapInArrow(run, "node long, shingle long")


def split_families(docs: DataFrame, families: DataFrame, words: int, percent: int, cell_shingles: int) -> DataFrame:
    """``families`` with those of more than ``cell_shingles`` shingles split up; linked sets stay together.

    Put the shingles of all sets in one order, rarest first. The first shingle that two linked sets have in common then
    stands so early in both that the rest of each can still hold ``percent`` per cent of it. So only sets that share
    one of these early shingles stay in a family, and a line that many documents have comes too late to join them.
    The work grows with the number of shingles, not of pairs."""
    heavy = families.groupBy("family").agg(F.sum("n_shingles").alias("weight")).where(F.col("weight") > cell_shingles).select("family")
    large = materialize(families.join(heavy, "family"), "large-families")
    if large.isEmpty():
        return families
    held = materialize(_shingles_of(docs, large, words), "family-shingles")
    shared = materialize(held.groupBy("shingle").count().where("count > 1"), "shared-shingles")
    n = F.col("n_shingles")
    early = n - F.floor((n * percent + 99) / 100) + 1
    # Shingles of one set alone come first in the order; they take up places, but join nothing.
    places = F.greatest(early - (n - F.size("common")), F.lit(0)).cast("int")
    keys = (held.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("common"))
            .join(large, "node").select("node", "family", F.explode(F.slice("common", F.lit(1), places)).alias("early"))
            .select(F.xxhash64("family", "early.shingle").alias("key"), "node", F.lit(None).cast(_DOC).alias("doc")))
    parts = _families(_joined_by_keys(keys).select("a", "b"), large.drop("family"))
    return families.join(large.select("family").distinct(), "family", "left_anti").unionByName(parts)


def verified_links(docs: DataFrame, families: DataFrame, words: int, percent: int, cell_shingles: int, pivots: int = 8) -> DataFrame:
    """Links that connect all linked sets of each family (``node``, ``doc_id`` of a text, ``n_shingles``, ``family``).

    Small families share a cell. A large one is cut into blocks that all hold its first documents as well; through
    these nearly everything is connected in one pass over the blocks. Where that leaves more than one component,
    documents outside the largest are compared with the whole family, block by block. No cell holds much more than
    ``cell_shingles`` shingles, and no link is lost."""
    weight = families.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    total = weight.agg(F.sum("weight")).first()[0] or 0
    blocks = F.ceil(F.col("weight") / cell_shingles).cast("int")
    members = materialize(families.join(weight.withColumn("blocks", blocks), "family"), "family-members")
    small, large = members.where("blocks = 1"), members.where("blocks > 1")
    shared = F.pmod(F.xxhash64("family"), F.lit(2 * total // cell_shingles + 1))
    block = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks"))
    first = F.row_number().over(Window.partitionBy("family").orderBy("node"))
    everywhere = (large.withColumn("n", first).where(F.col("n") <= pivots)
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cell = F.xxhash64("family", "block")
    cells = small.select("node", "doc_id", "family", shared.alias("cell")).unionByName(
        large.withColumn("block", block(1).cast("int")).select("node", "doc_id", "family", "block")
        .unionByName(everywhere.select("node", "doc_id", "family", "block")).distinct().select("node", "doc_id", "family", cell.alias("cell")))
    links = materialize(_compare(docs, cells, words, percent), "links")
    if large.isEmpty():
        return links

    parts = materialize(large.join(connect(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "family-parts")
    main = (parts.groupBy("family", "root").count().groupBy("family")
            .agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("family", "main.root"))
    rest = parts.join(main.withColumnRenamed("root", "main"), "family").withColumn("outside", F.col("root") != F.col("main"))
    outside = rest.where("outside").groupBy("family").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("outside_blocks"))
    rest = rest.join(outside, "family").withColumn("row", block(2).cast("int"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = (rest.withColumn("column", each("outside_blocks")).select("node", "doc_id", "family", "row", "column")
             .unionByName(rest.where("outside").withColumn("column", F.pmod(F.xxhash64("node", F.lit(3)), F.col("outside_blocks")).cast("int"))
                          .withColumn("row", each("blocks")).select("node", "doc_id", "family", "row", "column")).distinct()
             .select("node", "doc_id", "family", F.xxhash64("family", "row", "column").alias("cell")))
    return links.unionByName(materialize(_compare(docs, pairs, words, percent), "more-links"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, cell_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Letters A to Z count as lower case; words are cut at ASCII white space. A text with fewer than ``words`` words is
    one shingle. Two documents are linked if their sets share at least ``percent`` per cent of their union, and a
    component is named by its smallest doc_id. All links are found; shingles, and sets of them, are told apart by 64-bit hashes.

    Equal sets are compared once. NULL texts and texts without words have no shingles and no links. Rows with the same doc_id count as one document
    that is linked wherever one of its texts is; rows without doc_id get no component. Other columns are ignored.
    """
    # The keys, many times the size of all else here, are moved once and never written to a table; what is known of a
    # document travels in a row of its own among them.
    rows = sketch(docs, words, percent).withColumn("key", F.explode(F.array_append("keys", F.lit(None).cast("long"))))
    joined = materialize(_joined_by_keys(rows.select(
        F.coalesce("key", F.xxhash64("doc_id", "node")).alias("key"), "node",
        F.when(F.col("key").isNull(), F.struct("doc_id", "n_shingles")).alias("doc"))), "sketches")
    sketches = joined.where("doc IS NOT NULL").select("doc.doc_id", "doc.n_shingles", F.col("a").alias("node"))
    # Documents with the same shingles are one node from here on; one of them lends its text.
    sets = materialize(sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "shingle-sets")
    families = _families(joined.where("doc IS NULL").select("a", "b"), sets)
    families = split_families(docs, materialize(families, "families"), words, percent, cell_shingles)
    links = verified_links(docs, families, words, percent, cell_shingles)
    # The texts of a repeated doc_id belong together.
    texts = sketches.where("node IS NOT NULL").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    repeated = sketches.join(texts, "doc_id").select("a", F.col("node").alias("b"))
    found = sets.join(connect(links.unionByName(repeated)), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "node").join(found.select("node", "root").join(named, "root"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component, the one that names it; all columns stay. Rows that repeat its doc_id go
    with it, and rows without doc_id stay."""
    dropped = materialize(similar_documents(docs, words, percent).where(F.col("component_id") != F.col("doc_id"))
                          .select("doc_id").distinct(), "dropped")
    rows = _marked(docs.select("doc_id", F.struct("*").alias("row")), dropped)
    # Only marked rows have to meet the dropped ids; the others stay where they are.
    return rows.where("NOT marked").select("row.*").unionByName(
        rows.where("marked").select("row.*").join(dropped, "doc_id", "left_anti"))
