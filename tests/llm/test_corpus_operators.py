"""Operators over whole tables, against brute-force versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import mixing, ngram_join, sharding, vector_tree

DOCS = "doc_id long, text string, source string, component_id int"


def brute_components(texts, words, percent):
    sets = []
    for text in texts:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("cell_shingles", [1_000_000, 300])
@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent, cell_shingles):
    rng = random.Random(words)
    texts = [None, "", " ", "a", "A", "a b"]
    line = [f"common{i}" for i in range(12)]
    for length in (3, 7, 12, 30, 90):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy if rng.random() < 0.7 else line + copy))
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, words, percent, cell_shingles).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts, words, percent)


def test_a_common_line_does_not_multiply_the_texts(spark, monkeypatch):
    rng = random.Random(3)
    line = " ".join(f"common{i}" for i in range(12))
    texts = [f"{line} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(18)) for _ in range(600)]
    texts += [text + " end" for text in texts[:20]]
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], DOCS).repartition(3)
    compared, compare = [], ngram_join._compare

    def counted(docs, cells, *rest):
        compared.append(cells.count())
        return compare(docs, cells, *rest)

    monkeypatch.setattr(ngram_join, "_compare", counted)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, cell_shingles=1000).collect()}
    assert got == {i: i if i < 600 else i - 600 for i in range(620)}
    assert sum(compared) < 2 * len(texts)


def test_repeated_ids_and_copies_in_components(spark):
    line = " ".join(f"w{i}" for i in range(40))
    rows = [(5, line), (9, line), (9, "quite another text of six words"), (7, "Quite another text of six words"), (3, line + " end"),
            (2, "alone"), (None, line), (8, None), (8, None), (6, ""), (4, line)]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in rows], DOCS).repartition(4)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()), key=str)
    assert got == sorted([(5, 36, 3), (9, 36, 3), (9, 2, 3), (7, 2, 3), (3, 37, 3), (2, 1, 2), (None, 36, None), (8, 0, 8), (8, 0, 8),
                          (6, 0, 6), (4, 36, 3)], key=str)
    kept = sorted(str(r.doc_id) for r in ngram_join.one_of_each(docs).collect())
    assert kept == ["2", "3", "6", "8", "8", "None"]


def test_bitmap_keeps_all_wanted_rows(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = docs.where("doc_id % 1000 < 2")
    kept = ngram_join._among(docs, wanted)
    assert kept.columns == docs.columns and wanted.join(kept, "doc_id", "left_anti").isEmpty() and kept.count() < 500


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 60)) if i % 50 else None, rng.choice(["a", "b", "c", "d", None]), 0) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    assert len(got) == 900 and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    open_ = {s: targets[s] / w for s, w in zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]) if targets[s] < 2 * sizes[s] - 1e-6}
    assert len(open_) and max(open_.values()) == pytest.approx(min(open_.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)
    assert sorted((r.doc_id, r.taken) for r in mixing.mix(docs.repartition(7)).collect()) == sorted((r.doc_id, r.taken) for r in got)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_of_empty_documents_and_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "" if i < 5 else "a b c", "s" if i % 2 else "t", 0) for i in range(40)], DOCS)
    clashing = docs.withColumns({"_copies": F.lit(7), "_ID": F.lit(8), "_copy": F.lit(9)})
    got = mixing.mixed_documents(clashing)
    assert got.columns == clashing.columns and {(r._copies, r._ID, r._copy) for r in got.collect()} == {(7, 8, 9)}
    assert max(r["count"] for r in got.groupBy("doc_id").count().collect()) <= 2


@pytest.mark.parametrize("groups,size,shards", [(40, 90, 40), (2000, 2, 40)])
def test_groups_that_fit_stay_whole(spark, groups, size, shards):
    # The first case leaves room for ten single rows in each shard.
    docs = spark.range(groups * size + (400 if size > 2 else 0)).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < groups * size, F.col("id") % groups).alias("same"), F.lit("old").alias("Shard"))
    got = sharding.shard(docs, F.array("same"), shards)
    assert got.columns == ["doc_id", "same", "shard", "slot"]
    split = got.where("same IS NOT NULL").groupBy("same").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert split == 0


def test_vectors_of_different_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="equal lengths"):
        vector_tree.nearest(table, table)


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}", "s", 0) for i in range(700)] + [(i, f"copy {i % 60}", None, 0) for i in range(700, 880)] \
        + [(i, "large group", None, 0) for i in range(880, 1000)] + [(None, None, None, 0)] * 3
    docs = spark.createDataFrame(rows, DOCS)
    key = F.array(F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    got = sharding.shard(docs, key, shards=20).collect()
    by_shard, by_text = {}, {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault(r.text, set()).add(r.shard)
    assert len(got) == 1003 and {len(s) for s in by_shard.values()} == {50, 51} and len(by_shard) == 20
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sum(len(s) > 1 for t, s in by_text.items() if t and t.startswith("copy")) <= 2
    assert len(by_text["large group"]) <= 6
    assert sharding.shard(docs.limit(0), key).count() == 0


@pytest.mark.parametrize("block_rows", [120, 5000])
def test_nearest_vectors_against_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = (centres[rng.integers(0, 8, 1500)] + 0.3 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [None] * 16, 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = {}
    for r in vector_tree.nearest(table, table.where("vec_id % 20 = 0"), k=10, leaf_rows=50, block_rows=block_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    for q in range(0, 1500, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10]
        assert len(got[q]) == 10 and np.allclose([s for _, s in got[q]], [scores[v] for v, _ in got[q]])
        hits += len(set(best) & {v for v, _ in got[q]})
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.93 * 750
    assert vector_tree.nearest(table.limit(0), table).count() == 0


def test_leaves_share_blocks():
    assert vector_tree.pack_leaves({0: 4, 1: 5, 2: 3, 5: 25, 7: 1}, 10) == {0: (0, 1), 1: (0, 1), 2: (1, 2), 5: (2, 5), 7: (5, 6)}
    assert vector_tree.pack_leaves({}, 10) == {}


def test_repeated_rows_take_no_places_among_the_ids_of_a_vector(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(40)] * 2, "vec_id long, embedding array<float>")
    (row,) = vector_tree.distinct_vectors(vector_tree.proper_vectors(table, "vec_id", "embedding"), 21).collect()
    assert row.ids == list(range(21))
