"""Top-k retrieval against a brute-force NumPy search on built vectors."""

import numpy as np

from altcredit.operators import retrieval


def _brute(q, c, ids, k):
    qn = q / np.linalg.norm(q, axis=1, keepdims=True)
    cn = c / np.linalg.norm(c, axis=1, keepdims=True)
    sims = qn @ cn.T
    out = {}
    for i, row in enumerate(sims):
        order = sorted(range(len(ids)), key=lambda j: (-row[j], ids[j]))[:k]
        out[f"q{i}"] = [(ids[j], row[j]) for j in order]
    return out


def _frames(spark, q, c, ids):
    queries = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(q)], "query_id string, embedding array<double>")
    corpus = spark.createDataFrame(list(zip(ids, [v.tolist() for v in c])), "chunk_id string, embedding array<double>")
    return queries, corpus


def _as_dict(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.chunk_id, r.similarity))
    return out


def test_exact_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    c = rng.normal(size=(30, 8))
    c[5] = c[4]  # two passages share a vector, so ties occur
    ids = [f"c{i:02d}" for i in range(30)]
    q = rng.normal(size=(12, 8))
    q[0] = c[4]
    queries, corpus = _frames(spark, q, c, ids)
    got = _as_dict(retrieval.retrieve(queries, corpus, 3))
    want = _brute(q, c, ids, 3)
    assert got.keys() == want.keys()
    for key in want:
        assert [g[0] for g in got[key]] == [w[0] for w in want[key]]
        assert np.allclose([g[1] for g in got[key]], [w[1] for w in want[key]])


def test_many_tiles_equal_one(spark):
    rng = np.random.default_rng(3)
    c = rng.normal(size=(40, 6))
    ids = [f"c{i:02d}" for i in range(40)]
    q = rng.normal(size=(9, 6))
    queries, corpus = _frames(spark, q, c, ids)
    small = _as_dict(retrieval.retrieve(queries, corpus, 3))
    split = _as_dict(retrieval.retrieve(queries, corpus, 3, tile=7, queries_at_once=2))
    assert [[x[0] for x in small[k]] for k in sorted(small)] == [[x[0] for x in split[k]] for k in sorted(split)]


def test_probing_all_cells_is_exact(spark):
    rng = np.random.default_rng(11)
    c = rng.normal(size=(24, 5))
    ids = [f"c{i:02d}" for i in range(24)]
    q = rng.normal(size=(10, 5))
    queries, corpus = _frames(spark, q, c, ids)
    cells, cents = retrieval.build_index(corpus, nlist=4)
    assert {r.cell for r in cells.collect()} <= {0, 1, 2, 3}
    exact = _as_dict(retrieval.retrieve(queries, corpus, 3))
    probed_all = _as_dict(retrieval.retrieve(queries, corpus, 3, cells=cells, centroids=cents, nprobe=4))
    assert [[x[0] for x in exact[k]] for k in sorted(exact)] == [[x[0] for x in probed_all[k]] for k in sorted(probed_all)]
    probed = retrieval.retrieve(queries, corpus, 3, cells=cells, centroids=cents, nprobe=2)
    cell_of = {r.chunk_id: r.cell for r in cells.collect()}
    d = ((q[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    for r in probed.collect():
        i = int(r.query_id[1:])
        nearest = sorted(range(4), key=lambda j: (d[i, j], j))[:2]
        assert cell_of[r.chunk_id] in nearest


def test_copies_of_one_vector_are_ranked_by_id_across_tiles(spark):
    ids = [f"c{i:03d}" for i in range(60)]
    queries, corpus = _frames(spark, np.ones((1, 4)), np.ones((60, 4)), ids)
    assert [c for c, _ in _as_dict(retrieval.retrieve(queries, corpus, 5, tile=10))["q0"]] == ids[:5]
    assert retrieval.retrieve(queries.limit(0), corpus).count() == 0
    assert retrieval.retrieve(queries, corpus.limit(0)).count() == 0
