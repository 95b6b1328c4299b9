"""Token files, conversation repair and vector clusters, against plain versions over small made-up rows."""

import os
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmerge.llm import centroids, queries, token_files, turn_repair
from snapmerge.llm.tokens import TextTokenizer

ODD_TEXTS = [None, "", " ", "It's  <|endoftext|> OK\tnow", "½ ²x _a_ 😀 É é ́x", "ΟΔΟΣ Σ İ ﬁ", "a\xa0b\x1cc　d", "Straße, l'été! ÀÇÿ×÷ they'll've 'SO' x2y3 ...don't", "word " * 700, "x" * 900]


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_the_library(word_bpe):
    own = TextTokenizer(word_bpe)
    assert own.spaceless
    for text in ODD_TEXTS[1:]:
        assert own.ids(text).tolist() == library_ids(word_bpe, text) and own.count(text) == len(own.ids(text))


def test_token_files_are_a_round_trip(spark, tmp_dir, word_bpe, monkeypatch):
    rows = [(None, "no id", 1), (7, "same", 1), (7, "same", 1), *((100 - i, t, 1) for i, t in enumerate(ODD_TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    token_files.write_token_files(docs, f"{tmp_dir}/ids", word_bpe, end_id=2, length=16)
    found = token_files.read_token_files(spark, f"{tmp_dir}/ids").orderBy("start").collect()
    texts = {100 - i: t for i, t in enumerate(ODD_TEXTS)} | {None: "no id", 7: "same"}
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        expected = [*library_ids(word_bpe, texts[r["doc_id"]]), 2]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)
    token_files.write_token_files(docs.limit(0), f"{tmp_dir}/none", word_bpe, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_sequences_are_views_of_a_file(tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 24)  # three sequences a batch
    sizes = [5, 1, 40, 24, 2, 1, 30]
    ids = np.arange(sum(sizes), dtype=np.uint32)
    writer = token_files._SequenceWriter(f"{tmp_dir}/a.arrow", 8, token_files.pa.int64(), token_files.pa.uint16())
    ends = np.cumsum(sizes)
    for k, (size, end) in enumerate(zip(sizes, ends)):
        writer.add(k, ids[end - size : end])
    writer.close()
    with token_files.SequenceFile(f"{tmp_dir}/a.arrow") as file:
        assert list(file.documents()) == [(k, e - s, s) for k, (s, e) in enumerate(zip(sizes, ends))]
        for k in range(-(-len(ids) // 8)):
            kept = np.array(file.mask(k).to_pylist())
            assert file.ids(k)[kept].tolist() == ids[8 * k : 8 * k + 8].tolist() and not file.ids(k)[~kept].any()
        assert not file.ids(0).flags.owndata and not file.ids(0).flags.writeable
        for s, e in zip(sizes, ends):
            assert file.tokens(e - s, s).tolist() == ids[e - s : e].tolist()
        file.batch = None


def plain_repair(codes):
    """Cheapest (cost, edits) by a search over all states, forwards, keeping whole edit strings."""
    best = {"": (0, "")}  # state: initials so far, shortened to what decides the next role

    def short(roles):
        return roles if len(roles) < 2 else roles[-1]

    def allowed(state, role):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[state].find(role) >= 0

    def insert(states):
        for _ in range(3):
            for state, (cost, edits) in list(states.items()):
                for role in "ua":
                    if allowed(state, role):
                        states[role] = min(states.get(role, (10**9, "")), (cost + 5, edits + "I"))
        return states

    for code in codes:
        role, fault = ("sua?"[code // 3], code % 3)
        after = {}
        for state, (cost, edits) in insert(best).items():
            moves = [(state, 2, "D")]
            if fault != 1:
                extra = 5 if fault == 2 else 0
                moves += [(role, extra, "K")] if role != "?" and allowed(state, role) else []
                moves += [(r, 1 + extra, "R") for r in "ua" if allowed(state, r)]
            for to, more, edit in moves:
                after[short(to)] = min(after.get(short(to), (10**9, "")), (cost + more, edits + edit))
        best = after
    return min(v for k, v in insert(best).items() if k in ("", "a"))


def test_repairs_are_the_cheapest_and_least():
    rng = np.random.default_rng(5)
    cases = [bytes(c) for n in range(4) for c in product(range(12), repeat=n)] + [bytes(rng.integers(0, 12, n).tolist()) for n in rng.integers(4, 40, 300)]
    for codes in cases:
        plan = turn_repair.RepairPlan(codes)
        assert (plan.cost, "".join(e for _, e, _ in plan.edits())) == plain_repair(codes)


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because."), (2, 4, "user", " \n"),
        (3, None, None, None), (None, 1, "user", "Who?"), (4, 1, "assistant", "So it is"), (4, 2, "tool", "Fine."), (4, 3, "assistant", "Good. "),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("fault", F.lit("x"))
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_conversations(turns).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 0, 1, 4, "KDKD", digest("user:Why?", "assistant:Because.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 1, 2, 3, "DRK", digest("user:Fine.", "assistant:Good. ")),
    }
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted((sha256(f"3:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]
    centres = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), k in zip(kept, of) if k == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    return [(i, k, d, sum(x[2] for x in placed if x[1] == k), sum(x[2] for x in placed), centres[k]) for i, k, d in placed]


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=5) + 2 * (i % 3)).tolist()) for i in range(200)]
    rows += [(3, rows[3][1]), (3, rows[4][1]), (None, rows[5][1]), (300, None), (301, [1.0]), (302, [1.0, None, 1.0, 1.0, 1.0]), (303, [float("nan")] * 5), (304, [float("-inf")] * 5), (305, [900.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("cells", F.lit(1))
    for clusters in (4, 1):
        found = centroids.cluster_vectors(vectors, clusters, 4, dimensions=5).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_clusters(rows, clusters, 4)))
    same = vectors.where("vec_id = 7").unionAll(vectors.where("vec_id = 7"))
    assert [r["cluster"] for r in centroids.cluster_vectors(same, 4, 2, dimensions=5).collect()] == [0, 0]
    assert centroids.cluster_vectors(vectors.where("vec_id > 299 and vec_id < 305"), dimensions=5).count() == 0


def test_cells_enclose_distances():
    rng = np.random.default_rng(3)
    x = rng.integers(-500, 500, (300, 7))
    bounds = np.column_stack([x.min(0), *(np.quantile(x, k / 16, 0).astype(int) for k in range(1, 16)), x.max(0)])
    tables = centroids.DistanceTables(x[:5], bounds)
    cells = centroids.cells_of(x, bounds)
    least, most = tables.intervals(cells)
    exact = ((x[:, None] - x[None, :5]) ** 2).sum(2)
    assert (least <= exact).all() and (exact <= most).all()
    assert (tables.nearest(cells, x)[0] == exact.argmin(1)).all()


def test_queries_over_whole_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.documents_in_token_files(spark, sf001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in docs.select("doc_id").orderBy("doc_id").collect()]
    assert [r["start"] for r in rows[1:]] == np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()
    clusters = queries.vector_clusters(spark, sf001)
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    sums = clusters.groupBy("cluster", "cluster_inertia", "inertia", "centroid_sha256").agg(F.sum("distance").alias("d")).collect()
    assert len(sums) == len({r["cluster"] for r in sums}) and all(r["d"] == r["cluster_inertia"] for r in sums)
    assert {r["inertia"] for r in sums} == {sum(r["d"] for r in sums)}
