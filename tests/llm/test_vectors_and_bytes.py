"""Whitening, hard negatives and byte-level ids against plain computations on small rows."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import jobs
from ledgerflow.llm.byte_pairs import PATTERN, ROW_BYTES, decode_bytes, default_ranks, encode_bytes, split_words, vocabulary
from ledgerflow.llm.negatives import MultiIndex, hard_negatives
from ledgerflow.llm.whitening import leading_components, whiten

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """A folder with embeddings: close groups, copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(12, 16))[rng.integers(0, 12, 420)] + rng.normal(size=(420, 16)) * 0.7
    rows[100:130] = rows[100]
    data = [(i, v.tolist(), int(i % 3)) for i, v in enumerate((rows / 8).astype(np.float32))]
    data += [(500, None, 1), (600, [NAN] * 16, 1), (700, [None] * 16, 1), (800, data[0][1], None)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").write.parquet(folder + "/embeddings.parquet")
    return folder, data


def test_whitening_matches_a_full_decomposition(spark, vectors):
    folder, data = vectors
    rows = {i: np.floor(np.array(v) * 1024).astype(np.int64) + 100_000 for i, v, _ in data if v and i not in (600, 700)}
    whole = np.array(list(rows.values()))
    n, sums = len(whole), whole.sum(0)
    away = whole - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = away @ axes / np.sqrt(values)
    got = jobs.whitened_embeddings(spark, folder).toPandas()
    assert sorted(got["vec_id"].unique()) == sorted(rows) and len(got) == 8 * n
    found = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(away.T @ away / n))
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviation = {i: sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for i, row in rows.items()}
    assert dict(zip(got["vec_id"], got["deviation"])) == deviation


def test_whitening_of_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    assert whiten(table([])).count() == 0
    assert whiten(table([(1, [1.0, 2.0], "x")] * 3)).count() == 0
    flat = whiten(table([(1, [0.5, 2.0], "x"), (2, [1.5, 2.0], "x"), (3, [], "x"), (4, [1.0], "x")]), keep=("vec_id", "n")).collect()
    assert [(r["vec_id"], r["component"], r["n"], abs(round(r["whitened"], 9))) for r in sorted(flat)] == [(1, 1, 2, 1.0), (2, 1, 2, 1.0)]


def test_components_with_equal_and_close_values():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(120, 120)))[0]
    values = np.concatenate([[9, 9, 9, 8.999, 5, 4, 3, 2.5], np.linspace(2.4, 0, 112)])
    matrix = basis * values @ basis.T
    found, axes = leading_components(lambda block: matrix @ block, 120, 8)
    assert np.allclose(found, values[:8], rtol=1e-12) and np.allclose(axes.T @ axes, np.eye(8), atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12


def negatives_by_sorting(data):
    rows = {i: (np.floor(np.array(v) * 256).astype(int), (c + (i % 7 == 0)) % 10) for i, v, c in data if v and c is not None and i not in (600, 700)}
    found = set()
    for a, (query, label) in rows.items():
        if a % 100 == 0:
            order = sorted((-int(query @ v), i) for i, (v, _) in rows.items() if i != a)
            for s, p in [(s, i) for s, i in order if rows[i][1] == label][:5]:
                inside = [(t, i) for t, i in order if rows[i][1] != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
                found |= {(a, p, k, i, -s, -t) for k, (t, i) in enumerate(inside, 1)}
    return found


def test_hard_negatives_match_sorting(spark, vectors):
    folder, data = vectors
    got = jobs.embedding_negatives(spark, folder).collect()
    want = negatives_by_sorting(data)
    assert len(want) > 50 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_an_empty_table_has_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives(none, none).count() == 0


def test_cells_come_by_falling_bound_and_hold_every_row():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.normal(size=(3000, 10)) * 50)
    index = MultiIndex.build(np.arange(3000), np.zeros(3000, int), rows)
    query = np.floor(rng.normal(size=10) * 50)
    seen = list(index.visit(query))
    assert sorted(np.concatenate([r for _, r in seen]).tolist()) == list(range(3000))
    left = np.array([max(index.scores(query, r).max() for _, r in seen[k:]) for k in range(len(seen))])
    assert (np.array([b for b, _ in seen]) >= left).all()


def test_byte_ids_match_the_library(spark, workdir):
    texts = [None, "", "   ", "a  b \n\n c", "x" * 3000, "Déjà vu – 日本 😀\n\n  end ", "<|endoftext|> don't", "՘Ᲊ new letters", "qzxj" * 40]
    texts += [r["text"] for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).orderBy("doc_id").limit(60).collect()]
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    # The last two columns have names that the operators use themselves.
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    for r in decode_bytes(encode_bytes(docs)).collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    assert encode_bytes(docs.where("false")).count() == 0


def test_words_of_any_length_have_the_ids_of_the_library():
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Lengths on both sides of the longest word that is kept in one row.
    texts = [(part * ROW_BYTES)[:n] for part in ("a", "ab", "eé", "the", "=-") for n in (2, ROW_BYTES - 1, ROW_BYTES, ROW_BYTES + 1, 2 * ROW_BYTES)]
    for text, ids in zip(texts, vocabulary(default_ranks()).encode(pa.array(texts))):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_words_are_the_whole_text():
    text = "".join(chr(c) + " "[: c % 3 == 0] for c in range(32, 0x3000))
    assert "".join(split_words(text)) == text
