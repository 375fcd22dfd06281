"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import jaccard
from ledgerflow.llm.jaccard import similar_groups
from ledgerflow.llm.languages import learn_languages, predict_language
from ledgerflow.llm.packing import pack, packing_patterns, token_pieces
from ledgerflow.llm.pieces import decode_pieces, default_model, encode_pieces
from ledgerflow.llm.quality import learn_voters, score_quality
from ledgerflow.llm.repeats import remove_repeats

ODD = [None, "", "   ", "a", "one two three", "x" * 50_000, "Déjà vu – 日本 😀\n\n  end ", "<s> </s> <0x41>", "end.<|endoftext|>Next"]


def corpus():
    """Near copies, exact copies, a shared passage and odd texts, by id."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(2, 5)))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            near = list(base)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
        texts.append(" ".join([*base[:10], *passage, *[word() for _ in range(5)]]))
    return [(i, t) for i, t in enumerate(texts + ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    # The last three columns have names that the operators use themselves.
    rows = [(i, t, i, "x", 0.5) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long, component_id string, score double")


def test_repeats_match_brute_force(docs):
    words = {i: (t or "").encode().split() for i, t in corpus()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r["doc_id"]: (r["n_words"], r["text"]) for r in remove_repeats(docs, 35).collect()}
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        assert got[i] == (len(w), b" ".join(x for x, k in zip(w, keep) if k).decode())


def test_windows_alike_in_half_their_hash_stay(spark):
    # The hashes of these two passages agree in their upper 32 bits.
    texts = [" ".join([*(f"w{i}" for i in range(34)), last]) for last in ("58030", "62076")]
    got = remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string"), 35).collect()
    assert sorted(r["text"] for r in got) == texts


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(docs, length, percent):
    sets = {}
    for i, t in corpus():
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(len(w) - length + 1)} if len(w) >= length else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, length, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [2, 5, 6, 7, 12, 20, 40, 147, 1000] * 5:
        one = rng.integers(0, 1 << 63, size).astype(np.uint64)
        gone = rng.integers(0, size * (100 - percent) // 100 + 1)
        more = rng.integers(0, (100 * (size - gone) - percent * size) // percent + 1)
        other = np.concatenate([one[gone:], rng.integers(0, 1 << 63, more).astype(np.uint64)])
        keys, owner = jaccard._keys([np.sort(one), np.sort(other)], percent)
        assert gone == more == 0 or set(keys[owner == 0]) & set(keys[owner == 1])


def test_a_shared_passage_makes_few_pairs():
    """Texts that only quote the same 30 words are not compared one by one."""
    rng = np.random.default_rng(1)
    quoted = rng.integers(0, 1 << 63, 27).astype(np.uint64)
    sets = [np.sort(np.concatenate([quoted, rng.integers(0, 1 << 63, 120).astype(np.uint64)])) for _ in range(300)]
    counts = Counter(jaccard._keys(sets, 85)[0].tolist())
    every_pair = 300 * 299 // 2
    assert sum(n * (n - 1) // 2 for n in counts.values()) < every_pair / 50


def test_groups_larger_than_a_piece(spark, monkeypatch):
    """Copies of one text with up to five words changed: some are linked, some only through others, some not at all."""
    monkeypatch.setattr(jaccard, "SHINGLES_IN_PIECE", 6000)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(80):
        near = list(base)
        for _ in range(rng.randint(0, 5)):
            near[rng.randrange(30)] = f"x{rng.randrange(3)}"
        texts.append(" ".join(near))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(97)} for t in texts]
    links = [(a, b) for a in range(80) for b in range(80) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = list(range(len(sets)))
    for _ in range(10):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(root)) > 1 and {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_pieces_match_the_library_and_decode(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in decode_pieces(encode_pieces(docs)).collect():
        assert r["ids"] == model.encode(r["text"] or "")
        assert r["decoded"] == model.decode(r["ids"])


def test_packing_holds_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(token_pieces(docs, 64, with_ids=True), 64).orderBy("doc_id", "start").collect()
    ids, places = {}, {}
    for r in rows:
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + r["ids"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in corpus():
        assert np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_patterns_keep_the_histogram():
    histogram = {n: n % 7 + 1 for n in range(1, 101)}
    found = Counter()
    for lengths, count in packing_patterns(histogram, 100):
        assert sum(lengths) <= 100
        for n in lengths:
            found[n] += count
    assert found == histogram


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("held", F.pmod("doc_id", F.lit(4)) == 0)
    learned = learn_languages(docs.where("not held"))
    right = predict_language(docs.where("held"), learned).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 - 3",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in predict_language(odd, learned).collect()} == {("und", 0.0)}


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = [(f"the house number {i} stands here", "en") for i in range(400)] + [("the same old house", "en")] * 400
    rows += [("zwölf Boxkämpfer jagen Viktor", "de"), ("quer über den Deich", "de")]
    learned = learn_languages(spark.createDataFrame(rows, "text string, lang string"), 20)
    told = predict_language(spark.createDataFrame([("Boxkämpfer über den Deich",), ("the house stands",)], "text string"), learned)
    assert [r["lang_pred"] for r in told.collect()] == ["de", "en"]
    assert all((learned.chances[:, k] > learned.chances[:, k].min() * 1.01).any() for k in range(2))


def test_quality_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    docs = docs.select("text", F.col("quality").alias("label"), (F.pmod("doc_id", F.lit(4)) == 0).alias("held"))
    voters = learn_voters(docs.where("not held"))
    right = score_quality(docs.where("held"), voters).agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, voters).collect())


def test_copies_are_one_voter(spark):
    rows = [(f"text number {i}", i % 2) for i in range(20)]
    table = spark.createDataFrame([r for i, r in enumerate(rows) for _ in range(1 + 50 * (i % 4 == 0))], "text string, label int")
    voters = learn_voters(table, 20)
    assert len(voters.labels) == 20 and voters.labels.sum() == 10
    assert len(learn_voters(table, 8).labels) == 8


def test_empty_tables(docs):
    none = docs.where("false")
    for made in (remove_repeats(none), similar_groups(none), encode_pieces(none), pack(token_pieces(none))):
        assert made.count() == 0


def test_nothing_to_learn_from(docs):
    none = docs.where("false").select("text", F.lit(1).alias("label"), F.lit("en").alias("lang"))
    assert {r["score"] for r in score_quality(docs, learn_voters(none), ["doc_id"]).collect()} == {0.5}
    assert {(r["lang_pred"], r["score"]) for r in predict_language(docs, learn_languages(none), ["doc_id"]).collect()} == {("und", 0.0)}
