"""Whitening, collocations and toxicity against brute force on small tables. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from booktrail.llm import phrases, toxicity, whitening


# ---- whitening ---------------------------------------------------------------

def test_close_and_equal_eigenvalues_are_refined():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    values = np.concatenate([[1, 1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.5 + 1e-6], rng.random(34) * 0.3])
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, axes = whitening.refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(got - np.sort(values)[::-1]).max() < 1e-15
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * got).max() < 1e-15


def test_whitened_values_match_numpy(spark):
    rng = np.random.default_rng(1)
    usable = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 100).round(3)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(usable)] + [(0, usable[0].tolist(), "x")]
    bad = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [float("nan")] * 6, "x"),
           (904, [float("inf")] * 6, "x"), (905, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + bad, "id long, v array<double>, component string").repartition(3)
    model = whitening.fit_whitening(table, "v", 4)
    got = whitening.whiten(table, "v", model).collect()
    fitted = np.vstack([usable, usable[:1]])
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = np.abs((fitted - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 301 * 4 and {r.component for r in got} == {1, 2, 3, 4}
    assert all(abs(abs(r.whitened) - want[r.id, r.component - 1]) < 1e-10 for r in got)
    assert all(r.identity_error < 1e-12 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12 for r in got)


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [(1, [2.0, 3.0])] * 3):
        table = spark.createDataFrame(rows, "id long, v array<double>")
        model = whitening.fit_whitening(table, "v")
        assert model.n == len(rows)
        assert whitening.whiten(table, "v", model).collect() == []


# ---- collocations ---------------------------------------------------------------

def brute_collocations(rows, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top])}
    return out


@pytest.fixture(scope="module")
def chatter():
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "of", "é", "Żuk", "a-b", "x" * 40]
    rows = [(rng.choice(["en", "EN", "pl", None]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ". ", "\n", ", ", " ", " "]) for _ in range(60)))
            for _ in range(80)]
    rows += [("en", "new york city hall")] * 30 + [("en", None), ("en", ""), (None, " \n "), ("zz", "?"), ("en", "word " * 20_000)]
    return rows


def test_collocations_match_brute_force(spark, chatter):
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in chatter], "lang string, text string, phrase string").repartition(5)
    assert {tuple(r) for r in phrases.find_collocations(docs, 25).collect()} == brute_collocations(chatter, 25)
    assert phrases.find_collocations(docs.limit(0)).collect() == []


def test_trie_counts_whatever_bursts_and_spills():
    rng = np.random.default_rng(2)
    keys = (rng.zipf(1.3, 60_000) % 50 << 42) + (rng.integers(0, 60, 60_000) << 21) + rng.integers(0, 90, 60_000)
    trie = phrases.PhraseTrie()
    for part in np.array_split(keys, 9):
        trie.add(part)
    runs = list(trie.runs())
    assert len(runs) > 1 and max(len(k) for k, _ in runs) <= phrases.CONTAINER
    got = np.concatenate([k for k, _ in runs])
    assert (np.diff(got) > 0).all() and trie.size == len(got)
    assert dict(zip(got.tolist(), np.concatenate([n for _, n in runs]).tolist(), strict=True)) == Counter(keys.tolist())


# ---- toxicity -----------------------------------------------------------------------

def remarks(n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for k in range(n):
        words = rng.choices(plain, k=rng.randint(20, 200))
        toxic = int(k % 4 == 0)
        for _ in range(rng.randint(3, 8) if toxic else rng.random() < 0.1):
            words.insert(rng.randrange(len(words)), rng.choice(["zounds", "zoundsly", "knave", "varlets"]))
        rows.append((k, " ".join(words), toxic))
    return rows


def test_toxic_texts_are_told_apart(spark):
    rows = remarks(1200, 1)
    odd = [(5000, None, 0), (None, "plain", 1), (5001, "", None), (0, rows[0][1], 1)]
    labelled = spark.createDataFrame(rows[:800] + odd, "doc_id long, text string, toxic int")
    index = toxicity.learn_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    docs = spark.createDataFrame([(*r, "x") for r in rows[800:]] + [(6000, None, 0, "x"), (6001, "word " * 50_000, 0, "x"), (6002, "", 0, None)],
                                 "doc_id long, text string, toxic int, score string")
    got = toxicity.score_toxicity(docs, index).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert sum(r.predicted == r.toxic for r in got) >= 0.97 * len(got)
    assert all(len(r.evidence) == (3 if r.toxic else len(r.evidence)) for r in got)


def test_search_finds_exactly_the_nearest():
    rng = np.random.default_rng(4)
    index = toxicity.ExampleIndex({f"s{k}": k for k in range(40)}, rng.random(40) + 1)
    vectors = [index.vector({f"s{k}": int(rng.integers(1, 5)) for k in rng.choice(45, 6, replace=False)}) for _ in range(3000)]
    index.fill(vectors, list(range(3000)), [0] * 3000)
    whole = np.zeros((3000, 41))
    for row, (stems, weights) in zip(whole, vectors, strict=True):
        row[stems] = weights
    for k in range(0, 3000, 100):
        cosines = whole @ whole[k]
        cosines[k] = 0
        found, got = index.nearest(*vectors[k], leave_out=k)
        least = np.sort(cosines)[-toxicity.NEAREST]
        assert set(np.flatnonzero(cosines > least + 1e-9)) <= set(found) <= set(np.flatnonzero(cosines > least - 1e-9))
        assert np.allclose(got, cosines[found]) and len(found) >= toxicity.NEAREST


def test_nothing_learned_gives_every_text_one_score(spark):
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "zounds"), (2, None)], "doc_id long, text string")
    index = toxicity.learn_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    assert {(r.score, r.predicted, len(r.evidence)) for r in toxicity.score_toxicity(docs, index).collect()} == {(0.5, 1, 0)}
    assert toxicity.score_toxicity(docs.limit(0), index).collect() == []
