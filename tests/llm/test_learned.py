"""Models that are trained on labelled or plain texts, by their results on others."""

import math
import re
from collections import Counter

import pytest

from lattice.llm import language, language_model, secrets, toxicity
from tests.llm.rows import ODD, prose, table

#: Letters that the invented languages of these tests prefer.
SOUNDS = {"aa": ("a e o", "l m n r"), "bb": ("i u y", "k t p s"), "cc": ("ä ö ü", "g d b z")}


def sentence(lang, seed, n=40):
    vowels, others = (s.split() for s in SOUNDS[lang])
    value = lambda i: (seed * 7919 + i * 104729 + i * i * 31) % 9973
    return " ".join("".join(others[value(i + j) % len(others)] + vowels[value(i * j + 5) % 3] for j in range(1 + value(i) % 3)) for i in range(n))


def test_languages_of_unseen_texts(spark):
    rows = [(i, sentence(lang, i), lang) for i in range(300) for lang in SOUNDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn(docs.where("doc_id < 200"))
    found = language.identify(docs.where("doc_id >= 200"), network).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    odd = language.identify(table(spark, [*ODD, (20, "123 456"), (21, "½ ① ² Ⅷ")]), network)
    assert odd.columns == ["doc_id", "text", "kept", "n_words", "lang_pred", "score"]
    unknown = {r.doc_id for r in odd.collect() if r.lang_pred == language.UNKNOWN}
    assert unknown == {1, 2, 3, 20, 21} and all(0 <= r.score <= 1 for r in odd.collect())
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {language.UNKNOWN}


def test_misspelled_and_quoted_terms(spark):
    # "grumbel" and "snorfing" stand in for abusive words.
    rude = [(i, f"{prose(i, 20)} you {'grumbel' if i % 2 else 'snorfing'} {prose(-i, 20)}") for i in range(100)]
    fine = [(i + 100, prose(i + 100, 42)) for i in range(300)]
    fine += [(i + 400, f'{prose(i, 20)} they wrote "you grumbel" {prose(-i, 20)}') for i in range(10)]
    docs = table(spark, rude + fine)
    labels = spark.createDataFrame([(k, int(k < 100)) for k, _ in rude + fine], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    trials = [(1, f"{prose(900, 20)} you grumbbel {prose(901, 20)}"), (2, prose(902, 42)), (3, f'{prose(903, 20)} he said "grumbel" {prose(904, 20)}')]
    got = {r.doc_id: r for r in toxicity.score(table(spark, trials), model).collect()}
    assert got[1].predicted == 1 and got[2].predicted == 0 and got[3].score < got[1].score
    odd = toxicity.score(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in toxicity.score(docs, toxicity.learn(docs, labels.where("toxic = 0"))).collect()} == {0.0}


def test_labels_decide_what_quotation_means(spark):
    # "grumbel" stands in for an abusive word. In one table quoting it is fine, in the other as bad as saying it.
    said = [(i, f"{prose(i, 20)} you grumbel {prose(-i, 20)}") for i in range(60)]
    quoted = [(i + 100, f'{prose(i + 100, 20)} "you grumbel" {prose(-i, 20)}') for i in range(60)]
    fine = [(i + 200, prose(i + 200, 42)) for i in range(600)]
    docs = table(spark, said + quoted + fine).withColumnRenamed("text", "body")
    for bad in (0, 1):
        rows = [(k, 1) for k, _ in said] + [(k, bad) for k, _ in quoted] + [(k, 0) for k, _ in fine]
        model = toxicity.learn(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), text="body")
        assert (model.quoted >= 0.7) == bool(bad)
        assert model.score(f'{prose(7, 20)} "you grumbel" {prose(8, 20)}') > 0.5 or not bad
        assert model.score(f"{prose(7, 20)} you grumbel {prose(8, 20)}") > 0.5


def test_automaton_accepts_one_edit():
    automaton = toxicity.Automaton([("grumbel", False), ("snorf", True)])
    hits = lambda text: [int(t) for t in automaton.matches(text)[1]]
    for word in ("grumbel", "Grumbel", "grumbl", "grummbel", "grumbal", "rumbel", "grumbelx"):
        assert hits(f"a {word} b") == [0], word
    for word in ("grambal", "rumbl", "snarfing", "snor"):
        assert hits(f"a {word} b") == [], word
    assert hits("snorfing, snorf!") == [1, 1]


#: Invented credentials, checksums and names.
TEXTS = [
    (1, 'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" and run', "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"),
    (2, "password='Xk29fLq8ZpW3vT7sRb1N' was leaked", "Xk29fLq8ZpW3vT7sRb1N"),
    (3, "fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 last week", None),
    (4, "see /usr/lib/python3/site-packages/module12.py for more", None),
    (5, "plain words only", None),
    (6, 'password = "Tr0ub4dor&3"', "Tr0ub4dor&3"),
    (7, "pwd: hunter2023", "hunter2023"),
    (8, "DB_PASSWORD=S3cure!Pass#2024word\n", "S3cure!Pass#2024word"),
    (9, "postgres://app:k9Xv2LmQ@db", "k9Xv2LmQ"),
    (10, "the access key QWMZUIOPLKJHGFDSAYXB is old", "QWMZUIOPLKJHGFDSAYXB"),
    (11, 'PRODUCTION_DATABASE_PASS = "two words, 9!x"', "two words, 9!x"),
    (12, "password: string", None),
    (13, "with WIRTSCHAFTSWISSENSCHAFTEN in it", None),
    (14, "Compass: north-east", None),
    (15, "passwords: see chapter 7", None),
    (16, "def read(token: str) -> bytes", None),
    (17, "const tokenizer = new Tokenizer()", None),
    (18, "mysql -u me --password=$PASSWORD", None),
    (19, "password: ********", None),
    (20, "clientSecret = 'Zr81mPq7Lx'", "Zr81mPq7Lx"),
    (21, "password: changeme123", "changeme123"),
]


def test_secrets_are_found_and_removed(spark):
    forest = secrets.train(secrets.labelled_findings(spark))
    docs = table(spark, [t[:2] for t in TEXTS] + [(k and k + 100, t) for k, t in ODD])
    found = secrets.scan(docs, forest)
    assert found.columns == [*docs.columns, "secrets", "redacted"]
    rows = {r.doc_id: r for r in found.where("doc_id < 100").collect()}
    for key, text, secret in TEXTS:
        assert [s.secret for s in rows[key].secrets] == [secret] * bool(secret)
        assert rows[key].redacted == (text.replace(secret, "[secret]") if secret else text)
        assert all(text[s.start : s.start + s.length] == secret for s in rows[key].secrets)
    assert all(r.redacted == r.text and not r.secrets for r in found.where("doc_id > 100").collect())


def test_common_words_without_a_sort(spark):
    words = [(b"", 70_000, 1)] + [(b"w%d" % i, 50_000 // (i + 1) + 1, 1) for i in range(9000)]
    counts = spark.createDataFrame(words, "word binary, n long, level int")
    by_count = sorted(((bytes(w), n) for w, n, _ in words), key=lambda w: (-w[1], w[0]))
    assert language_model.common_words(counts, 20_000) == by_count
    for most in (100, 3000):
        found = language_model.common_words(counts, most)
        assert 0.8 * most < len(found) < 1.2 * most
        assert found[: most // 2] == by_count[: most // 2]
    assert language_model.common_words(counts.where("n < 0"), 10) == []


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [""]


def test_likelihoods(spark):
    # Every word is followed by one of two others, which counts alone cannot know.
    chain = lambda seed, n: " ".join(f"w{(seed * 3 + i * (1 + (seed + i // 9) % 2)) % 40}" for i in range(n))
    rows = [(i, chain(i, 60)) for i in range(300)]
    training = rows[:200]
    counts = Counter(w for _, t in training for w in split(t))
    total, size = sum(counts.values()), len(counts)
    trials = rows[200:] + ODD
    got = language_model.score(table(spark, trials), table(spark, training)).collect()
    want = []
    for key, text in trials:
        words = split(text)
        base = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words)
        want.append((repr(key), len(words), sum(w in counts for w in words), total, pytest.approx(base)))
    have = [(repr(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got]
    assert sorted(have, key=lambda r: (r[0], r[1])) == sorted(want, key=lambda r: (r[0], r[1]))
    held = [r for r in got if r.doc_id and r.doc_id >= 200]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert language_model.score(table(spark, []), table(spark, [])).count() == 0


def test_probabilities_of_the_next_word_sum_to_one():
    import numpy as np

    model = language_model.LogBilinear(np.array([50, 30, 20, 5]))
    model.train(np.array([[4, 4, 0], [4, 0, 1], [0, 1, 2], [1, 2, 3]]), np.array([9.0, 5, 5, 1]), 0.1)
    (near, far), totals = model.tables()
    for a in range(5):
        for b in range(5):
            assert np.exp(near[a] + far[b] - totals[a, b]).sum() == pytest.approx(1, abs=1e-4)
