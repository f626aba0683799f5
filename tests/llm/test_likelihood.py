"""The word predictor on made-up sentences with a grammar, some of them held out."""

import collections
import random

import numpy as np

from tallyframe.llm import likelihood
from tallyframe.llm.likelihood import EDGE, FREQUENT, Network, Vocabulary, contexts, document_scores


def _sentences(rng, count):
    nouns, verbs = ["dog", "cat", "bird", "king", "queen"], ["sees", "likes", "hears"]
    return " ".join(f"the {rng.choice(nouns)} {rng.choice(verbs)} a {rng.choice(nouns)} ." for _ in range(count))


def _echoes(rng, length):
    """Words of which each follows from the one two places before it, with a tenth of exceptions."""
    words = list(rng.integers(0, 200, 2))
    while len(words) < length:
        words.append((words[-2] * 7 + 3) % 200 if rng.random() < 0.9 else rng.integers(0, 200))
    return np.array(words)


def test_network_beats_a_table_of_neighbours_on_held_out_text():
    rng = np.random.default_rng(4)
    training, held_out = [_echoes(rng, 2000) for _ in range(40)], _echoes(rng, 5000)
    counts = np.bincount(np.concatenate(training), minlength=EDGE)
    network = Network(counts)
    before = network.log_probabilities([held_out]).mean()
    network.train(training)
    between, around = collections.Counter(), collections.Counter()
    for text in training:
        for left, word, right in zip(text, text[1:], text[2:]):
            between[left, word, right] += 1
            around[left, right] += 1
    share = counts / counts.sum()
    table = [np.log((between[a, w, b] + 5 * share[w]) / (around[a, b] + 5)) for a, w, b in zip(held_out, held_out[1:], held_out[2:])]
    learnt = network.log_probabilities([held_out]).mean()
    assert learnt > np.mean(table) + 1 and learnt > before + 1


def test_probabilities_of_all_words_add_up_to_one():
    numbers = np.array([5, 17, 80, EDGE - 1, 3])
    network = Network(np.arange(EDGE))
    network.train([numbers] * 5, steps=5, batch=8)
    every = [np.where(np.arange(5) == 2, w, numbers) for w in range(EDGE)]
    total = np.exp(network.log_probabilities(every).reshape(EDGE, 5)[:, 2]).sum()
    assert abs(total - 1) < 0.01
    assert contexts(np.arange(8), np.array([3, 4])).tolist() == [[0, 1, 2, 4, 5, 6], [1, 2, 3, 5, 6, 7]]


def test_steps_on_words_in_a_row_are_those_on_any_words():
    rng = np.random.default_rng(5)
    joined = np.concatenate([np.full(3, EDGE), rng.integers(0, 300, 70), np.full(3, EDGE), rng.integers(0, 300, 50), np.full(3, EDGE)])
    after = []
    for in_a_row in (False, True):
        network = Network(np.arange(EDGE))
        moments = network._moments()
        for step in (1, 2):
            network._step(joined, np.flatnonzero(joined != EDGE), moments, step, 0.01, in_a_row=in_a_row)
        after.append(moments[1])
    assert np.abs(after[0]).max() > 1e-3 and np.allclose(*after, atol=1e-6)


def test_held_out_text_scores_above_its_shuffled_words(texts):
    rng = random.Random(6)
    held_out = [_sentences(rng, 20) for _ in range(5)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in held_out]
    rows = [_sentences(rng, 200) for _ in range(40)] + held_out + shuffled + [None, "", "unheard"]
    got = [r for r in document_scores(texts(*rows)).orderBy("doc_id").collect()]
    for real, mixed in zip(got[40:45], got[45:50]):
        assert real.n_words == mixed.n_words == 120
        # Two nouns of five and one verb of three are free in each six words.
        assert abs(real.mean_log_probability + np.log(5 * 5 * 3) / 6) < 0.1
        assert real.mean_log_probability > mixed.mean_log_probability + 0.4
    assert [tuple(r)[1:] for r in got[50:52]] == [(0, 0.0, None)] * 2 and np.isfinite(got[52].log_likelihood)
    assert document_scores(texts("a").limit(0)).count() == 0


def test_documents_outside_the_sample_train_the_network(texts, monkeypatch):
    monkeypatch.setattr(likelihood, "SAMPLE", 0)
    rng = random.Random(8)
    real = _sentences(rng, 50)
    mixed = " ".join(rng.sample(real.split(), len(real.split())))
    got = document_scores(texts(*(_sentences(rng, 2000) for _ in range(60)), real, mixed)).orderBy("doc_id").collect()
    assert got[60].mean_log_probability > got[61].mean_log_probability + 0.3


def test_words_outside_the_vocabulary_share_their_group(texts):
    # More different words than the vocabulary holds; of two rare ones with the same ending, the commoner is likelier.
    common = " ".join(f"w{i}x{i}" for i in range(5000))
    rows = [common, common, common, "zzabq", "zzabq", "zzcbq"]
    got = {r.doc_id: r.log_likelihood for r in document_scores(texts(*rows)).collect()}
    assert abs(got[3] - got[5] - np.log(2)) < 1e-6 and got[3] == got[4]


def test_counts_of_common_words_need_no_join():
    frequent, common, rare = np.array([5 << 7]), np.array([5 << 7, 6 << 7 | 3]), 7 << 7 | 4
    numbers, logs, left = Vocabulary(frequent, common, np.array([90, 20])).numbers(np.array([common[1], rare, frequent[0], common[1]]))
    assert numbers.tolist() == [FREQUENT + 3, FREQUENT + 4, 0, FREQUENT + 3]
    assert abs(logs - 2 * np.log(20)) < 1e-9 and left.tolist() == [rare]


def test_scores_are_the_same_whichever_words_are_common(texts, monkeypatch):
    common = " ".join(f"w{i}x{i}" for i in range(5000))
    docs = texts(common, common, "zzabq zzabq zzcbq", "zzabq", None)
    scores = []
    for least in (likelihood.COMMON, 0):
        monkeypatch.setattr(likelihood, "COMMON", least)
        scores.append([r.log_likelihood for r in document_scores(docs).orderBy("doc_id").collect()])
    assert np.allclose(*scores, rtol=1e-6)
