"""The network's slopes against differences, and scores of whole texts against one word at a time."""

import tracemalloc

import numpy as np

from incident_lakehouse.llm import recurrent
from incident_lakehouse.llm.recurrent import HIDDEN, Network, lanes


def network():
    net = Network.new(np.array([50, 40, 30, 20, 10, 9, 8, 7, 6, 5.0]), np.array([1, 3, 7]))
    rng = np.random.default_rng(13)
    net.weights = {k: rng.normal(scale=0.4, size=v.shape) for k, v in net.weights.items()}
    return net


def one_by_one(net, text):
    state, total = np.zeros((1, HIDDEN)), 0.0
    for word in text:
        total += net.output(state, np.array([word]))[0][0]
        state = net.step(np.array([word]), state)[0]
    return total


def test_probabilities_of_all_words_add_up_to_one():
    net = network()
    state = np.random.default_rng(1).normal(size=(1, HIDDEN))
    assert np.isclose(np.exp(net.output(np.repeat(state, 10, 0), np.arange(10))[0]).sum(), 1)


def test_slopes_match_small_changes():
    net, rng = network(), np.random.default_rng(2)
    words, starts, _ = lanes([rng.integers(0, 10, n) for n in (9, 4, 3)], 2)
    slopes, _ = net.slopes(words, starts, np.zeros((2, HIDDEN)))
    texts = [words[:, lane][words[:, lane] >= 0] for lane in range(2)]

    def total():
        out = 0.0
        for lane, text in enumerate(texts):
            cuts = [*np.flatnonzero(starts[:, lane]), len(text)]
            out += sum(one_by_one(net, text[a:b]) for a, b in zip(cuts, cuts[1:]))
        return out

    for name, weight in net.weights.items():
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            was = weight[at]
            weight[at] = was + 1e-5
            up = total()
            weight[at] = was - 1e-5
            down = total()
            weight[at] = was
            assert np.isclose(slopes[name][at], (up - down) / 2e-5, atol=1e-3), name


def test_state_is_carried_through_long_texts(monkeypatch):
    monkeypatch.setattr(recurrent, "OUTPUTS_AT_ONCE", 7)
    net, rng = network(), np.random.default_rng(3)
    texts = [rng.integers(0, 10, n) for n in (40, 0, 1, 17, 33, 5, 40)]
    np.testing.assert_allclose(net.score(texts), [one_by_one(net, t) for t in texts], rtol=1e-4, atol=1e-4)


def test_training_learns_a_sequence():
    text = np.tile([0, 3, 5, 8], 200)
    net = Network.new(np.ones(10), np.array([1, 3, 7]))
    before = net.score([text])[0]
    for _ in range(10):
        net.train([text] * 8, 0.02)
    assert net.score([text])[0] > before / 4


def test_a_state_far_below_the_others_has_its_own_probabilities():
    net = network()
    states = np.random.default_rng(4).normal(size=(2, HIDDEN)) * [[1], [200]]
    together = net.output(states, np.array([2, 8]))[0]
    apart = [net.output(states[i: i + 1], np.array([word]))[0][0] for i, word in enumerate((2, 8))]
    np.testing.assert_allclose(together, apart)


def test_outputs_are_worked_out_in_place():
    """Most of the time goes into moving the scores of all outputs, so they are held once."""
    net = Network.new(np.ones(500), np.array([1, 2]))
    states, words = np.zeros((4000, HIDDEN), np.float32), np.arange(4000) % 500
    tracemalloc.start()
    try:
        net.output(states, words, {})
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * 4000 * 500 * 4


def test_outputs_of_many_states_are_never_held_together():
    """Scores of all outputs are worked out for some states at a time, which is quicker than moving them in and out of memory."""
    net = Network.new(np.ones(500), np.array([1, 2]))
    states, words = np.zeros((8000, HIDDEN), np.float32), np.arange(8000) % 500
    tracemalloc.start()
    try:
        net.output(states, words, {})
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8000 * 500 * 4 / 2
