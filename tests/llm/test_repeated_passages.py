"""Passages that documents share, in text made up for the test."""

import random

import pytest

from parcelspark.llm.repeated_passages import remove_repeated_passages, sentence_runs
from parcelspark.llm.words import hash_words


def runs(text):
    text = text.encode()
    return set(sentence_runs(text + b" ", hash_words([text]))[3].tolist())


@pytest.mark.parametrize("kinds", [1, 2, 5, 5000])
@pytest.mark.parametrize("stops", [0, 0.1])
def test_any_fifty_words_hold_a_whole_run(kinds, stops):
    """Whatever surrounds them, however few different words they have, and wherever their lines break."""
    rng = random.Random(kinds)

    def words(n):
        return [f"w{rng.randrange(kinds)}" + "." * (rng.random() < stops) for _ in range(n)]

    def placed(passage):
        around = [f"x{rng.random()}" for _ in range(60)]
        return "".join(w + rng.choice("   \n") for w in [*around[:rng.randrange(30)], *passage, *around[30:]])

    for _ in range(300):
        passage = words(50)
        assert runs(placed(passage)) & runs(placed(passage))


def test_equal_words_in_a_row_keep_their_first_run(spark):
    docs = spark.createDataFrame([(1, "a " * 100), (2, "a " * 100)], "doc_id long, text string")
    left = {r.id: len(r.text.split()) for r in remove_repeated_passages(docs).collect()}
    assert left == {1: 20, 2: 0}


def test_texts_that_share_an_id_are_cut_apart(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    long = " ".join(f"l{i}" for i in range(200))
    docs = spark.createDataFrame([(1, shared), (2, f"{long} {shared}"), (2, "short text"), (2, long[:400])],
                                 "doc_id long, text string")
    left = [r.text for r in remove_repeated_passages(docs).collect()]
    words = {w for text in left for w in text.split()}
    assert len(left) == 4 and "short text" in left and shared in left
    assert set(f"{long} {shared}".split()) <= words


def test_only_words_of_repeated_passages_go(spark):
    """An earlier document has every word that is cut, and most of each repeated passage goes."""
    rng = random.Random(5)
    shared = [" ".join(f"p{k}_{i}" for i in range(70)) + "." for k in range(4)]
    docs = []
    for i in range(40):
        own = [" ".join(f"d{i}_{j}_{w}" for w in range(rng.randrange(3, 30))) + "." for j in range(6)]
        docs.append((i, " ".join(rng.sample([*own, *rng.sample(shared, rng.randrange(3))], k=len(own)))))
    found = {r.id: r for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, text in docs:
        left = found[i].text.split()
        assert [w for w in left if w.startswith("d")] == [w for w in text.split() if w.startswith("d")]
        earlier = {w for j, other in docs if j < i for w in other.split()}
        gone = set(text.split()) - set(left)
        repeated = {w for w in text.split() if w.startswith("p") and w in earlier}
        assert gone <= repeated and len(gone) >= 0.8 * len(repeated)
