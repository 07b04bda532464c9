import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import spans, toxicity


def made_up_labels(n=1500, seed=6):
    """Invented syllables, with a few invented insults in the texts labelled toxic."""
    rng = random.Random(seed)
    insults = ["zurgle", "blorp", "snarfwit"]
    word = lambda: "".join(rng.choice("ka lo mi en tu ras".split()) for _ in range(rng.randrange(1, 4)))
    docs, labels = [], []
    for i in range(n):
        body, toxic = [word() for _ in range(rng.randrange(5, 120))], int(rng.random() < 0.2)
        for _ in range(2 * toxic):
            body.insert(rng.randrange(len(body)), rng.choice(insults))
        docs.append((i, " ".join(body)))
        labels.append((i, toxic))
    return docs, labels


@pytest.fixture(scope="module")
def model(make):
    docs, labels = made_up_labels()
    return toxicity.fit_toxicity(make(docs, "doc_id long, text string"),
                                 make([*labels, labels[0], (None, 1), (10**6, 1), (3, None)], "doc_id long, toxic int"))


def test_held_out_accuracy(make, model):
    docs, labels = made_up_labels()
    table = make(docs, "doc_id long, text string")
    scored = model.score(table).select("row.doc_id", "score", toxicity.held_out("row.doc_id").alias("held")).collect()
    held = [(r["score"] >= 0.5) == (dict(labels)[r["doc_id"]] == 1) for r in scored if r["held"]]
    assert 200 < len(held) < 400 and sum(held) / len(held) > 0.97


def test_toxic_rows_go_and_others_stay(make, model):
    rows = [(None, "ka lo mi en", 1), (2, None, 2), (3, "", 3), (4, "ka lo blorp en zurgle mi", 4), (5, "tu " * 50000, 5),
            (5, "tu " * 50000, 5)]
    kept = toxicity.drop_toxic(make(rows, "doc_id long, text string, features int"), model)
    assert kept.columns == ["doc_id", "text", "features"]
    assert sorted(r["features"] for r in kept.collect()) == [1, 2, 3, 5, 5]


def test_features_of_known_text():
    part = next(spans.text_slices(pa.array(["You PLONK! you 1diot, sooo bad", ""])))

    hashes = toxicity._hash_words(["idiot"])
    values = dict(zip(toxicity.FEATURES, toxicity.text_features(part, (hashes, np.array([3.0])))[0]))
    assert values["lexicon_weight"] == values["strongest"] == 3 and values["near_second_person"] == 1
    assert values["disguised_lexicon"] == 1 and values["second_person_rate"] == pytest.approx(2 / 6)
    assert values["shouted_rate"] == pytest.approx(1 / 6) and values["exclamation_rate"] == pytest.approx(1 / 30)


def test_without_examples_every_score_is_the_share(make):
    docs = make([(1, "a b"), (2, "c")], "doc_id long, text string")
    empty = toxicity.fit_toxicity(docs, make([], "doc_id long, toxic int"))
    assert {r["score"] for r in empty.score(docs).collect()} == {0.0}
    assert empty.score(docs.limit(0)).count() == 0
