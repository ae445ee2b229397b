import random

import pytest

from pricetide.llm.corpus import read_table
from pricetide.llm.toxicity import document_toxicity, keep_clean, learn_toxicity, score_toxicity


def ranked(pairs):
    """Chance that a toxic text scores above a clean one."""
    toxic, clean = ([s for s, t in pairs if t == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    assert ranked([(r["score"], r["toxic"]) for r in scored.collect()]) > 0.95


@pytest.fixture(scope="module")
def made_up(spark):
    # Texts made up for the test: some hold one of two invented insults.
    draw = random.Random(5)
    rows, labels = [], []
    for k in range(400):
        words = ["".join(draw.choices("aeioutrns", k=5)) for _ in range(30)]
        if k % 8 == 0:
            words[k % 30] = draw.choice(["grumblewort", "Snivelpox"])
        rows.append((k, " ".join(words), 0))
        labels.append((k, None if k % 50 == 3 else int(k % 8 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_insults_are_learned(spark, made_up):
    documents, labels = made_up
    model = learn_toxicity(documents, labels)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "you snivelpox", 5), (4, "x " * 200_000, 5), (5, "a fine day", 5), (5, "a fine day", 5)], "doc_id long, text string, score int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(odd, model).collect()}
    assert scores[3] > 0.5 and all(0 <= scores[k] < 0.5 for k in (1, 2, 4, 5))
    assert sorted(r["doc_id"] for r in keep_clean(odd, model).collect()) == [1, 2, 4, 5, 5]


def test_without_labels_nothing_is_toxic(made_up):
    documents, labels = made_up
    model = learn_toxicity(documents, labels.limit(0))
    assert score_toxicity(documents, model).where("score >= 0.5").count() == 0
    assert score_toxicity(documents.limit(0), model).count() == 0
