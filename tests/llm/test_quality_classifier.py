import random

from jobtally.llm.quality_classifier import score, train


def test_grades_of_unseen_texts(spark):
    rng = random.Random(6)
    plain = ["river", "stone", "under", "bridge", "quiet", "morning", "letter", "garden"]

    def text(grade, size):  # made-up words and marks stand for abuse and for junk
        made = [rng.choice(plain) for _ in range(size)]
        if grade == 0:
            for word in ("grubblenose", "snotwhistle"):
                made[rng.randrange(size)] = word
        return " ".join(w + "###" * (grade == 1) for w in made)

    rows = [(k, k % 3, text(k % 3, rng.choice([5, 40, 900]))) for k in range(900)]
    docs = spark.createDataFrame([(k, t, 0.5) for k, _, t in rows], "doc_id long, text string, grade double")
    ratings = spark.createDataFrame([(k, g) for k, g, _ in rows if k < 600] + [(5000, 1), (601, None)], "doc_id long, grade int")
    model = train(docs, ratings, 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in score(docs, model, 2).collect()}
    right = sum((got[k].tail_probability >= 0.5) == (g == 2) for k, g, _ in rows if k >= 600)
    assert right >= 0.98 * 300
    means = [sum(got[k].expected_grade for k, g, _ in rows if g == grade) / 300 for grade in range(3)]
    assert means[0] < means[1] < means[2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert score(docs, train(docs, none, 3), 2).count() == 5
    assert score(docs.limit(0), train(docs, none, 3), 2).count() == 0
