import numpy as np

from omnibus.llm import language


def test_held_out_accuracy(spark, medium):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.document_languages(spark, medium).collect()
    right = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert len(rows) == len(truth) and sum(right) >= 0.97 * len(right)


def test_odd_rows(spark, odd):
    rows = language.document_languages(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.lang_pred for r in rows)
    docs = spark.createDataFrame([(None, "en", 1), ("", "en", 2), ("12 !", "en", 3), ("é", "fr", 4), ("the", None, 5), ("the cat", "en", 6), ("½ ² ①", "en", 7)],
                                 "text string, lang string, language int")
    model = language.fit(docs)
    got = {r.text: r.language.code for r in language.identify(docs, model).collect()}
    assert got == {None: "und", "": "und", "12 !": "und", "é": "fr", "the": "en", "the cat": "en", "½ ² ①": "und"}
    unlearned = language.fit(docs.limit(0))
    assert {r.language.code for r in language.identify(docs, unlearned).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_scores_match_plain_kernel_ridge_regression(spark):
    """With a landmark for every text, the model is exact regression on the whole kernel matrix."""
    rows = [("the cat sat on the mat", "en"), ("a dog and the bird", "en"), ("where is the house", "en"), ("der Hund und die Katze", "de"),
            ("ein Haus ist nicht da", "de"), ("el perro y la casa", "es"), ("donde esta el gato", "es"), ("el perro y la casa", "es"), ("!?", "es"), (None, "en")]
    asked = ["the house", "die Katze ist da", "la casa y el gato", "Zzz 1"]

    def grams(text):
        letters = text.lower().encode().translate(language.WORD_BYTES)
        return {letters[i:i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)}

    texts = dict(rows[:7])
    kernel = lambda a, b: len(grams(a) & grams(b)) / (len(grams(a)) * len(grams(b))) ** 0.5
    n, codes = len(texts), sorted(set(texts.values()))
    system = np.ones((n + 1, n + 1))
    system[:n, :n] = [[kernel(a, b) for b in texts] for a in texts]
    system[:n, :n] += language.RIDGE * n * np.eye(n)
    system[n, n] = 0
    target = np.array([[1.0 if own == c else -1.0 for c in codes] for own in texts.values()] + [[0.0] * len(codes)])
    solved = np.linalg.solve(system, target)
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    got = language.identify(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    for row in got:
        value = np.array([*[kernel(row.text, b) for b in texts], 1.0]) @ solved
        assert row.language.code == codes[value.argmax()]
        assert abs(row.language.score - min(max((value.max() + 1) / 2, 0), 1)) < 0.01  # n-grams may share a class
