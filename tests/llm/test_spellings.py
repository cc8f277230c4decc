"""Spelling variants against a comparison of all words with each other. All words are made up for the tests."""

import random

from tidewater.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_variants_equal_comparing_all_words(spark):
    rng, letters = random.Random(4), "aabbcdé"
    words = {"".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(250)} | {"ababab", "bababa", "aaaaaa", "aaaaa", "aaaaaaa", "×÷×÷"}
    for w in list(words)[:150]:
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(letters) + w[at + rng.randint(0, 1):]}
    n = {w: rng.choice([5, 6, 30, 31, 200, 2000]) for w in words if len(w) >= 4}
    got = spellings.group_variants(spark.createDataFrame([*n.items()], "word string, n long")).collect()
    near = {a: sorted((-n[b], b) for b in n if one_apart(a, b)) for a in n}
    form = {a: x[0][1] for a, x in near.items() if x and -x[0][0] >= 5 * n[a]}

    def root(w):
        return root(form[w]) if w in form else w

    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len({root(w) for w in form}) > 5 and any(form[w] in form for w in form)


def test_pivots_are_the_rarest_that_do_not_overlap():
    assert spellings.pivots([(4, 1), (5, 2), (1, 9)]) == [1, 4]
    assert spellings.pivots([(0, 5), (1, 1), (2, 5), (3, 7)]) == [1, 3]
    assert spellings.pivots([(0, 5), (2, 5), (3, 1), (4, 1), (6, 2)], 3) == [0, 3, 6]


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Éclair éclair ECLAIR eclair-Eclair"), (2, None), (3, ""), (4, "12 東京 a_b"), (None, "eclair")], "doc_id long, text string")
    words = spellings.text_words(docs)
    assert sorted(r.word for r in words.collect()) == ["a", "b"] + ["eclair"] * 4 + ["Éclair", "éclair"]
    counted = spellings.word_counts(words, 6, 4)
    assert [tuple(r) for r in spellings.group_variants(counted).collect()] == [("eclair", None, "eclair", 4, 0, None)]
    assert spellings.group_variants(counted.where("false")).count() == 0
    assert spellings.group_variants(spark.createDataFrame([(None, 5), ("ab", 9)], "word string, n long")).count() == 2
