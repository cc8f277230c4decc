"""The filter audit against applying the filters one after another. All texts are made up for the tests."""

import random
import re
from itertools import permutations

import numpy as np

from tidewater.llm import filter_audit


def applied_in_turn(docs, labels):
    """The audit's rows from five plain conditions, and documents that are dropped for real."""
    texts = {d: t or "" for d, t, _ in docs}
    fails = {}
    for d, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                  bool(re.search(r"[#$%&*|]", t)), any(x == t and e < d for e, x in texts.items()))
        fails[d] = {f for f, failed in zip("ABCDE", checks) if failed}
    rows = {}
    for part in {p or "" for _, _, p in docs}:
        ids, total = [d for d, _, p in docs if (p or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in fails[d]], [d for d in left if f not in fails[d]]
                total[f] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), sum(f in fails[d] for d in ids) - len(gone), sum(fails[d] == {f} for d in ids),
                                                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
    return rows, fails


def test_audit_equals_applying_filters_in_every_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["BIG", "cash$", "50%"]
    texts = [" ".join(rng.choices(words[:rng.choice([20, 203])], k=rng.choice([20, 60, 90]))) for _ in range(60)]
    texts += [None, "", "", " \t\n", texts[0], texts[0], texts[7], "word " * 20_000]
    docs = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    labels = {d: (rng.choice([0, 1, None]), rng.choice([0, 1])) for d in range(0, 66, 2)}
    table = spark.createDataFrame([(*x, 0, 0) for x in docs], "doc_id long, text string, source string, mask int, digest int")
    known = spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_masks(table, known, filter_audit.text_failures())
    got = filter_audit.audit_orders(cells, "ABCDE").collect()
    want, _ = applied_in_turn(docs, labels)
    assert {tuple(r)[:3]: list(r)[3:9] for r in got} == want and len(got) == 3 * 600
    for part in ("", "a", "b"):
        for f in "ABCDE":
            own = [r for r in got if r.part == part and r.filter_order[r.step - 1] == f]
            assert {r.shapley for r in own} == {sum(r.removed for r in own)}


def test_rows_without_id_and_repeated_rows_are_no_copies(spark):
    text = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (9, text)], "doc_id long, text string").selectExpr("*", "'s' AS source")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_masks(table, labels, filter_audit.text_failures()).where("n > 0").collect()
    assert {(r["mask"], r.n) for r in cells} == {(0, 4), (16, 1)}
    assert filter_audit.failure_masks(table.where("false"), labels, filter_audit.text_failures()).count() == 0


def test_survivors_of_every_set_of_filters():
    masks = np.random.default_rng(2).integers(0, 9, (16, 2))
    want = [masks[[m for m in range(16) if not m & active]].sum(0) for active in range(16)]
    assert (filter_audit.surviving(masks) == want).all()
