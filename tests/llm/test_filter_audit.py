"""Filter interactions against running every order of the filters document by document."""

import random
import re
from itertools import permutations

import pytest

from lakeward.llm import filter_audit


def failures(rows):
    """Names of the filters that each row fails; rows are (doc_id, text, source)."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, first[text] < doc_id)
        out[doc_id] = {name for name, fails in zip("ABCDE", tests) if fails}
    return out


def test_counts_equal_running_every_order(spark):
    rng = random.Random(5)
    # Made-up texts: long and short, repetitive, with capitals, symbols and copies in other parts.
    bases = [" ".join(rng.choice(("w", "W", "#w")[: 1 + k % 3]) + str(rng.randrange((30, 4000)[k % 2])) for _ in range((50, 260)[k // 2 % 2])) for k in range(24)]
    texts = [*bases, None, "", " \n\t", bases[3], bases[3], bases[5], "É" * 300, "a b " * 210]
    rows = [(k * 7 % 101, t, (None, "", "x", "y")[k % 4]) for k, t in enumerate(texts)]
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 101, 3)] + [(500, 1, 1), (None, 1, 1), (3, None, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, source string, mask string").repartition(4)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    fails, want = failures(rows), {}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for order in permutations("ABCDE"):
        for part in {s or "" for _, _, s in rows}:
            left = {i for i, _, s in rows if (s or "") == part}
            inside = set(left)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                redundant = sum(name in fails[i] for i in inside) - len(gone) - sum(name in fails[i] for i in left)
                unique = sum(fails[i] == {name} for i in inside)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, unique, len(gone & good), len(gone & toxic)]
    got = filter_audit.audit(docs, known).collect()
    assert len(got) == len(want) == 3 * 600
    shapley = {}
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step]
        name = r.filter_order[r.step - 1]
        shapley.setdefault((r.part, name), [0, set()])
        shapley[r.part, name][0] += r.removed
        shapley[r.part, name][1].add(r.shapley)
    assert all({total} == stated for total, stated in shapley.values())
    assert filter_audit.audit(docs.limit(0), known.limit(0)).count() == 0


def test_wide_counters_do_not_spill():
    n = 2**62
    counts = filter_audit.unpack(n * filter_audit.outcomes(31) + n * filter_audit.outcomes(0))
    assert counts[:, :, 1].sum(1).tolist() == [n] * 120
    assert counts[:, :, 2].max() == n and counts.min() >= 0


@pytest.mark.parametrize("mask", [0, 1, 31])
def test_a_document_has_one_fate_per_step(mask):
    counts = filter_audit.unpack(filter_audit.outcomes(mask))
    assert counts[:, :, 1].sum(1).tolist() == [min(mask, 1)] * 120
    assert (counts[:, -1, 0] == (mask == 0)).all()
