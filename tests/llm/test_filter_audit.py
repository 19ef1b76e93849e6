import re
from itertools import permutations

from ridelake.llm.filter_audit import audit_filters
from tests.llm.rows import DOCUMENTS, documents

LABELS = "doc_id long, quality int, toxic int"


def brute_force(rows, labels):
    """Every order applied to the documents of each source, one filter after the other."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in labels if toxic == 1 and i is not None}
    parts = {}
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        parts.setdefault(source or "", []).append((doc_id, {f for f, failed in fails.items() if failed}))
    found = {}
    for part, docs in parts.items():
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed[f] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == {f} for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (own, order, step), values in found.items():
            if own == part:
                values.append(removed[order[step - 1]])
    return found


def test_audit_equals_brute_force(spark):
    rows = documents()
    # Made up: symbols, capitals, a repeated row, a missing id, and an empty source beside a missing one.
    rows += [(900, "w1 " * 150 + "w2 100%", "en", "s1", 0), (901, "AB " * 250, "en", "", 0), (901, "AB " * 250, "en", "", 0),
             (902, "AB " * 250, "en", "s2", 0), (None, "AB " * 250, None, None, 0), (None, None, None, None, None)]
    labels = [(r[0], r[0] % 3 if r[0] % 4 else None, r[0] % 2) for r in rows[::2] if r[0] is not None] + [(None, 1, 1), (5, 1, 0), (5, 0, 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' as digest", "1 as fails", "2 as part")
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS).selectExpr("*", "'x' as rows")).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == brute_force(rows, labels)
    assert len(found) == 600 * len({r[3] or "" for r in rows})


def test_no_documents_and_no_labels(spark):
    docs, labels = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).collect() == []
    one = audit_filters(spark.createDataFrame([(1, "a", None, "s", 0)], DOCUMENTS), labels).collect()
    assert len(one) == 600 and {r["shapley"] for r in one} == {0, 120}
