"""Phrase search against scores worked out in plain Python. All texts are made up for the test."""

import math
import re

from ridelake.operators.search import best_matches

TEXTS = {"a": "Airport fee. AIRPORT, airport!", "b": "the airport surcharge applies", "c": "night shift report",
         "d": None, "e": "...", "f": "the airport surcharge applies", "g": "Спрос на аэропорт"}


def test_scores_and_order(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "rel_path string, text string")
    phrases = ["airport surcharge", "СПРОС; спрос", "!"]
    got = [tuple(r) for r in best_matches(rows, phrases, n=2).orderBy("phrase", "place").collect()]
    docs = {k: re.findall(r"\w+", t.lower()) for k, t in TEXTS.items() if t and re.search(r"\w", t)}
    mean = sum(map(len, docs.values())) / len(docs)
    want = []
    for phrase in sorted(phrases):
        scores = {}
        for term in set(re.findall(r"\w+", phrase.lower())):
            holding = sum(term in d for d in docs.values())
            for k, d in docs.items():
                if f := d.count(term):
                    rarity = math.log(1 + (len(docs) - holding + 0.5) / (holding + 0.5))
                    scores[k] = scores.get(k, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * len(d) / mean)
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))[:2]
        want += [(phrase, i + 1, k, s) for i, (k, s) in enumerate(best)]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(math.isclose(a[3], b[3], rel_tol=1e-9) for a, b in zip(got, want))
