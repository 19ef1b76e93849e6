"""Small tables with awkward rows. All texts here are made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


def documents(seed: int = 7) -> list[tuple]:
    """Unrelated texts, exact and near copies, and odd ones: null, empty, white space, very long, repeated."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(1, 300)) for _ in range(60)]
    base = sentence(rng, 200)
    texts += [base, base, base.replace(" ", "\n"), base.upper()] + [edited(rng, base, n % 9) for n in range(40)]
    texts += [None, None, "", "", "  \t\n", "one", "one two", "one  two", "a b c", "a b c a b c", "...", "1 2 3"]
    long = sentence(rng, 30_000, 5000)
    texts += [long, edited(rng, long, 100), "é" * 50, "x\u00a0y z", "<|endoftext|> a"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows
