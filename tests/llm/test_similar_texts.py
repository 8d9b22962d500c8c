"""Similar-document components against comparing every pair."""

import random

from tarmac.llm.similar_texts import similar_text_components


def brute_force(texts, k, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in sets}


def corpus(seed):
    """Made-up documents: chains of ever more changed copies, a shared passage, short and odd texts."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randrange(20, 200))]
        for _ in range(rnd.randrange(1, 12)):
            texts.append(" ".join(base))
            if rnd.random() < 0.8:
                base = base.copy()
                base[rnd.randrange(len(base))] = word()
    texts += [" ".join([word() for _ in range(rnd.randrange(1, 15))] + passage) for _ in range(25)]
    template = [word() for _ in range(150)]
    for _ in range(60):
        copy = template.copy()
        for _ in range(rnd.randrange(4)):
            copy[rnd.randrange(150)] = word()
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "One", "one two", "one two", "TWO one", "x y z", "a " * 500]
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_equals_comparing_all_pairs(rows):
    texts = corpus(1)
    docs = rows([(i, t, "clash") for i, t in texts], "doc_id long, text string, component_id string")
    for k, percent in ((3, 90), (5, 80)):
        got = {tuple(r) for r in similar_text_components(docs, k, percent).collect()}
        assert got == brute_force(texts, k, percent)


def test_null_and_repeated_ids(rows):
    docs = rows([(None, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f"), (None, None), (None, "q r s t u"),
                 (9, "v w x y z")], "doc_id long, text string")
    got = sorted(map(tuple, similar_text_components(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (9, 2, 7), (None, 0, None), (None, 1, None), (9, 1, 9)], key=str)


def test_empty_table(rows):
    assert similar_text_components(rows([], "doc_id long, text string")).collect() == []
