import random

from meteolake.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    found, forms = {}, {}
    for word, n in words.items():
        near = [w for w in words if w != word and one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        found[word] = len(near)
    rows = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (n, found[word], forms[word], words.get(forms[word]), root)
    return rows


def test_equals_comparing_all_words(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abß", k=rng.randint(3, 6))): rng.choice([2, 3, 30, 30, 400, 5000]) for _ in range(400)}
    words |= {"aaaa": 2, "aaaaa": 25, "aaaaaa": 300, "unlike": 7, "d'or": 3}
    got = spelling.group_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(words)
    assert len(got) == len(words)


def test_counts_long_runs_of_letters(spark):
    texts = ["Naïvetés naïvetés, ÉTRANGE étrange x1234567 abcdefg-abcdefg", None, "", "short ABCDEFG naïvetés×"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, least=1).collect()}
    assert got == {"naïvetés": 2, "Étrange": 1, "étrange": 1, "abcdefg": 3, "naïvetés×": 1}
    assert spelling.group_variants(spelling.word_counts(docs.limit(0))).count() == 0
