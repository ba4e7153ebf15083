import random

import pytest

WORDS = "the of river stone Open light and then carry über señor mountain 42 field, quiet north".split()


def prose(seed, n):
    """Invented text without meaning."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented documents: copies, near copies, repeated passages, blank and missing texts."""
    base, passage = prose(1, 120), prose(2, 60)
    rows = {i: prose(100 + i, 30 + 7 * i) for i in range(12)}
    rows |= {20: base, 21: base, 22: base + " added words at the end", 23: "Start anew. " + base, 24: base.replace("river", "lake")}
    rows |= {30: prose(3, 40) + "\n" + passage, 31: passage + "\n" + prose(4, 50), 40: None, 41: "", 42: " \n\t ", 43: "one", 44: "one", 45: "É\x00é 🙂"}
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), 0.5, 7) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, row long")
