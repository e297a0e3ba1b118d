import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string"


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: prose, copies, edited copies, shared passages and odd rows.

    ``n_words`` clashes with a column that several operators add.
    """
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."

    texts = [prose(rng.choice([30, 80, 200, 400])) for _ in range(60)]
    passage = prose(120)
    texts += [prose(40) + "\n" + passage + "\n" + prose(40) for _ in range(5)]
    for text in texts[:12]:
        edited = text.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [text, " ".join(edited)]
    texts += [None, "", " ", "a", "word", "é漢字 🎉", "x" * 3000, "ab " * 900, "\x1c\x0b",
              "Licensed under CC BY-NC 4.0. " + prose(60),
              "All rights reserved. ALL RIGHTS RESERVED!", "the GNU General Public License, v3"]
    rows = [(n, t, rng.choice(["en", "de", None]), rng.choice(["a", None]), 0, "x")
            for n, t in enumerate(texts)]
    rows += [rows[0], rows[0], (1, "another text under a known id", "en", "a", 0, "x")]
    return spark.createDataFrame(rows, SCHEMA)
