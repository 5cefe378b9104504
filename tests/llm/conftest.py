import random

import pytest

# Made-up rows for these tests: odd texts, copies and near copies, and columns whose
# names the operators use themselves.
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, name string, word string"


def made_up_texts() -> list:
    rng = random.Random(5)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    base = prose(300)
    near = base.split()
    near[10] = "other"
    return [None, "", " \n\t", "Ash", "ash", "a b", "a  b", base, base, base.replace(" ", "\n"), " ".join(near),
            prose(9000), "é😀 ß" * 50, "same " * 900, *[prose(40) for _ in range(12)]]


@pytest.fixture(scope="session")
def odd_rows():
    return [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, 1, "x", "y")
            for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
