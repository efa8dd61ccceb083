import pytest

SCHEMA = "doc_id long, text string, note string, bucket string"


@pytest.fixture
def table(spark):
    """Documents from a dict; two more columns have names that operators use inside."""

    def make(texts):
        return spark.createDataFrame([(k, t, f"n{k}", "b") for k, t in texts.items()], SCHEMA)

    return make


def prose(seed, n):
    """Made-up words in a fixed random order."""
    state, out = seed * 7919 + 1, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(f"w{state >> 12 & 8191}")
    return out


@pytest.fixture
def texts():
    """Made-up documents: copies, near copies, shared passages, and odd texts."""
    base, passage = prose(1, 120), prose(2, 30)
    near = [*base[:60], "changed", *base[61:]]
    return {
        1: " ".join(base),
        2: " ".join(base),
        3: " ".join(near),
        4: " ".join(prose(3, 80) + passage),
        5: " ".join(passage + prose(4, 90)),
        6: None,
        7: "",
        8: " \t\n",
        9: "One two",
        10: "one TWO",
        11: "é " * 40,
        12: " ".join(prose(5, 30_000)),
        13: " ".join(passage) + "\n" + " ".join(passage),
    }
