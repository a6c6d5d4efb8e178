import pytest

WORDS = "the cat sat on a mat while ten dogs ran past old red barns and nobody saw them go home again".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words, different for every seed."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str((seed * i) % 9) for i in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and very long texts,
    a repeated row, a row without id, and columns named like the operators' own."""
    base = prose(1, 120)
    texts = [base, base, base.replace("cat", "cow", 1), prose(2, 90), prose(3, 40) + " " + base[100:420] + " " + prose(4, 30), None, "",
             " \n\t ", "one", "One", "x" * 150 + "\n" + "é" * 90, "ab " * 20_000, prose(5, 9000), "á <|endoftext|>  Z  "]
    rows = [(i, text, "en", "src", i) for i, text in enumerate(texts)] + [(3, texts[3], "en", "src", 3), (None, base, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, chunk string, length long")
