import pytest

DOCS = "doc_id bigint, text string, kept string, spans string, row int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty and long texts, repeats, and columns that clash."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage), (1, passage), (2, None), (None, None), (None, passage + " tail"), (3, ""),
            (4, " \t\n"), (5, "x" * 50_000), (6, "a b " * 20_000), (7, "été 你好 😀 tel +1 (234) 555-6677"),
            (8, "start " + passage), (9, passage.replace("word30 ", "other "))]
    return spark.createDataFrame([(*r, "k", None, 1) for r in rows], DOCS)
