import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty, white space, equal, very long, repeated ids, more columns."""
    prose = "The river runs past the old mill and the boats wait by the wooden bridge. " * 9
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose), (5, prose), (6, prose + "One more line."),
            (7, "short text"), (8, "a  b \n\nc "), (9, "wort " * 30_000), (10, "Grüße aus Köln, né à Orléans"),
            (None, "no id here"), (11, "twice"), (11, "twice"), (12, "x\ny\nx\ny")]
    return spark.createDataFrame([(k, t, "kept", 0) for k, t in rows],
                                 "doc_id long, text string, kept string, size int")


@pytest.fixture(scope="session")
def documents(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
