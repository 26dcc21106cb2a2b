import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, taken long, key string"


@pytest.fixture
def corpus(spark):
    """Makes a documents table whose extra columns are named like an operator's own."""
    def make(texts, langs=None, sources=None):
        rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t or ""), None, None, "x")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
