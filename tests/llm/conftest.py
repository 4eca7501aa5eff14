import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, with extra columns that carry names the operators use inside."""
    def build(texts, lang=None):
        rows = [(i, t, lang[i] if lang else None, "s", 0, "x", -1) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, bits string, _id long")
    return build
