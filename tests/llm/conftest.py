import pytest


@pytest.fixture
def texts(spark):
    """Makes a table of documents from texts, with other columns, some of whose names the operators use themselves."""

    def make(*rows):
        data = [(i, text, None, "s", 0) for i, text in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, id string, length string, n_words int")

    return make
