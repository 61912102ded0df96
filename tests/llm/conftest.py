import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    """Return the sample document texts, keyed and sorted by `doc_id`."""
    return dict(
        sorted((row.doc_id, row.text or "") for row in sample_tables.rows("documents"))
    )
