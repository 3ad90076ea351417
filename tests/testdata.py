"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.01``...) or of the odd-rows copy under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
