"""Where the test tables lie."""

import os


def data_dir(sf: str) -> str:
    """Folder of the tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
