"""Locate and read tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(name_or_path: str) -> bytes:
    """Read a tokenizer file by path, or by name from the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and shipped to the executors with the tasks.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name_or_path).read_bytes()
