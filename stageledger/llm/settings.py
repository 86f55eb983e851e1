"""Production settings for the corpus jobs, where they differ from the operators' defaults."""

import os

# (verdict, host, path)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

VOCABULARY_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Every twentieth vector is a query.
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILENAME
    )
