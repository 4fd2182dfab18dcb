import os

import pytest
from tokenizers import Tokenizer

from snaplake.llm.queries import WORD_VOCAB_FILE
from tests.llm.corpus import make_labelled_rows, make_edge_case_rows, write_data_dir


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (7, 1, 0),
        (2, 1, None),
        (13, 0, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    return write_data_dir(
        spark, tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def labelled_dir(spark, tmp_path_factory):
    return write_data_dir(
        spark, tmp_path_factory.mktemp("labelled"), *make_labelled_rows()
    )


@pytest.fixture(params=["odd_dir", "empty_dir", "sample_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_ids(tokenizer_dir):
    """Return a reference encoder that maps a full text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_VOCAB_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
